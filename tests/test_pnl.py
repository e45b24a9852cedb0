"""The full line-level statement: line rules on rows made up for the tests, and laws on the sample tables."""

from __future__ import annotations

import pytest

from builders import fact_rows, segment_rows
from ledgerline.operators.chart import StatementOptions, gross_up_factor
from ledgerline.operators.lines_chart import chart_lines, children, line_column, subtotal_codes
from ledgerline.operators.pnl import pnl_statement
from ledgerline.plans import full_statement_jobs
from ledgerline.plans import statement_jobs as J
from ledgerline.sources.tables import read_chart, read_fact


def test_chart_codes_are_unique_and_subtotals_cover_sections(spark, sf_dir):
    lines = chart_lines(read_chart(spark, sf_dir))
    codes = [line.code for line in lines]
    assert len(codes) == len(set(codes))
    subtotals = subtotal_codes(lines)
    assert not set(codes) & set(subtotals)
    for section in ("1.1", "1.2", "2.1", "2.2", "3.1", "3.2", "4.1", "4.6", "5.1", "5.8"):
        assert section in subtotals


def test_line_rules_on_hand_made_rows(spark, sf_dir):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "1", "tax_id": "1", "business_line": "ACQUIRING", "product": "VD",
         "acquirer_commission": 10, "fee_sa_fix_01": 50, "fee_sa_ticket_01": 5, "foreign_adj_1": 7},
        {"source": "SUB", "merchant_code": "2", "tax_id": "2", "business_line": "ACQUIRING", "product": "AB",
         "acquirer_commission": 4, "total_commission": 6, "fee_sa_fix_01": 1},
        {"source": None, "merchant_code": "3", "tax_id": "3", "business_line": None, "product": None,
         "acquirer_commission": 3, "foreign_adj_1": 2, "rev_txn_data": 8},
    ])
    dim, lines = segment_rows(spark, []), chart_lines(read_chart(spark, sf_dir))
    out = {r["source"]: r for r in pnl_statement(fact, dim, lines, StatementOptions()).collect()}
    main, sub, unknown = out["MAIN"], out["SUB"], out[None]
    assert main["l_1_1_1"] == 10 and main["l_1_2_4"] == 0 and main["l_1_2_7_1"] == 5 and main["l_1_1_5"] == 0
    assert sub["l_1_1_1"] == 0 and sub["l_1_1_2"] == 6 and sub["l_1_1_7"] == -2 and sub["l_1_2_4"] == 1
    assert unknown["l_1_1_1"] == 3 and unknown["l_1_1_5"] == -2 and unknown["l_2_1_3"] == 8
    assert unknown["volume_main"] == 0
    grossed = {r["source"]: r for r in pnl_statement(fact, dim, lines, StatementOptions(gross_up=True)).collect()}
    assert grossed["MAIN"]["l_1_2"] == pytest.approx(5 * gross_up_factor(True))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from sample_tables import scale_dir
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def statements(spark, folder):
    def run(**kw):
        df = full_statement_jobs.pnl_by_segment(spark, folder, 202401, 202608, **kw)
        return {(r["period"], r["source"], r["segment"]): r.asDict() for r in df.collect()}
    return {"base": run(), "noaff": run(affiliation=False), "cash": run(cash_view=True), "gross": run(gross_up=True)}


def test_every_visible_subtotal_equals_its_children(spark, folder, statements):
    lines = chart_lines(read_chart(spark, folder))
    hidden = {line.code for line in lines if line.hidden}
    subtotals = subtotal_codes(lines)
    for row in statements["base"].values():
        for code in subtotals:
            kids = children(code, lines, subtotals)
            if hidden & set(kids):
                continue
            assert row[line_column(code)] == pytest.approx(sum(row[line_column(k)] for k in kids), rel=1e-9, abs=1e-6)


def test_margins_follow_the_sections(statements):
    for row in statements["base"].values():
        gross = (row["l_1_1"] - row["l_1_2"]) + (row["l_2_1"] - row["l_2_2"]) + (row["l_3_1"] - row["l_3_2"])
        assert row["gross_margin"] == pytest.approx(gross, rel=1e-9, abs=1e-6)
        opex = sum(v for k, v in row.items() if k.startswith("l_4_") and k.count("_") == 2)
        assert row["operating_expense"] == pytest.approx(opex, rel=1e-9, abs=1e-6)


def test_switch_laws(statements):
    base, noaff, cash, gross = statements["base"], statements["noaff"], statements["cash"], statements["gross"]
    assert base.keys() == noaff.keys() == cash.keys() == gross.keys()
    factor = gross_up_factor(True)
    for k, row in base.items():
        assert row["gross_ex_affiliation"] == pytest.approx(noaff[k]["gross_margin"], rel=1e-9, abs=1e-6)
        assert row["direct_ex_affiliation"] == pytest.approx(noaff[k]["direct_margin"], rel=1e-9, abs=1e-6)
        assert cash[k]["l_4_6"] == 0 and cash[k]["l_5_3_2"] == 0
        assert cash[k]["gross_margin"] == pytest.approx(row["gross_margin"], rel=1e-9, abs=1e-6)
        assert gross[k]["l_1_2"] == pytest.approx(row["l_1_2"] * factor, rel=1e-9, abs=1e-6)
        assert gross[k]["l_2_1"] == pytest.approx(row["l_2_1"], rel=1e-9, abs=1e-6)
        assert gross[k]["volume_combined"] == row["volume_combined"]


def test_statement_kpis_match_the_kpi_job(spark, folder, statements):
    kpis = {(r["period"], r["source"], r["segment"]): r for r in J.source_kpis(spark, folder, 202401, 202608).collect()}
    assert kpis.keys() == statements["base"].keys()
    for k, r in kpis.items():
        for c in ("volume_combined", "txns_combined", "total_commission_combined"):
            assert statements["base"][k][c] == r[c]


def test_closing_a_month_replaces_only_that_month(spark, sf_dir, tmp_path):
    target = str(tmp_path / "statements")

    def files(period):
        return sorted(p.name for p in (tmp_path / "statements" / f"period={period}").glob("*.parquet"))

    full_statement_jobs.close_month(spark, sf_dir, 202607, target)
    earlier = files(202607)
    checks = [full_statement_jobs.close_month(spark, sf_dir, 202608, target).collect() for _ in range(2)]
    assert len(checks[0]) == 6 and checks[0] == checks[1] and files(202607) == earlier
    expected = {(r["source"], r["segment"]): r["l_1_1"] for r in
                full_statement_jobs.pnl_by_segment(spark, sf_dir).collect()}
    written = spark.read.parquet(target).where("period = 202608").collect()
    assert {(r["source"], r["segment"]): pytest.approx(r["l_1_1"]) for r in written} == expected
    assert len(written) == len(expected)
    none = full_statement_jobs.close_month(spark, sf_dir, 190001, target).collect()
    assert [r["findings"] for r in none] == [0] * 6
    assert spark.read.parquet(target).where("period = 190001").count() == 0


def test_statement_credits_sub_merchants_and_filters_groups(spark, sf_dir):
    fact = fact_rows(spark, [  # made up for the test
        {"source": "MAIN", "merchant_code": "1", "sponsored_code": "2", "tax_id": "20990000171", "oth_rev_01": 5},
        {"source": "MAIN", "merchant_code": "1", "tax_id": "7", "oth_rev_01": 3},
    ])
    dim = segment_rows(spark, [("1", None, "N", "1.BIG", "A"), ("2", None, "N", "8.SMALL", "B")])
    lines = chart_lines(read_chart(spark, sf_dir))

    def revenue(**kw):
        options = StatementOptions(economic_group=kw.pop("group", None))
        return {r["segment"]: r["l_3_1"] for r in pnl_statement(fact, dim, lines, options, **kw).collect()}

    assert revenue() == {"1.BIG": 8}
    assert revenue(credit_sponsored=True) == {"1.BIG": 3, "8.SMALL": 5}
    assert revenue(credit_sponsored=True, group="B") == {"8.SMALL": 5}
