"""Statement semantics on rows made up for the tests, and invariants on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import fact_rows, segment_rows
from ledgerline.functions.keys import FACILITATOR_TAX_ID
from ledgerline.operators.chart import StatementOptions
from ledgerline.operators.segments import assign_segment, dedupe_dimension
from ledgerline.operators.statement import (
    guarded_sums,
    scheme_fee_measures,
    segment_margins,
    source_kpi_measures,
    tax_gross_up,
)
from ledgerline.plans import statement_jobs as J


def test_lookup_takes_independent_text_maxima(spark):
    # Made-up dimension rows: one code with two segments and two groups.
    dim = segment_rows(spark, [("100", "1", "N", "10.A", "G2"), ("0100", "1", "N", "9.B", "G1"),
                               ("100", "1", "V", "99.Z", "G9"), ("100", None, "N", None, None)])
    got = dedupe_dimension(dim, "merchant_code").collect()
    assert [tuple(r) for r in got] == [(100, "9.B", "G2")]


def test_assign_segment_keeps_rows_and_falls_through_null_segments(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "100", "tax_id": "7"},
        {"source": "MAIN", "merchant_code": "100", "tax_id": "7"},
        {"source": "MAIN", "merchant_code": "200", "tax_id": "7"},
        {"source": "SUB", "merchant_code": "300", "tax_id": "8"},
        {"source": None, "merchant_code": "junk", "tax_id": None},
    ])
    dim = segment_rows(spark, [("100", "7", "N", "10.A", "G1"), ("100", "7", "N", "9.B", None),
                               ("200", "7", "N", None, None), ("7", "7", "N", "B", "GT")])
    rows = assign_segment(fact, dim).select("merchant_code", "source", "segment", "economic_group").collect()
    got = sorted((tuple(r) for r in rows), key=str)
    assert got == sorted([("100", "MAIN", "9.B", "G1"), ("100", "MAIN", "9.B", "G1"), ("200", "MAIN", "B", "GT"),
                          ("300", "SUB", "10.SUB", "-"), ("junk", None, None, "-")], key=str)


def test_null_source_counts_commission_but_not_volume(spark):
    fact = fact_rows(spark, [{"source": None, "merchant_code": "1", "tax_id": "1", "business_line": "ACQUIRING",
                              "volume": 100, "acquirer_commission": 3}])
    dim = segment_rows(spark, [])
    measures = {**source_kpi_measures(), "revenue_1": F.col("acquirer_commission").cast("double")}
    row = guarded_sums(fact, dim, measures, StatementOptions()).first()
    assert row["volume_main"] == 0 and row["volume_main_not_fac"] == 0 and row["volume_sub"] == 0
    assert row["revenue_1"] == 3.0


def test_facilitator_volume_leaves_combined_only(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "1", "tax_id": FACILITATOR_TAX_ID, "volume": 50},
        {"source": "MAIN", "merchant_code": "2", "tax_id": "9", "volume": 20},
        {"source": "SUB", "merchant_code": "3", "tax_id": "9", "business_line": "LOANS", "volume": 7},
        {"source": "SUB", "merchant_code": "3", "tax_id": "9", "business_line": None, "volume": 5},
        {"source": "SUB", "merchant_code": "3", "tax_id": "9", "business_line": "ACQUIRING", "volume": 4},
    ])
    sums = guarded_sums(fact, segment_rows(spark, []), source_kpi_measures(), StatementOptions(),
                        group_by=["period"]).first()
    assert float(sums["volume_main"]) == 70
    assert float(sums["volume_main_not_fac"]) == 20
    assert float(sums["volume_sub"]) == 4


def test_scheme_fee_gross_up_and_vd_exemption(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "product": "AB", "fee_sa_fix_01": 130},
        {"source": "MAIN", "product": "VD", "fee_sa_fix_01": 1000, "fee_sa_ticket_01": 13},
        {"source": "MAIN", "product": None, "fee_sb_var_01": 13},
        {"source": "MAIN", "period": 202412, "fee_retry_sb": 100, "fee_retry_legacy": 1},
        {"source": "MAIN", "period": 202501, "fee_retry_sb": 2, "fee_retry_legacy": 100},
    ])
    measures = scheme_fee_measures(fact.columns)
    sums = guarded_sums(fact, segment_rows(spark, []), measures, StatementOptions(lo=202401, hi=202608),
                        group_by=["period"])
    scaled = {r["period"]: r["acquiring_fees"] for r in tax_gross_up(sums, ["acquiring_fees"], True).collect()}
    assert scaled[202608] == pytest.approx((130 + 13 + 13) * 1.4035 / 1.30)
    assert scaled[202412] == pytest.approx(1 * 1.4035 / 1.30)
    assert scaled[202501] == pytest.approx(2 * 1.4035 / 1.30)
    plain = fact_rows(spark, [{"source": "MAIN", "product": "AB", "fee_sa_fix_01": 130}])
    one = tax_gross_up(guarded_sums(plain, segment_rows(spark, []), scheme_fee_measures(plain.columns),
                                    StatementOptions(), group_by=["period"]), ["acquiring_fees"], True).first()
    assert one["acquiring_fees"] == pytest.approx(140.35)


def test_margin_cascade_example(spark):
    # Made-up amounts: 8 of the block-3 cost is affiliation.
    fact = fact_rows(spark, [{
        "source": "MAIN", "merchant_code": "1", "tax_id": "1",
        "acquirer_commission": 100, "fee_sa_fix_01": 30, "rev_txn_data": 20, "pp_fee_01": 5,
        "oth_rev_01": 10, "oth_cost_01": 7, "aff_real": 8, "opex_4_1_01": 50, "alloc_5_1_01": 35,
    }])
    dim = segment_rows(spark, [])
    m = segment_margins(fact, dim).first()
    assert (m["margin_1"], m["margin_2"], m["margin_3"]) == (70, 15, -5)
    assert (m["gross_margin"], m["contribution_margin"], m["direct_margin"]) == (80, 30, -5)
    off = segment_margins(fact, dim, StatementOptions(affiliation=False)).first()
    assert (off["gross_margin"], off["contribution_margin"], off["direct_margin"]) == (88, 38, 3)


def test_cash_view_drops_depreciation_and_telecom(spark):
    fact = fact_rows(spark, [{"source": "MAIN", "dep_4_6_01": 4, "opex_4_2_01": 1, "alloc_5_3_02": 6,
                              "alloc_5_3_01": 2}])
    dim = segment_rows(spark, [])
    full = segment_margins(fact, dim).first()
    cash = segment_margins(fact, dim, StatementOptions(cash_view=True)).first()
    assert (full["operating_expense"], full["assigned_expense"]) == (5, 8)
    assert (cash["operating_expense"], cash["assigned_expense"]) == (1, 2)


KEYS = ["period", "source", "segment"]


def _by_key(df, cols):
    return {(r["period"], r["source"], r["segment"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_switch_laws_on_sample(spark, sf_dir):
    base = J.margin_by_segment(spark, sf_dir, 202301, 202608)
    cash = J.margin_by_segment_cash_view(spark, sf_dir, 202301, 202608)
    noaff = J.margin_by_segment_no_affiliation(spark, sf_dir, 202301, 202608)
    ex = J.margins_with_affiliation_added_back(spark, sf_dir, 202301, 202608)
    b = _by_key(base, ["margin_1", "margin_2", "margin_3", "gross_margin", "operating_expense", "assigned_expense"])
    c = _by_key(cash, ["margin_1", "margin_2", "margin_3", "gross_margin", "operating_expense", "assigned_expense"])
    n = _by_key(noaff, ["margin_1", "margin_2", "operating_expense", "assigned_expense", "gross_margin",
                        "contribution_margin", "direct_margin"])
    e = _by_key(ex, ["gross_ex_affiliation", "contribution_ex_affiliation", "direct_ex_affiliation"])
    assert b.keys() == c.keys() == n.keys() == e.keys()
    for k in b:
        assert b[k][:4] == pytest.approx(c[k][:4], rel=1e-9, abs=1e-6)
        assert (b[k][0], b[k][1], b[k][4], b[k][5]) == pytest.approx(n[k][:4], rel=1e-9, abs=1e-6)
        assert e[k] == pytest.approx(n[k][4:], rel=1e-9, abs=1e-6)


def test_group_and_split_laws_on_sample(spark, sf_dir):
    base = _by_key(J.margin_by_segment(spark, sf_dir), ["gross_margin", "direct_margin"])
    groups = [r[0] for r in J.assign_segment(spark, sf_dir).where("period = 202608")
              .select("economic_group").distinct().collect()]
    total = {}
    for g in groups:
        for k, v in _by_key(J.margin_for_economic_group(spark, sf_dir, g), ["gross_margin", "direct_margin"]).items():
            total[k] = tuple(a + b for a, b in zip(total.get(k, (0.0, 0.0)), v))
    assert total.keys() == base.keys()
    for k in base:
        assert total[k] == pytest.approx(base[k], rel=1e-9, abs=1e-6)
    split = J.margin_by_lookup_split(spark, sf_dir).groupBy(*KEYS).agg(
        F.sum("gross_margin").alias("gross_margin"), F.sum("direct_margin").alias("direct_margin"))
    s = _by_key(split, ["gross_margin", "direct_margin"])
    assert s.keys() == base.keys()
    for k in base:
        assert s[k] == pytest.approx(base[k], rel=1e-9, abs=1e-6)


def test_assign_segment_keeps_row_count(spark, sf_dir):
    from ledgerline.sources.tables import read_fact
    assert J.assign_segment(spark, sf_dir).count() == read_fact(spark, sf_dir).count()


def test_scheme_fee_report_is_sorted_nulls_first(spark, sf_dir):
    rows = [tuple(r[:3]) for r in J.scheme_fee_report(spark, sf_dir).collect()]
    key = [tuple((v is not None, v) for v in r) for r in rows]
    assert key == sorted(key)
    assert all(r[1] != "SUB" for r in rows)


def test_default_segment_and_excluded_tax_ids(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "1", "tax_id": "11", "rev_vending": 5},
        {"source": "MAIN", "merchant_code": "2", "tax_id": "22", "rev_vending": 7},
        {"source": "MAIN", "merchant_code": "3", "tax_id": None, "rev_vending": 1},
    ])
    dim = segment_rows(spark, [("1", "11", "N", "4.MEDIUM", None)])
    opts = StatementOptions(default_segment="0.UNASSIGNED", excluded_tax_ids=("22",))
    got = {r["segment"]: r["revenue_1"] for r in segment_margins(fact, dim, opts).collect()}
    assert got == {"4.MEDIUM": 5.0, "0.UNASSIGNED": 1.0}
