"""Profile semantics on rows made up for the tests: materiality, name resolution, trial groups, pivot."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import fact_rows
from ledgerline.operators import profile as P


def test_min_abs_is_strict_and_empty_sums_vanish(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "1", "oth_rev_01": None},
        {"source": "MAIN", "merchant_code": "2", "oth_rev_01": 0},
        {"source": "MAIN", "merchant_code": "3", "oth_rev_01": 0.005},
        {"source": "MAIN", "merchant_code": "4", "oth_rev_01": -0.006},
        {"source": "SUB", "merchant_code": "5", "oth_rev_01": 9},
        {"source": None, "merchant_code": "6", "oth_rev_01": 2},
        {"source": None, "merchant_code": "6", "oth_rev_01": 2},
    ])
    rows = P.profile(fact, ["oth_rev_01"], P.ProfileOptions(min_abs=0.005)).collect()
    assert sorted((r["merchant"], r["value"]) for r in rows) == [(4, Decimal("-0.00600000")), (6, Decimal("4.00000000"))]


def test_junk_codes_share_the_null_merchant(spark):
    fact = fact_rows(spark, [{"source": "MAIN", "merchant_code": c, "volume": 1} for c in ("N/A", "", None, " 7 ")])
    rows = P.profile(fact, ["volume"]).collect()
    assert sorted(((r["merchant"] is None), r["value"]) for r in rows) == [(False, Decimal("1")), (True, Decimal("3"))]


def test_loose_name_resolution_keeps_collisions(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x", 3)], "`Com Emi For` double, ComEmiFor double, source string, period int")
    assert P.resolve_measures(df, ["com_emi_for"]) == ["Com Emi For", "ComEmiFor"]
    with pytest.raises(ValueError):
        P.resolve_measures(df, ["source", "nope", "period"])
    report = P.measure_resolution(spark, df, ["com_emi_for", "source", "nope", "PERIOD"]).collect()
    got = sorted(tuple(r) for r in report)
    assert got == sorted([
        ("com_emi_for", "Com Emi For", "resolved"), ("com_emi_for", "ComEmiFor", "resolved"),
        ("source", None, "not_numeric"), ("nope", None, "missing"), ("PERIOD", None, "not_numeric"),
    ], key=str)


def test_measure_names_with_quotes_and_dots_survive_unpivot(spark):
    df = spark.createDataFrame([(202608, 1, 2.5, 1.0)], "period int, merchant bigint, `a.b` double, `it's` double")
    long = P.unpivot_measures(df, ["period", "merchant"], ["a.b", "it's"]).collect()
    assert sorted((r["measure"], r["value"]) for r in long) == [("a.b", Decimal("2.5")), ("it's", Decimal("1"))]


def test_first_n_groups_orders_null_merchant_first(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "merchant_code": "30", "volume": 1, "period": 202607},
        {"source": "MAIN", "merchant_code": "30", "volume": 1},
        {"source": "MAIN", "merchant_code": "10", "volume": 1},
        {"source": "MAIN", "merchant_code": "junk", "volume": 1},
        {"source": "MAIN", "merchant_code": "20", "volume": 1},
    ])
    rows = P.first_n_merchants(fact, ["volume"], 3, P.ProfileOptions(period=None)).collect()
    assert sorted((r["merchant"] is None, r["merchant"] or 0, r["period"]) for r in rows) == [
        (False, 10, 202608), (False, 20, 202608), (True, 0, 202608)]


def test_pivot_fills_gaps_with_zero(spark):
    long = spark.createDataFrame(
        [(202608, 1, "a", Decimal("1.5")), (202608, 2, "b", Decimal("2")), (202608, 9, "c", Decimal("9"))],
        "period int, merchant bigint, measure string, value decimal(38,8)",
    )
    rows = {r["measure"]: (r["m_1"], r["m_2"], r["m_3"]) for r in P.pivot_profile(long, [1, 2, 3]).collect()}
    assert rows == {"a": (Decimal("1.5"), Decimal("0"), Decimal("0")), "b": (Decimal("0"), Decimal("2"), Decimal("0"))}


def test_profile_size_counts_usable_merchants(spark):
    fact = fact_rows(spark, [{"source": "MAIN", "merchant_code": c} for c in ("1", "01", "2", "x", None)])
    rows = P.profile_rows(fact, P.ProfileOptions())
    r = P.profile_size(rows, ["a", "b", "c"]).first()
    assert (r["merchants"], r["measures"], r["estimated_rows"]) == (2, 3, 6)


def test_discover_measures_skips_identifiers(spark, sf_dir):
    from ledgerline.sources.tables import read_fact
    measures = P.discover_measures(read_fact(spark, sf_dir))
    assert len(measures) == 390
    assert {"period", "mcc", "document_number", "document_type"}.isdisjoint(measures)


def test_selected_profile_reports_unresolved_names(spark, sf_dir, caplog):
    import logging

    from ledgerline.plans import profile_jobs

    with caplog.at_level(logging.WARNING, logger="ledgerline.plans.profile_jobs"):
        profile_jobs.profile_selected_measures(spark, sf_dir, ["Volume", "source", "nope"])
    assert "source (not_numeric)" in caplog.text and "nope (missing)" in caplog.text
    with pytest.raises(ValueError):
        profile_jobs.profile_selected_measures(spark, sf_dir, ["source", "nope"])


def test_adjoining_months_show_gaps_and_ends(spark):
    totals = spark.createDataFrame([(202511, 1, 5), (202512, 1, 7), (202602, 1, 9), (202512, 2, 0)], "period int, merchant bigint, volume int")
    months = P.adjoining_months(totals, ["volume"])
    got = {(r.merchant, r.period): (r.value, r.previous_value) for r in P.unpivot_months(months, ["volume"]).collect()}
    assert got == {
        (1, 202511): (5, None), (1, 202512): (7, 5), (1, 202601): (None, 7), (1, 202602): (9, None), (1, 202603): (None, 9),
        (2, 202512): (None, None), (2, 202601): (None, None),
    }
