"""Reconciliation semantics on hand-made rows, and laws on the sample tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key, six_digit_period
from ledgerline.operators import reconcile as R
from ledgerline.plans import reconcile_jobs as J

LEFT_SCHEMA = "period int, source string, merchant_code string, terminal string, amount decimal(18,2)"
RIGHT_SCHEMA = "period string, source string, merchant_code string, terminal string, mig_amount double"


def _diff(spark, left_rows, right_rows, tolerance=0.01):
    left = spark.createDataFrame(left_rows, LEFT_SCHEMA)
    right = spark.createDataFrame(right_rows, RIGHT_SCHEMA)
    pairs = R.align_measures(R.measure_columns(left), R.measure_columns(right))
    lkeys = {"period": F.col("period"), "source": F.col("source"), "merchant": numeric_key("merchant_code")}
    rkeys = {"period": six_digit_period("period"), "source": F.col("source"), "merchant": numeric_key("merchant_code")}
    lt = R.side_totals(left, lkeys, {p.measure: p.left_name for p in pairs})
    rt = R.side_totals(right, rkeys, {p.measure: p.right_name for p in pairs})
    out = R.diff_measures(lt, rt, list(lkeys), [p.measure for p in pairs], tolerance)
    rows = [(r["merchant"], r["left_value"], r["right_value"], r["difference"], r["status"]) for r in out.collect()]
    return sorted(rows, key=str), pairs


def test_tolerance_presence_and_null_keys(spark):
    # Made-up terminal rows, one case per merchant.
    left = [(202608, "MAIN", "1", "T1", Decimal("10.00")), (202608, "MAIN", "2", "T1", Decimal("10.00")),
            (202608, "MAIN", "3", "T1", None), (202608, "MAIN", "4", "T1", Decimal("5")),
            (202608, "MAIN", "5", "T1", Decimal("0")), (202608, "MAIN", "X9", "T1", Decimal("5"))]
    right = [("202608", "MAIN", "1", "T1", 10.01), ("202608", "MAIN", "2", "T1", 10.02),
             ("202608", "MAIN", "3", "T1", 0.0), ("202608", "MAIN", "X9", "T1", 5.0)]
    got, pairs = _diff(spark, left, right)
    assert [(p.measure, p.left_name, p.pairing) for p in pairs] == [("amount", "amount", "normalized")]
    d = Decimal
    assert got == sorted([
        (None, d("5.000000"), None, d("5.000000"), "LEFT_ONLY"),
        (None, None, d("5.000000"), d("-5.000000"), "RIGHT_ONLY"),
        (2, d("10.000000"), d("10.020000"), d("-0.020000"), "DIFFERENT"),
        (4, d("5.000000"), None, d("5.000000"), "LEFT_ONLY"),
    ], key=str)


def test_alignment_on_sample_tables(spark, sf_dir):
    rows = J.align_measures(spark, sf_dir).collect()
    kinds = {}
    for r in rows:
        kinds[r["pairing"]] = kinds.get(r["pairing"], 0) + 1
    assert kinds == {"normalized": 118, "override": 2, "zero_fill": 1}
    zero = [r["right_name"] for r in rows if r["pairing"] == "zero_fill"]
    assert zero == ["mig_money_send_var_cost"]


def test_swapping_sides_negates_differences(spark, sf_dir):
    left, right, pairs = J._sides(spark, sf_dir)
    left = left.where("period = 202608")
    right = right.where("period = '202608'")
    keys_l = {"period": F.col("period"), "source": F.col("source"), "merchant": numeric_key("merchant_code")}
    keys_r = {"period": six_digit_period("period"), "source": F.col("source"), "merchant": numeric_key("merchant_code")}
    lt = R.side_totals(left, keys_l, {p.measure: p.left_name for p in pairs})
    rt = R.side_totals(right, keys_r, {p.measure: p.right_name for p in pairs})
    measures = [p.measure for p in pairs]
    fwd = R.diff_measures(lt, rt, list(keys_l), measures).collect()
    back = R.diff_measures(rt, lt, list(keys_l), measures).collect()
    swap = {"DIFFERENT": "DIFFERENT", "LEFT_ONLY": "RIGHT_ONLY", "RIGHT_ONLY": "LEFT_ONLY"}
    f = sorted((str(r["period"]), str(r["source"]), str(r["merchant"]), r["measure"], swap[r["status"]],
                -r["difference"]) for r in fwd)
    b = sorted((str(r["period"]), str(r["source"]), str(r["merchant"]), r["measure"], r["status"], r["difference"])
               for r in back)
    assert f == b and len(f) > 0


def test_table_with_valid_keys_reconciles_with_itself(spark, sf_dir):
    left, _, pairs = J._sides(spark, sf_dir)
    clean = left.where(numeric_key("merchant_code").isNotNull() & F.col("source").isNotNull())
    keys = {"period": F.col("period"), "source": F.col("source"), "merchant": numeric_key("merchant_code")}
    both = {p.measure: p.left_name for p in pairs}
    t = R.side_totals(clean, keys, both)
    assert R.diff_measures(t, t, list(keys), list(both)).count() == 0


def test_row_counts_cover_both_sides(spark, sf_dir):
    rows = J.reconcile_row_counts(spark, sf_dir).collect()
    from ledgerline.sources.tables import read_terminal_legacy, read_terminal_migrated
    assert sum(r["left_rows"] for r in rows) == read_terminal_legacy(spark, sf_dir).count()
    assert sum(r["right_rows"] for r in rows) == read_terminal_migrated(spark, sf_dir).count()
    assert all(r["row_difference"] == r["left_rows"] - r["right_rows"] for r in rows)


def test_side_by_side_totals_equal_direct_sums(spark, sf_dir):
    from decimal import Decimal as D

    from ledgerline.sources.tables import read_terminal_legacy, read_terminal_migrated

    got = {(r["side"], r["period"], r["source"]): (r["vol_nacional"], r["money_send_var_cost"], r["tasa_interc"])
           for r in J.compare_source_totals(spark, sf_dir).collect()}
    left = read_terminal_legacy(spark, sf_dir).groupBy("period", "source").agg(
        F.sum("volnacional").alias("v"), F.sum("t_interc").alias("t"))
    right = read_terminal_migrated(spark, sf_dir).groupBy(six_digit_period("period").alias("period"), "source").agg(
        F.sum("mig_vol_nacional").alias("v"), F.sum("mig_money_send_var_cost").alias("m"), F.sum("mig_tasa_interc").alias("t"))
    q = D("0.000001")

    def same(value, total) -> bool:
        return value is None if total is None else abs(value - D(str(total)).quantize(q)) <= q

    for r in left.collect():
        v, m, t = got[("left", r["period"], r["source"])]
        assert same(v, r["v"]) and m is None and same(t, r["t"])
    for r in right.collect():
        v, m, t = got[("right", r["period"], r["source"])]
        assert same(v, r["v"]) and same(m, r["m"]) and same(t, r["t"])
    assert len(got) == left.count() + right.count()
    terminals = J.compare_terminal_totals(spark, sf_dir)
    assert set(terminals.columns[:5]) == {"side", "period", "source", "merchant", "terminal"}
    per_source = terminals.groupBy("side", "period", "source").agg(F.sum("vol_nacional").alias("v")).collect()
    for r in per_source:
        assert r["v"] == got[(r["side"], r["period"], r["source"])][0]


def test_measures_missing_on_one_side_can_be_ignored(spark, sf_dir):
    with_zero = {r["measure"] for r in J.reconcile(spark, sf_dir, 202608).select("measure").distinct().collect()}
    ignored = {r["measure"] for r in J.reconcile(spark, sf_dir, 202608, zero_fill=False)
               .select("measure").distinct().collect()}
    assert "money_send_var_cost" in with_zero and "money_send_var_cost" not in ignored
    assert ignored == with_zero - {"money_send_var_cost"}
