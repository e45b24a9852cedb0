"""Reconciliation jobs: the legacy terminal fact against its migrated copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key, six_digit_period
from ledgerline.operators import reconcile as R
from ledgerline.session import new_folder, saved
from ledgerline.sources.sinks import replace_partition
from ledgerline.sources.tables import read_terminal_legacy, read_terminal_migrated, scan_period

#: Migrated measures that never had a legacy column.
KNOWN_UNPAIRED = ("mig_money_send_var_cost",)


def _sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, list[R.MeasurePair]]:
    left = read_terminal_legacy(spark, base)
    right = read_terminal_migrated(spark, base)
    pairs = R.align_measures(R.measure_columns(left), R.measure_columns(right))
    return left, right, pairs


def _source(case_insensitive: bool) -> Column:
    src = F.col("source")
    return F.upper(F.rtrim(src)) if case_insensitive else src


def reconcile(
    spark: SparkSession,
    base: str,
    period: int | None = 202608,
    tolerance: float = 0.01,
    case_insensitive: bool = False,
    merchant_grain: bool = True,
    zero_fill: bool = True,
    source: str | None = None,
    merchant: int | None = None,
) -> DataFrame:
    """Differences per period, source, merchant and measure between the two systems.

    ``source`` and ``merchant`` keep only the rows of one source or merchant on both sides.

    A migrated measure without a legacy column is compared against 0 when
    ``zero_fill`` is set (so all of it shows as a difference), or left out.
    """
    left, right, pairs = _sides(spark, base)
    if not zero_fill:
        pairs = [p for p in pairs if p.left_name is not None]
    left = scan_period(left, period)
    right = scan_period(right, period)
    measures = [p.measure for p in pairs]
    lkeys = {"period": F.col("period"), "source": _source(case_insensitive)}
    rkeys = {"period": six_digit_period("period"), "source": _source(case_insensitive)}
    if merchant_grain:
        lkeys["merchant"] = numeric_key("merchant_code")
        rkeys["merchant"] = numeric_key("merchant_code")
    ltot = R.side_totals(left, lkeys, {p.measure: p.left_name for p in pairs})
    rtot = R.side_totals(right, rkeys, {p.measure: p.right_name for p in pairs})
    wanted = {"source": source} | ({"merchant": merchant} if merchant_grain else {})
    return R.diff_measures(_only(ltot, wanted), _only(rtot, wanted), list(lkeys), measures, tolerance)


def reconcile_merchants(
    spark: SparkSession, base: str, period: int | None = 202608, source: str | None = None, merchant: int | None = None
) -> DataFrame:
    """Merchant-level differences for one month, of all or one source and merchant; empty means the copies agree."""
    return reconcile(spark, base, period, source=source, merchant=merchant)


def explain_merchant_differences(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """The terminals that cause each difference of ``reconcile_merchants``."""
    left, right, pairs = _sides(spark, base)
    keys = {"source": F.col("source"), "merchant": numeric_key("merchant_code"), "terminal": F.col("terminal")}
    ltot = R.side_totals(
        scan_period(left, period), {"period": F.col("period"), **keys}, {p.measure: p.left_name for p in pairs}
    )
    rtot = R.side_totals(
        scan_period(right, period), {"period": six_digit_period("period"), **keys}, {p.measure: p.right_name for p in pairs}
    )
    found = saved(reconcile_merchants(spark, base, period), "merchant-differences")
    measures = [p.measure for p in pairs]
    return R.explain_differences(found, ltot, rtot, ["period", "source", "merchant"], "terminal", measures)


def reconcile_merchants_all_periods(spark: SparkSession, base: str) -> DataFrame:
    """The merchant-level reconciliation over every period at once."""
    return reconcile(spark, base, None)


def reconcile_merchants_case_insensitive(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """Merchant-level reconciliation matching source labels regardless of case and trailing spaces."""
    return reconcile(spark, base, period, case_insensitive=True)


def reconcile_source_totals(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """Differences per period, source and measure, before any merchant split.

    The coarse first pass of a migration check: a measure that agrees here can
    still hide merchant-level differences that cancel out, which
    ``reconcile_merchants`` then shows.
    """
    return reconcile(spark, base, period, merchant_grain=False)


def reconcile_summary_by_measure(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """Per measure: how many merchant keys differ, by status, and the total absolute difference."""
    diffs = reconcile(spark, base, period)
    return diffs.groupBy("measure").agg(
        F.count_if(F.col("status") == "DIFFERENT").cast("bigint").alias("different"),
        F.count_if(F.col("status") == "LEFT_ONLY").cast("bigint").alias("left_only"),
        F.count_if(F.col("status") == "RIGHT_ONLY").cast("bigint").alias("right_only"),
        F.sum(F.abs(F.col("difference"))).cast(R.RECONCILE_VALUE).alias("total_abs_difference"),
    )


def align_measures(spark: SparkSession, base: str) -> DataFrame:
    """How each migrated measure pairs with a legacy column (normalized, override or zero fill)."""
    _, _, pairs = _sides(spark, base)
    return R.alignment_frame(spark, pairs)


def unpaired_measures(spark: SparkSession, base: str) -> DataFrame:
    """Measure names present on only one side after loose normalisation."""
    left, right, _ = _sides(spark, base)
    return R.unpaired_measures(spark, R.measure_columns(left), R.measure_columns(right))


def reconcile_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of both systems per period and source, NULL source a group.

    Both sides are tagged and unioned, so one aggregation counts them without
    a join (NULL groups need no null-safe matching).
    """
    left = read_terminal_legacy(spark, base).select(
        "period", "source", F.lit(1).alias("l"), F.lit(0).alias("r")
    )
    right = read_terminal_migrated(spark, base).select(
        six_digit_period("period").alias("period"), "source", F.lit(0).alias("l"), F.lit(1).alias("r")
    )
    counts = left.unionByName(right).groupBy("period", "source").agg(
        F.sum("l").cast("bigint").alias("left_rows"), F.sum("r").cast("bigint").alias("right_rows")
    )
    return counts.withColumn("row_difference", F.col("left_rows") - F.col("right_rows"))


def terminal_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Legacy terminal-fact keys held by more than one row."""
    keys = ["period", "source", "merchant_code", "terminal"]
    counts = read_terminal_legacy(spark, base).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= 2)


def _only(df: DataFrame, wanted: dict) -> DataFrame:
    """The rows that have every given value; None leaves a column open."""
    for name, value in wanted.items():
        if value is not None:
            df = df.where(F.col(name) == value)
    return df


def _side_by_side(spark: SparkSession, base: str, with_terminal: bool) -> DataFrame:
    left, right, pairs = _sides(spark, base)
    measures = [p.measure for p in pairs]
    lkeys = {"period": F.col("period"), "source": F.col("source")}
    rkeys = {"period": six_digit_period("period"), "source": F.col("source")}
    if with_terminal:
        for keys in (lkeys, rkeys):
            keys["merchant"] = numeric_key("merchant_code")
            keys["terminal"] = F.col("terminal")
    ltot = R.side_totals(left, lkeys, {p.measure: p.left_name for p in pairs}, null_as_zero=False)
    rtot = R.side_totals(right, rkeys, {p.measure: p.right_name for p in pairs}, null_as_zero=False)
    return R.side_by_side(ltot, rtot, list(lkeys), measures)


def compare_source_totals(spark: SparkSession, base: str, period: int | None = None, source: str | None = None) -> DataFrame:
    """Both systems' measure totals per period and source, stacked with a ``side`` column.

    ``period`` and ``source`` keep only their rows.
    """
    return _only(_side_by_side(spark, base, with_terminal=False), {"period": period, "source": source})


def compare_terminal_totals(
    spark: SparkSession,
    base: str,
    period: int | None = None,
    source: str | None = None,
    merchant: int | None = None,
    terminal: str | None = None,
) -> DataFrame:
    """Both systems' measure totals per period, source, merchant and terminal, stacked by side.

    Each value given keeps only its rows, for looking at one terminal, merchant or month.
    """
    wanted = {"period": period, "source": source, "merchant": merchant, "terminal": terminal}
    return _only(_side_by_side(spark, base, with_terminal=True), wanted)


def validate_migration(spark: SparkSession, base: str, period: int = 202608, target: str | None = None) -> DataFrame:
    """Store one month's merchant differences at ``target`` and report whether the migrated copy can replace the legacy table.

    The month's partition is replaced whatever the checks find; other months stay.  Measures that are known to
    lack a legacy column are stored but not counted.
    """
    target = target or new_folder(spark, "differences")
    found = saved(reconcile_merchants(spark, base, period), "merchant-differences")
    replace_partition(found.drop("period"), target, "period", period)

    left, right, pairs = _sides(spark, base)
    known = [p for p in pairs if p.right_name in KNOWN_UNPAIRED]
    unpaired = {p.right_name for p in pairs if p.left_name is None} - set(KNOWN_UNPAIRED)
    unpaired |= set(R.measure_columns(left)) - {p.left_name for p in pairs}
    counted = found.where(~F.col("measure").isin(*[p.measure for p in known]))
    this_month = F.col("period") == period
    checks = {
        "unpaired_columns": spark.range(len(unpaired)),
        "repeated_keys": terminal_key_duplicates(spark, base).where(this_month),
        "row_counts": reconcile_row_counts(spark, base).where(this_month & (F.col("row_difference") != 0)),
        "source_totals": R.differing_totals(
            scan_period(left, period), scan_period(right, period), "source", [p for p in pairs if p not in known]
        ),
        "different_merchants": counted.where("status = 'DIFFERENT'").select("source", "merchant").distinct(),
        "one_sided_merchants": counted.where("status != 'DIFFERENT'").select("source", "merchant", "status").distinct(),
        "material_differences": counted.where("abs(difference) > 1"),
    }
    rows = [df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check"), "findings") for name, df in checks.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("findings") == 0)
