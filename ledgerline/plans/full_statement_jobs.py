"""Jobs on the full statement: the numbered lines that the chart table defines, and the month's closing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import accruals, coverage, pnl, quality
from ledgerline.operators.chart import StatementOptions
from ledgerline.operators.lines_chart import chart_lines
from ledgerline.operators.statement import REPORT_GRAIN, guarded_sums, order_result
from ledgerline.session import new_folder, saved
from ledgerline.sources.sinks import replace_partition
from ledgerline.sources.tables import read_chart, read_fact, read_products, read_segments, scan_period


def pnl_by_segment(
    spark: SparkSession,
    base: str,
    lo: int = 202608,
    hi: int = 202608,
    credit_sponsored: bool = False,
    **switches,
) -> DataFrame:
    """The full statement per period, source and segment: KPIs, every line and subtotal, margins, signs.

    ``switches`` are those of ``StatementOptions``, such as ``cash_view``, ``affiliation``,
    ``gross_up``, ``excluded_sources`` and ``economic_group``.  With ``credit_sponsored`` the
    facilitator's rows take the segments of its sub-merchants.
    """
    statement = pnl.pnl_statement(
        read_fact(spark, base), read_segments(spark, base), chart_lines(read_chart(spark, base)),
        StatementOptions(lo=lo, hi=hi, **switches), credit_sponsored,
    )
    return order_result(statement, REPORT_GRAIN)


def merchant_statement(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Profit and loss of every merchant by statement section, to find those that lose money."""
    lines = chart_lines(read_chart(spark, base))
    options = StatementOptions(lo=lo, hi=hi)
    return pnl.merchant_statement(read_fact(spark, base), read_segments(spark, base), lines, options)


def statement_line_subtotals(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Every subtotal of the statement against the sum of its children, shown and hidden."""
    lines = chart_lines(read_chart(spark, base))
    options = StatementOptions(lo=lo, hi=hi)
    statement = pnl.full_statement(read_fact(spark, base), read_segments(spark, base), lines, options)
    return pnl.subtotal_check(statement, lines)


def statement_restatement(spark: SparkSession, base: str) -> DataFrame:
    """How loads that arrived after a month was closed changed each item of its statement."""
    return pnl.restatement(read_fact(spark, base), chart_lines(read_chart(spark, base)))


def statement_year_to_date(spark: SparkSession, base: str, period: int = 202608) -> DataFrame:
    """The management statement: a month's items with year to date, last twelve months and last year's figures."""
    return pnl.year_to_date(read_fact(spark, base), read_segments(spark, base), chart_lines(read_chart(spark, base)), period)


def late_load_accrual(spark: SparkSession, base: str, before: datetime = datetime(2026, 10, 1, tzinfo=timezone.utc)) -> DataFrame:
    """What each month's revenue and cost still lack at an instant, judged by how earlier months filled up."""
    return accruals.late_load_accrual(read_fact(spark, base), chart_lines(read_chart(spark, base)), before)


def close_month(spark: SparkSession, base: str, period: int = 202608, target: str | None = None) -> DataFrame:
    """Write one month's full statement to the table at ``target`` and report what to check in it.

    The month's partition is replaced whatever the checks find, and emptied when the month has no
    rows; other months stay.  The statement is computed once and serves its own check as well.
    """
    target = target or new_folder(spark, "statements")
    fact, segments, chart = scan_period(read_fact(spark, base), period), read_segments(spark, base), read_chart(spark, base)
    lines, options = chart_lines(chart), StatementOptions(lo=period, hi=period)
    statement = saved(pnl.full_statement(fact, segments, lines, options), "full-statement")
    replace_partition(pnl.published(statement, lines).drop("period"), target, "period", period)

    by_segment = guarded_sums(fact, segments, {"rows": F.lit(1)}, options)
    checks = {
        "orphan_products": (quality.orphan_product_keys(spark, fact, read_products(spark, base)), "count(1)"),
        "invalid_merchants": (quality.invalid_key_totals(fact), "sum(rows)"),
        "double_loads": (quality.row_copies(fact, ["period"]), "sum(copies - 1)"),
        "no_segment": (by_segment.where("segment IS NULL"), "sum(rows)"),
        "uncovered_measures": (coverage.statement_coverage(fact, chart).where("in_chart AND unused_rows > 0"), "count(1)"),
        "unbalanced_subtotals": (pnl.subtotal_check(statement, lines).where("NOT balanced"), "count(1)"),
    }
    report = None
    for name, (found, number) in checks.items():
        row = found.selectExpr(f"'{name}' AS check", f"bigint(coalesce({number}, 0)) AS findings")
        report = row if report is None else report.unionByName(row)
    return report.withColumn("passed", F.col("findings") == 0)
