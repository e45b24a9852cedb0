"""Jobs on how merchants change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import merchant_changes
from ledgerline.operators.lines_chart import chart_lines
from ledgerline.sources.tables import read_chart, read_fact, read_segments


def unusual_merchant_months(spark: SparkSession, base: str) -> DataFrame:
    """Merchants whose month departs from their own history, to review before a close."""
    return merchant_changes.unusual_months(read_fact(spark, base), chart_lines(read_chart(spark, base)))


def margin_change_causes(spark: SparkSession, base: str, before: int = 202607, after: int = 202608) -> DataFrame:
    """Why gross margin changed between two months: merchants won and lost, volume, mix and price."""
    lines = chart_lines(read_chart(spark, base))
    return merchant_changes.margin_change_causes(read_fact(spark, base), read_segments(spark, base), lines, before, after)


def cohort_payback(spark: SparkSession, base: str) -> DataFrame:
    """How many merchants of each joining month stay active, and when they have paid back their acquisition."""
    return merchant_changes.cohort_payback(read_fact(spark, base), chart_lines(read_chart(spark, base)))
