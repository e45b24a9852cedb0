"""Data-quality jobs over the fact and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import coverage
from ledgerline.operators import quality as Q
from ledgerline.sources.tables import read_chart, read_fact, read_products, scan_period_range


def invalid_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """Amounts that land on no merchant because the code is junk, empty or NULL."""
    return Q.invalid_key_totals(read_fact(spark, base))


def orphan_product_keys(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Watched product pairs the fact uses but the product dimension lacks; should be empty."""
    fact = read_fact(spark, base)
    if lo is not None and hi is not None:
        fact = scan_period_range(fact, lo, hi)
    return Q.orphan_product_keys(spark, fact, read_products(spark, base))


def fact_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-month counts of missing sources, unusable keys, blank products, repeats, late loads, negatives."""
    return Q.fact_quality_report(read_fact(spark, base))


def duplicate_load_check(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows loaded more than once, with their number of copies."""
    shown = ["period", "source", "merchant_code", "product", "subproduct", "loaded_at"]
    return Q.duplicate_loads(read_fact(spark, base), shown)


def statement_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Fact amounts that no statement line picks up, or that more than one term picks up."""
    return coverage.statement_coverage(read_fact(spark, base), read_chart(spark, base))
