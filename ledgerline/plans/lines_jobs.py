"""Line-level jobs per period and source: product keys, revenue routes, dated and contra lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key, repaired_product_key, sponsored_merchant_text
from ledgerline.operators import lines as L
from ledgerline.sources.tables import read_fact, scan_period_range


def product_key_mix(spark: SparkSession, base: str) -> DataFrame:
    """Rows and volume per period and repaired product key (NULL key a group)."""
    fact = read_fact(spark, base)
    keyed = fact.select("period", repaired_product_key().alias("product_key"), "volume")
    return keyed.groupBy("period", "product_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(38,2)").alias("volume"),
    )


def product_revenue_routes(spark: SparkSession, base: str) -> DataFrame:
    """The five product revenues routed to processing-revenue lines per period and source."""
    return L.route_product_revenue(read_fact(spark, base))


def effective_dated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Collect-and-pay, its legacy line, top-up revenue and top-up cost per period and source."""
    measures = L.effective_dated_measures()
    return L.line_totals(read_fact(spark, base), measures, {n: "double" for n in measures})


def period_reclassification(spark: SparkSession, base: str) -> DataFrame:
    """Retry fees and hot-portfolio cost across their period cut-offs per period and source."""
    types = {"retry_sb": "decimal(38,4)", "retry_legacy": "decimal(38,4)", "retry_sa": "decimal(38,4)",
             "portfolio_hot": "double"}
    return L.line_totals(read_fact(spark, base), L.reclassification_measures(), types)


def contra_lines(spark: SparkSession, base: str) -> DataFrame:
    """Negated foreign adjustment, netted payment to acquirers and the DCC merchant discount."""
    types = {"l_1_1_5": "double", "l_1_1_7": "decimal(38,2)", "l_3_1_5_2": "decimal(38,2)"}
    return L.line_totals(read_fact(spark, base), L.contra_measures(), types)


def sponsored_merchant_totals(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Volume and commission per period and merchant, facilitator rows credited to sub-merchants.

    The facilitator holds a large share of the rows; partial aggregation
    spreads its rows over their sub-merchants before the shuffle, so no
    reducer receives the facilitator's whole volume.
    """
    fact = read_fact(spark, base)
    if lo is not None and hi is not None:
        fact = scan_period_range(fact, lo, hi)
    keyed = fact.select("period", numeric_key(sponsored_merchant_text()).alias("merchant"), "volume",
                        "total_commission")
    return keyed.groupBy("period", "merchant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(38,2)").alias("volume"),
        F.coalesce(F.sum("total_commission"), F.lit(0)).cast("decimal(38,2)").alias("total_commission"),
    )
