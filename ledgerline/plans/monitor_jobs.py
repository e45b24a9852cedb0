"""Monitoring jobs: approximate merchant counts and volume quantiles, company clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key
from ledgerline.operators.clusters import component_labels, component_sizes
from ledgerline.operators.sketches import approx_distinct, approx_quantiles
from ledgerline.sources.tables import read_fact, read_segments


def approx_distinct_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct usable merchants per period and source (NULL source a group)."""
    fact = read_fact(spark, base).select("period", "source", numeric_key("merchant_code").alias("merchant"))
    out = approx_distinct(fact, ["period", "source"], "merchant")
    return out.select("period", "source", F.col("distinct_values").alias("merchants"))


def approx_merchant_volume_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly merchant volume per period."""
    fact = read_fact(spark, base)
    totals = (
        fact.select("period", numeric_key("merchant_code").alias("merchant"), "volume")
        .where(F.col("merchant").isNotNull())
        .groupBy("period", "merchant")
        .agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"))
    )
    q = approx_quantiles(totals, ["period"], "volume", [0.5, 0.9, 0.99])
    return q.select("period", F.col("q_0").alias("p50"), F.col("q_1").alias("p90"), F.col("q_2").alias("p99"))


def merchant_company_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Merchant codes grouped into companies through the tax ids they share.

    Links come from every fact row and every dimension row (any dimension
    source) with both a usable code key and a usable tax key.
    """
    def links(df: DataFrame) -> DataFrame:
        return df.select(numeric_key("merchant_code").alias("code"), numeric_key("tax_id").alias("tax")).where(
            F.col("code").isNotNull() & F.col("tax").isNotNull()
        )

    edges = links(read_fact(spark, base)).unionByName(links(read_segments(spark, base)))
    return component_sizes(component_labels(edges))
