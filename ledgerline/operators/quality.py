"""Data-quality findings on the fact: unusable keys, repeats, late loads, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import is_blank_product, is_late_load, numeric_key

# Product keys the processing-revenue routes rely on; each should exist in the
# product dimension.
WATCHED_PRODUCT_KEYS = (
    "VT-1", "VT-4", "VT-6", "VL-1", "VD-0", "VD-1", "VF-1", "VF-2", "VF-3", "VV-1", "VV-2", "VP-0", "PS-CP",
    "VT-2", "VT-3", "VT-5", "VD-3", "VD-4", "VD-5", "VD-6", "VD-7", "MC-4", "VD-9", "VV-3", "VD-8", "VD-2",
)


def invalid_key_totals(fact: DataFrame, keys: Sequence[str] = ("period", "source")) -> DataFrame:
    """Amounts on rows whose merchant code gives no usable key, per ``keys``."""
    bad = fact.where(numeric_key("merchant_code").isNull())
    return bad.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(38,2)").alias("volume"),
        F.coalesce(F.sum("total_commission"), F.lit(0)).cast("decimal(38,2)").alias("total_commission"),
        F.count_distinct("merchant_code").alias("raw_codes"),
    )


def orphan_product_keys(
    spark: SparkSession, fact: DataFrame, products: DataFrame, watched: Sequence[str] = WATCHED_PRODUCT_KEYS
) -> DataFrame:
    """Watched raw product pairs used by the fact but absent from the product dimension.

    Uses an anti join, so a catalogue row with NULLs matches nothing but does
    not hide other orphans (unlike ``NOT IN``).  The watch list is a fixed
    handful of rows, safe to broadcast.
    """
    pairs = [tuple(k.split("-", 1)) for k in watched]
    watch = F.broadcast(spark.createDataFrame(pairs, "product string, subproduct string"))
    used = fact.select("product", "subproduct").join(watch, ["product", "subproduct"], "left_semi").distinct()
    catalogue = products.select("product", "subproduct")
    return used.join(catalogue, ["product", "subproduct"], "left_anti")


def row_copies(fact: DataFrame, shown: Sequence[str]) -> DataFrame:
    """``shown`` columns and number of occurrences of every distinct full row (NULLs equal).

    Rows are compared by a 128-bit fingerprint of all columns, so only ``shown``
    and the fingerprint are shuffled.  The hash function skips NULLs; the flags
    between the values keep rows apart that differ only in where a NULL stands.
    """
    values = ", ".join(f"`{c}`, `{c}` IS NULL" for c in fact.columns)
    prints = [F.expr(f"xxhash64({seed}, {values})").alias(f"_print_{seed}") for seed in (1, 2)]
    rows = fact.select(*shown, *prints)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).select(*shown, "copies")


def duplicate_loads(fact: DataFrame, shown: Sequence[str]) -> DataFrame:
    """Distinct full rows that occur more than once, showing ``shown`` and ``copies``."""
    return row_copies(fact, shown).where(F.col("copies") >= 2)


def fact_quality_report(fact: DataFrame) -> DataFrame:
    """Per-month counts of the fact's known defects.

    The counts come from one narrow scan (eight columns of the columnar fact);
    the repeats come from the fingerprints of ``row_copies``, which read every column.
    """
    counts = fact.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("source").isNull()).alias("null_source"),
        F.count_if(numeric_key("merchant_code").isNull()).alias("bad_code"),
        F.count_if(numeric_key("tax_id").isNull()).alias("bad_tax"),
        F.count_if(is_blank_product("product")).alias("blank_product"),
        F.count_if(is_late_load("loaded_at", "period")).alias("late_rows"),
        F.count_if(F.col("volume") < 0).alias("negative_volume"),
    )
    repeats = row_copies(fact, ["period"]).groupBy("period").agg(F.sum(F.col("copies") - 1).alias("repeats"))
    out = counts.join(repeats, "period", "left")
    return out.select(
        "period",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_source", "bad_code", "bad_tax", "blank_product")],
        F.coalesce(F.col("repeats"), F.lit(0)).cast("bigint").alias("repeats"),
        *[F.col(c).cast("bigint").alias(c) for c in ("late_rows", "negative_volume")],
    )
