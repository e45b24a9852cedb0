"""Segment lookups: deduplicate the segment dimension and attach it to facts.

The dimension's keys repeat, so it is first reduced to one row per key with
independent text maxima of segment and economic group (they may come from
different rows, and ``'9.X'`` beats ``'10.X'`` because the comparison is on
text).  Attaching goes through two left joins, by merchant code and by tax
id, so the fact keeps its row count.

Join strategy: the lookups grow with the number of merchants, so they are not
broadcast by force.  Adaptive execution broadcasts them when their run-time
size is under the broadcast threshold and falls back to a sort-merge join
otherwise.  A lookup arrives partitioned by its own aggregate, which keeps
adaptive skew splitting from applying to that join, so row-level joins salt
hot keys explicitly (``operators.skew``).  Fact rows without a usable key can
never match; their join key is spread over many negative values so they do
not pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key
from ledgerline.operators.skew import heavy_keys_of, salted_left_join

SUB_SEGMENT = "10.SUB"
NO_GROUP = "-"
NULL_KEY_SPREAD = 64


def dedupe_dimension(dim: DataFrame, key_column: str, dim_source: str = "N") -> DataFrame:
    """One row per normalised key: ``key, segment, economic_group``.

    Only rows of ``dim_source`` and with a usable key take part.  Repeated
    rows change nothing, and each maximum is NULL when all its values are.
    """
    return (
        dim.where(F.col("dim_source") == dim_source)
        .select(numeric_key(key_column).alias("key"), "segment", "economic_group")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("segment").alias("segment"), F.max("economic_group").alias("economic_group"))
    )


def segment_lookups(segments: DataFrame, dim_source: str = "N") -> tuple[DataFrame, DataFrame]:
    """The lookup by merchant code and the lookup by tax id."""
    return (
        dedupe_dimension(segments, "merchant_code", dim_source),
        dedupe_dimension(segments, "tax_id", dim_source),
    )


def spread_null_key(key: str, salt_columns: list[str]) -> F.Column:
    """The join key, with NULL replaced by one of several negative values.

    Normalised keys are never negative, so a spread NULL still matches
    nothing, but the rows are hashed over ``NULL_KEY_SPREAD`` partitions.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(NULL_KEY_SPREAD))
    return F.coalesce(F.col(key), -1 - salt)


def attach_segments(
    df: DataFrame,
    by_code: DataFrame,
    by_tax: DataFrame,
    code_key: str = "code_key",
    tax_key: str = "tax_key",
    source: str = "source",
    sub_segment: str = SUB_SEGMENT,
    spread_nulls: list[str] | None = None,
    hot_codes: list | tuple = (),
    hot_taxes: list | tuple = (),
    default_segment: str | None = None,
) -> DataFrame:
    """Add ``code_segment, tax_segment, code_group, tax_group, segment, economic_group``.

    ``segment`` is ``sub_segment`` for SUB rows, else the segment found by
    code, else the one found by tax id, else NULL.  ``economic_group`` is the
    group by code, else by tax id, else ``'-'``.  Pass ``spread_nulls`` (row
    columns to hash) when ``df`` is row-level and may hold many NULL keys, and
    ``hot_codes`` / ``hot_taxes`` (keys holding a large share of the rows) to
    spread those keys' rows over several join partitions.  ``default_segment``
    replaces a segment that neither lookup finds.
    """
    code = by_code.select(
        F.col("key").alias("_code_join"),
        F.col("segment").alias("code_segment"),
        F.col("economic_group").alias("code_group"),
    )
    tax = by_tax.select(
        F.col("key").alias("_tax_join"),
        F.col("segment").alias("tax_segment"),
        F.col("economic_group").alias("tax_group"),
    )
    if spread_nulls:
        left = df.withColumns(
            {
                "_code_join": spread_null_key(code_key, spread_nulls),
                "_tax_join": spread_null_key(tax_key, spread_nulls),
            }
        )
    else:
        left = df.withColumns({"_code_join": F.col(code_key), "_tax_join": F.col(tax_key)})
    salt = spread_nulls or [code_key, tax_key]
    joined = salted_left_join(left, code, "_code_join", hot_codes, salt)
    joined = salted_left_join(joined, tax, "_tax_join", hot_taxes, salt).drop("_code_join", "_tax_join")
    found = [F.col("code_segment"), F.col("tax_segment")]
    if default_segment is not None:
        found.append(F.lit(default_segment))
    segment = F.when(F.col(source) == "SUB", F.lit(sub_segment)).otherwise(F.coalesce(*found))
    group = F.coalesce(F.col("code_group"), F.col("tax_group"), F.lit(NO_GROUP))
    return joined.withColumns({"segment": segment, "economic_group": group})


def assign_segment(fact: DataFrame, segments: DataFrame, dim_source: str = "N") -> DataFrame:
    """Every fact row once, with its keys, both looked-up segments and the final ones.

    This is a row-level join, so keys holding more than a small share of the
    fact (the payment facilitator, a shared tax id) are found first and their
    rows spread over several join partitions; junk codes share no partition
    either.
    """
    by_code, by_tax = segment_lookups(segments, dim_source)
    keyed = fact.withColumns({"code_key": numeric_key("merchant_code"), "tax_key": numeric_key("tax_id")})
    salt = ["period", "merchant_code", "tax_id", "loaded_at"]
    salt = [c for c in salt if c in fact.columns]
    hot_codes, hot_taxes = heavy_keys_of(keyed, ["code_key", "tax_key"])
    return attach_segments(
        keyed,
        by_code,
        by_tax,
        spread_nulls=salt or None,
        hot_codes=hot_codes,
        hot_taxes=hot_taxes,
    )
