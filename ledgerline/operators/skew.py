"""Splitting hot keys in joins against one-row-per-key tables.

A lookup built by an aggregate is already partitioned by its key, so the join
reuses that partitioning and adaptive execution cannot split a skewed
partition (it only splits joins fed by plain shuffles on both sides).  When a
single key holds a large share of the rows, that key's rows would all land in
one task.  Here the hot keys are found first (keys above a share of the rows:
at most ``1 / share`` of them, so the list has a proven bound), their rows get
one of ``salts`` salt values, and only their lookup rows are replicated once
per salt.  Every other key joins with salt 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def heavy_keys_of(df: DataFrame, keys: Sequence[str], share: float = HOT_SHARE) -> list[list]:
    """For each of ``keys`` its non-NULL values in more than ``share`` of the rows, at most ``1 / share`` each.

    All keys, which must be of one type, are counted in one pass.  As few values can hold that much, the
    largest counts contain them all.
    """
    kind = df.schema[keys[0]].dataType
    # Number -1 counts all rows, so it comes first.
    numbered = [F.struct(F.lit(i).alias("which"), F.col(k).alias("value")) for i, k in enumerate(keys)]
    every = F.struct(F.lit(-1).alias("which"), F.lit(None).cast(kind).alias("value"))
    seen = df.select(F.explode(F.array(every, *numbered)).alias("key")).where("key.which < 0 OR key.value IS NOT NULL")
    counts = seen.groupBy("key.which", "key.value").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.orderBy(F.desc("n"), "which").limit(1 + int(len(keys) / share)).collect()
    limit = max(1, int(largest[0].n * share)) if largest else 1
    return [[r.value for r in largest if r.which == i and r.n > limit] for i in range(len(keys))]


def heavy_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """The values of one key as ``heavy_keys_of`` finds them."""
    return heavy_keys_of(df, [key], share)[0]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: Sequence,
    salt_columns: Sequence[str],
    salts: int = SALTS,
    how: str = "left",
) -> DataFrame:
    """Join on ``key`` with the rows of ``hot`` keys spread over ``salts`` partitions.

    ``right`` must hold at most one row per key (or be small per key); its hot
    rows are replicated ``salts`` times, all others once.
    """
    if not hot:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(*hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(salts))
    salted_left = left.withColumn("_salt", F.when(is_hot, spread).otherwise(F.lit(0).cast("bigint")))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    salted_right = right.withColumn("_salt", F.explode(copies))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
