"""Approximate sizing and distribution monitors built on mergeable sketches.

Both aggregates combine partial results map-side, so a hot merchant or a
month with millions of merchants never gathers its raw values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# DataSketches HLL with 2^14 buckets: relative standard error about 0.8%, and
# exact coupon counting while a group holds few distinct values.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate count of distinct non-NULL ``value`` per ``keys``."""
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_values"))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``keys``, one column ``q_<i>`` each.

    Every returned value is a member of the population, with rank error at
    most ``n / accuracy``.
    """
    qs = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(qs.alias("qs"))
    return out.select(*keys, *[F.col("qs")[i].cast("double").alias(f"q_{i}") for i in range(len(quantiles))])
