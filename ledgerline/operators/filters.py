"""Row filters of the statement, profile and reconciliation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import numeric_key


def filter_sources(
    df: DataFrame, values: Sequence[str] = (), exclude: bool = False, column: str = "source"
) -> DataFrame:
    """Keep listed sources, or drop them when ``exclude`` is set.

    An exclude list keeps rows whose source is NULL; an include list never
    keeps them.  An empty list means no filter.
    """
    if not values:
        return df
    c = F.col(column)
    if exclude:
        return df.where(c.isNull() | ~c.isin(*values))
    return df.where(c.isin(*values))


def filter_merchants(
    df: DataFrame,
    codes: Sequence[int] = (),
    terminal: str | None = None,
    key: str = "merchant_code",
) -> DataFrame:
    """Keep listed merchants, compared on the normalised key; optionally one terminal."""
    out = df
    if codes:
        out = out.where(numeric_key(key).isin(*[int(c) for c in codes]))
    if terminal is not None:
        out = out.where(F.col("terminal") == terminal)
    return out


def filter_economic_group(df: DataFrame, group: str | None = None, column: str = "economic_group") -> DataFrame:
    """Keep rows of one economic group; ``'-'`` selects rows without a group."""
    if group is None:
        return df
    return df.where(F.col(column) == group)


def filter_material(df: DataFrame, min_abs: float = 0, column: str = "value") -> DataFrame:
    """Keep non-NULL values with ``abs(value) > min_abs`` (strictly)."""
    return df.where(F.abs(F.col(column)) > F.lit(min_abs))
