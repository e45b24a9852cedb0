"""Guarded terms and NULL-as-zero arithmetic for statement lines.

Two guard kinds differ on an unknown condition (one that compares a NULL):

* ``only_if(c, x)`` contributes ``x`` only when ``c`` is true, so an unknown
  condition contributes nothing;
* ``unless(c, x)`` drops ``x`` only when ``c`` is true, so an unknown
  condition keeps ``x``.

Negating a guard is therefore not the same as switching kinds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_if(cond: Column, value: Column) -> Column:
    """``value`` when ``cond`` is true, else NULL (which sums as nothing)."""
    return F.when(cond, value)


def unless(cond: Column, value: Column) -> Column:
    """NULL when ``cond`` is true, else ``value`` (also when ``cond`` is unknown)."""
    return F.when(cond, F.lit(None)).otherwise(value)


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def add_all(terms: Iterable[Column]) -> Column:
    """Row-wise sum with every NULL term counted as 0.

    The terms are added as a balanced tree so that a family of a hundred
    columns produces a shallow expression.
    """
    items = [zero_if_null(t) for t in terms]
    if not items:
        return F.lit(0.0)
    while len(items) > 1:
        paired = [items[i] + items[i + 1] for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def quote(name: str) -> str:
    """A column name as a SQL identifier (names may hold spaces or dots)."""
    return "`" + name.replace("`", "``") + "`"


def add_all_sql(terms: Iterable[str]) -> str:
    """SQL text of a balanced row-wise sum with NULL terms as 0.

    Wide families are built as SQL text and parsed once by Spark, which is
    much cheaper than assembling hundreds of ``Column`` objects one call at a
    time.
    """
    items = [f"coalesce({t}, 0)" for t in terms]
    if not items:
        return "CAST(0 AS DOUBLE)"
    while len(items) > 1:
        paired = [f"({items[i]} + {items[i + 1]})" for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def total(value: Column) -> Column:
    """Aggregate sum with NULL terms as 0 and an empty group as 0."""
    return F.coalesce(F.sum(value), F.lit(0))
