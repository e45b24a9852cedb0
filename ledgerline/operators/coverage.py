"""Which amounts of the fact the statement's chart picks up: never, once, or more than once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lines_chart import ONLY, SKIP
from ledgerline.operators.pnl import with_product_keys
from ledgerline.operators.profile import CODEGEN_FIELD_BUDGET, discover_measures, long_rows, measure_chunks, quote


def term_counts_on_row(term: Column) -> Column:
    """Whether a chart term counts on a fact row; a NULL is on no list."""
    def listed(name: str, column: str) -> Column:
        return F.coalesce(F.array_contains(term[name], F.col(column)), F.lit(False))

    counts = F.col("period").between(term["from_period"], term["to_period"])
    for name, column in ONLY.items():
        counts &= (F.size(term[name]) == 0) | listed(name, column)
    for name, column in SKIP.items():
        counts &= ~listed(name, column)
    return counts


def _amounts(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``measure, n, amount`` per ``keys``: how many values are neither NULL nor 0, and their sum."""
    sums = [f"{kind} AS {name}_{i}" for i, m in enumerate(measures)
            for name, kind in (("n", f"count_if({quote(m)} <> 0)"), ("v", f"sum(double({quote(m)}))"))]
    pairs = [(m, f"named_struct('n', n_{i}, 'amount', v_{i})") for i, m in enumerate(measures)]
    wide = rows.groupBy(*keys).agg(*[F.expr(e) for e in sums])
    return wide.selectExpr(*long_rows(keys, pairs, ("measure", "total"))).select(*keys, "measure", "total.*").where("n > 0")


def statement_coverage(fact: DataFrame, chart: DataFrame) -> DataFrame:
    """Per period and measure, the amounts that no chart term or more than one term counts.

    The terms look only at a few columns of a row, so the amounts are summed over those first; the
    terms are then counted once per combination instead of once per row.
    """
    keys = ["period", "source", "business_line", "product", "product_key", "raw_key"]
    rows, measures = with_product_keys(fact), discover_measures(fact)
    # Each measure has two sums: the values that count and their amount.
    chunks = measure_chunks(rows, measures, CODEGEN_FIELD_BUDGET // 2)
    amounts = reduce(DataFrame.unionByName, [_amounts(rows, keys, chunk) for chunk in chunks])
    conditions = F.struct("from_period", "to_period", *ONLY, *SKIP)
    terms = chart.where("measure IS NOT NULL").groupBy("measure").agg(F.collect_list(conditions).alias("terms"))
    counted = amounts.join(terms, "measure", "left").select(
        "period", "measure", "n", "amount", F.col("terms").isNotNull().alias("in_chart"),
        F.when(F.col("terms").isNull(), 0).otherwise(F.size(F.filter("terms", term_counts_on_row))).alias("uses"),
    )
    unused, reused = F.col("uses") == 0, F.col("uses") > 1
    return counted.where("uses != 1").groupBy("period", "measure", "in_chart").agg(
        F.sum(F.when(unused, F.col("n")).otherwise(0)).alias("unused_rows"),
        F.sum(F.when(unused, F.col("amount")).otherwise(0.0)).alias("unused_amount"),
        F.sum(F.when(reused, F.col("n")).otherwise(0)).alias("reused_rows"),
        F.sum(F.when(reused, F.col("amount") * (F.col("uses") - 1)).otherwise(0.0)).alias("reused_amount"),
    )
