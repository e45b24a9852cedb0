"""Reconciliation of a table with its migrated copy, down to the single measure.

Plan: each side is filtered, keyed and aggregated to one wide row per key (one
shuffle each, partial aggregation absorbing hot merchants); the two aggregates
are joined *wide* with a full outer join on the keys, and only then expanded
to one row per measure and filtered by the tolerance.  Joining the long forms
instead would join hundreds of rows per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.guards import quote
from ledgerline.functions.names import column_stem
from ledgerline.operators.profile import long_rows

KEY_COLUMNS = ("period", "source", "merchant_code", "terminal")
MIGRATED_PREFIX = "mig_"
# Pairs whose names differ by more than case, separators and the prefix:
# legacy column -> migrated column.
PAIR_OVERRIDES = {"t_interc": "mig_tasa_interc", "ing_fee_membresia": "mig_ing_membresia_fee"}
RECONCILE_VALUE = "decimal(38,6)"


@dataclass(frozen=True)
class MeasurePair:
    measure: str
    left_name: str | None
    right_name: str
    pairing: str


def measure_columns(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in keys]


def align_measures(
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    prefix: str = MIGRATED_PREFIX,
    overrides: Mapping[str, str] = PAIR_OVERRIDES,
) -> list[MeasurePair]:
    """Pair every migrated measure with a legacy column.

    ``override`` pairs come from the explicit table; ``normalized`` pairs have
    equal loose names once the prefix is dropped; a migrated measure without
    a legacy column is ``zero_fill`` (its legacy value is the constant 0).
    """
    by_override = {right: left for left, right in overrides.items() if left in left_columns}
    by_loose = {}
    for c in left_columns:
        by_loose.setdefault(column_stem(c), c)
    pairs = []
    for right in right_columns:
        measure = right[len(prefix):] if right.startswith(prefix) else right
        if right in by_override:
            pairs.append(MeasurePair(measure, by_override[right], right, "override"))
        elif column_stem(right, prefix) in by_loose:
            pairs.append(MeasurePair(measure, by_loose[column_stem(right, prefix)], right, "normalized"))
        else:
            pairs.append(MeasurePair(measure, None, right, "zero_fill"))
    return pairs


def alignment_frame(spark: SparkSession, pairs: Sequence[MeasurePair]) -> DataFrame:
    return spark.createDataFrame(
        [(p.measure, p.left_name, p.right_name, p.pairing) for p in pairs],
        "measure string, left_name string, right_name string, pairing string",
    )


def unpaired_measures(
    spark: SparkSession, left_columns: Sequence[str], right_columns: Sequence[str], prefix: str = MIGRATED_PREFIX
) -> DataFrame:
    """Measure names on only one side after loose normalisation: ``side, name``."""
    left = spark.createDataFrame([(c, column_stem(c)) for c in left_columns], "name string, loose string")
    right = spark.createDataFrame([(c, column_stem(c, prefix)) for c in right_columns], "name string, loose string")
    left_only = left.join(right.select("loose").distinct(), "loose", "left_anti").select(
        F.lit("left").alias("side"), "name"
    )
    right_only = right.join(left.select("loose").distinct(), "loose", "left_anti").select(
        F.lit("right").alias("side"), "name"
    )
    return left_only.unionByName(right_only)


def side_totals(
    df: DataFrame,
    keys: Mapping[str, Column],
    values: Mapping[str, str | None],
    value_type: str = RECONCILE_VALUE,
    null_as_zero: bool = True,
) -> DataFrame:
    """Per key, each measure summed and cast to ``value_type``; sums without a value are 0 or stay NULL.

    ``values`` maps the shared measure name to the side's column, or to None
    for a measure the side lacks.
    """
    keyed = df.select(*[expr.alias(name) for name, expr in keys.items()], *[F.col(quote(c)) for c in values.values() if c])
    aggs = []
    for i, (measure, column) in enumerate(values.items()):
        inner = f"sum({quote(column)})" if column else "NULL"
        inner = f"coalesce({inner}, 0)" if null_as_zero else inner
        aggs.append(F.expr(f"CAST({inner} AS {value_type}) AS v_{i}"))
    return keyed.groupBy(*keys).agg(*aggs)


def diff_measures(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: float = 0.01,
    value_type: str = RECONCILE_VALUE,
) -> DataFrame:
    """Long differences between two wide aggregates with columns ``v_0..v_n``.

    Keys match only when all are equal and non-NULL, so a NULL key shows up on
    both sides.  A missing side counts 0 for the difference and stays NULL in
    its value column.  Rows with ``abs(left - right) <= tolerance`` are dropped.
    """
    n = len(measures)
    lside = left.selectExpr(
        *[f"{quote(k)} AS l_{k}" for k in keys], "true AS l_here", *[f"v_{i} AS l_{i}" for i in range(n)]
    )
    rside = right.selectExpr(
        *[f"{quote(k)} AS r_{k}" for k in keys], "true AS r_here", *[f"v_{i} AS r_{i}" for i in range(n)]
    )
    cond = None
    for k in keys:
        c = F.col(f"l_{k}") == F.col(f"r_{k}")
        cond = c if cond is None else cond & c
    joined = lside.join(rside, cond, "full_outer")
    key_exprs = [f"coalesce(l_{k}, r_{k}) AS {quote(k)}" for k in keys]
    flags = ["l_here IS NOT NULL AS l_here", "r_here IS NOT NULL AS r_here"]
    narrowed = joined.selectExpr(*key_exprs, *flags, *[f"l_{i}" for i in range(n)], *[f"r_{i}" for i in range(n)])
    pairs = [
        (m, f"named_struct('l', l_{i}, 'r', r_{i})")
        for i, m in enumerate(measures)
    ]
    long = narrowed.selectExpr(*long_rows([*keys, "l_here", "r_here"], pairs, ("measure", "lr")))
    wide_value = "decimal(37,6)"
    lval = F.col("lr.l").cast(wide_value)
    rval = F.col("lr.r").cast(wide_value)
    difference = (F.coalesce(lval, F.lit(0)) - F.coalesce(rval, F.lit(0))).cast(value_type)
    status = (
        F.when(F.col("l_here") & F.col("r_here"), F.lit("DIFFERENT"))
        .when(F.col("l_here"), F.lit("LEFT_ONLY"))
        .otherwise(F.lit("RIGHT_ONLY"))
    )
    out = long.select(
        *keys,
        "measure",
        F.when(F.col("l_here"), F.col("lr.l")).cast(value_type).alias("left_value"),
        F.when(F.col("r_here"), F.col("lr.r")).cast(value_type).alias("right_value"),
        difference.alias("difference"),
        status.alias("status"),
    )
    return out.where(F.abs(F.col("difference")) > F.lit(tolerance))


def differing_totals(left: DataFrame, right: DataFrame, key: str, pairs: Sequence[MeasurePair], tolerance: float = 0.01) -> DataFrame:
    """The ``key`` and ``measure`` whose totals differ between the sides; a NULL key is a group, a missing side counts 0."""
    names = [(p.measure, f"v_{i}") for i, p in enumerate(pairs)]
    sides = [
        side_totals(df, {key: F.col(key)}, columns).selectExpr(*long_rows([key], names, ("measure", "value"))).withColumn("sign", F.lit(sign))
        for df, columns, sign in (
            (left, {p.measure: p.left_name for p in pairs}, 1), (right, {p.measure: p.right_name for p in pairs}, -1),
        )
    ]
    both = sides[0].unionByName(sides[1]).groupBy(key, "measure").agg(F.sum(F.col("value") * F.col("sign")).alias("difference"))
    return both.where(F.abs("difference") > F.lit(tolerance))


def explain_differences(
    found: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], detail: str, measures: Sequence[str]
) -> DataFrame:
    """The ``detail`` values whose sides differ, for every row of ``found`` (as ``diff_measures`` returns it).

    ``left`` and ``right`` are wide totals per ``keys`` and ``detail``.  A difference that exists on one
    side only looks at that side; its NULL keys mean the rows with that NULL.
    """
    pairs = [(m, f"v_{i}") for i, m in enumerate(measures)]
    differing = found.select(*keys).distinct().alias("d")

    def concerned(totals: DataFrame) -> DataFrame:
        """Only groups with a difference are worth expanding to their measures."""
        same = reduce(and_, [F.col(f"d.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys])
        return totals.alias("w").join(differing, same, "left_semi")

    sides = [
        concerned(totals).selectExpr(*long_rows([*keys, detail], pairs, ("measure", "value"))).withColumn("side", F.lit(side))
        for side, totals in (("LEFT_ONLY", left), ("RIGHT_ONLY", right))
    ]
    rows = sides[0].unionByName(sides[1]).alias("t")
    same = F.col("f.measure") == F.col("t.measure")
    for k in keys:
        same &= F.col(f"f.{k}").eqNullSafe(F.col(f"t.{k}"))
    met = found.alias("f").join(rows, same).where("f.status IN ('DIFFERENT', t.side)")
    out = met.groupBy(*[f"f.{k}" for k in keys], "f.measure", "f.status", f"t.{detail}").agg(
        F.max(F.when(F.col("t.side") == "LEFT_ONLY", F.col("t.value"))).alias("left_value"),
        F.max(F.when(F.col("t.side") == "RIGHT_ONLY", F.col("t.value"))).alias("right_value"),
    )
    difference = F.expr("CAST(coalesce(left_value, 0) - coalesce(right_value, 0) AS " + RECONCILE_VALUE + ")")
    return out.withColumn("difference", difference).where("difference != 0")


def side_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Both sides' wide totals stacked with a ``side`` column."""
    cols = [*[quote(k) for k in keys], *[f"v_{i} AS {quote(m)}" for i, m in enumerate(measures)]]
    return left.selectExpr("'left' AS side", *cols).unionByName(right.selectExpr("'right' AS side", *cols))
