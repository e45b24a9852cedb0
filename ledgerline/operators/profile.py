"""Measure profiles: wide totals per grain, returned in long form.

The plan is always *aggregate, then unpivot*: one hash aggregate computes every
measure's sum per group (partial aggregation map-side, one shuffle), and only
the aggregated rows are expanded to one row per measure.  Expanding first would
shuffle hundreds of rows per fact row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.guards import quote
from ledgerline.functions.keys import next_month, numeric_key, sponsored_merchant_text
from ledgerline.functions.names import loose_name
from ledgerline.operators.filters import filter_sources
from ledgerline.sources.tables import scan_period
from ledgerline.operators.statement import order_result

# Numeric columns of the fact that identify rather than measure; never summed.
NOT_MEASURES = ("period", "mcc", "document_number", "document_type")

PROFILE_VALUE = "decimal(38,8)"


@dataclass(frozen=True)
class ProfileOptions:
    """Month (None for all), sources to leave out (NULL source kept), materiality, merchants (none: all), sorting."""

    period: int | None = 202608
    excluded_sources: tuple[str, ...] = ("SUB",)
    min_abs: float = 0
    sponsored_key: bool = False
    merchants: tuple[int, ...] = ()
    ordered: bool = False


def discover_measures(df: DataFrame, exclude: Sequence[str] = NOT_MEASURES) -> list[str]:
    """Every numeric column except the excluded keys, in schema order."""
    skip = {c.lower() for c in exclude}
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name.lower() not in skip
    ]
    if not names:
        raise ValueError("no numeric measure column left to profile")
    return names


def resolve_measures(
    df: DataFrame, requested: Sequence[str], exclude: Sequence[str] = NOT_MEASURES
) -> list[str]:
    """Measure columns whose loose name equals a requested loose name.

    Every colliding column is kept, a column matched twice counts once, and the
    result is in schema order.  Raises ``ValueError`` when nothing resolves.
    """
    wanted = {loose_name(r) for r in requested}
    out = [c for c in discover_measures(df, exclude) if loose_name(c) in wanted]
    if not out:
        raise ValueError(f"none of the requested measures resolves: {list(requested)}")
    return out


def unresolved_requests(
    df: DataFrame, requested: Sequence[str], exclude: Sequence[str] = NOT_MEASURES
) -> list[tuple[str, str]]:
    """Requested names that resolve to no measure, with ``missing`` or ``not_numeric``."""
    measures = {loose_name(m) for m in discover_measures(df, exclude)}
    columns = {loose_name(c) for c in df.columns}
    out = []
    for r in requested:
        loose = loose_name(r)
        if loose not in measures:
            out.append((r, "not_numeric" if loose in columns else "missing"))
    return out


def measure_resolution(
    spark: SparkSession, df: DataFrame, requested: Sequence[str], exclude: Sequence[str] = NOT_MEASURES
) -> DataFrame:
    """How each requested name resolved: ``requested, measure, status``.

    ``resolved`` rows name the matched measure; a request matching no measure
    gets one row with NULL measure and ``not_numeric`` (it matches a column
    that is not a measure) or ``missing``.  The matching is a join of the
    request list with the schema catalogue on the loose name.
    """
    measures = set(discover_measures(df, exclude))
    catalogue = spark.createDataFrame(
        [(f.name, loose_name(f.name), f.name in measures) for f in df.schema.fields],
        "column string, loose string, is_measure boolean",
    )
    asks = spark.createDataFrame(
        [(i, r, loose_name(r)) for i, r in enumerate(requested)], "ordinal int, requested string, loose string"
    )
    matched = asks.join(catalogue, "loose", "left")
    hits = matched.where(F.col("is_measure")).select(
        "requested", F.col("column").alias("measure"), F.lit("resolved").alias("status")
    )
    per_ask = matched.groupBy("ordinal", "requested").agg(
        F.max(F.col("is_measure").cast("int")).alias("any_measure"),
        F.count("column").alias("any_column"),
    )
    misses = per_ask.where(F.coalesce(F.col("any_measure"), F.lit(0)) == 0).select(
        "requested",
        F.lit(None).cast("string").alias("measure"),
        F.when(F.col("any_column") > 0, F.lit("not_numeric")).otherwise(F.lit("missing")).alias("status"),
    )
    return hits.unionByName(misses)


def merchant_key(options: ProfileOptions) -> Column:
    text = sponsored_merchant_text() if options.sponsored_key else F.col("merchant_code")
    return numeric_key(text)


def profile_rows(fact: DataFrame, options: ProfileOptions) -> DataFrame:
    """Fact rows of the profile's month and sources with the ``merchant`` key."""
    rows = filter_sources(scan_period(fact, options.period), options.excluded_sources, exclude=True)
    rows = rows.withColumn("merchant", merchant_key(options))
    return rows.where(F.col("merchant").isin(*options.merchants)) if options.merchants else rows


def wide_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum every measure per ``keys`` in one aggregate; an all-NULL sum stays NULL."""
    return df.groupBy(*keys).agg(*[F.expr(f"sum({quote(m)}) AS {quote(m)}") for m in measures])


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def long_rows(keys: Sequence[str], pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> list[str]:
    """``selectExpr`` items that turn one wide row into one row per ``(label, value)`` pair.

    Uses ``inline(array(named_struct(...)))``, which generates far less code
    than ``unpivot`` over hundreds of columns.
    """
    label, value = names
    structs = ", ".join(
        f"named_struct('{label}', {_string_literal(lab)}, '{value}', {expr})" for lab, expr in pairs
    )
    return [*[quote(k) for k in keys], f"inline(array({structs}))"]


def unpivot_measures(
    totals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    min_abs: float = 0,
    value_type: str = PROFILE_VALUE,
) -> DataFrame:
    """Wide to long: ``keys..., measure, value``; drops NULL and immaterial totals.

    A total is kept when it is not NULL and ``abs(total) > min_abs`` on the
    exact sum; the kept value is cast to ``value_type``.
    """
    pairs = [
        (m, f"CASE WHEN abs({quote(m)}) > {float(min_abs)!r} THEN CAST({quote(m)} AS {value_type}) END")
        for m in measures
    ]
    long = totals.selectExpr(*long_rows(keys, pairs, ("measure", "value")))
    return long.where(F.col("value").isNotNull())


def adjoining_months(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``period, merchant, now, before``: a merchant's totals of each month and of the month before.

    ``totals`` has one row per period and merchant.  Either side is NULL when that month has no row.
    """
    months = Window.partitionBy("merchant").orderBy("period")
    rows = totals.select("merchant", "period", F.struct(*[F.col(quote(m)) for m in measures]).alias("now"))
    rows = rows.select(
        "*", F.lag(F.struct("period", "now")).over(months).alias("last"), F.lead("period").over(months).alias("next")
    )
    before = F.when(next_month("last.period") == F.col("period"), F.col("last.now"))
    this = F.struct("period", "now", before.alias("before"))
    nothing = F.when(F.lit(False), F.col("now"))
    ended = F.struct(next_month("period").alias("period"), nothing.alias("now"), F.col("now").alias("before"))
    goes_on = F.coalesce(F.col("next") == next_month("period"), F.lit(False))
    return rows.select("merchant", F.explode(F.when(goes_on, F.array(this)).otherwise(F.array(this, ended))).alias("m")).select("merchant", "m.*")


def unpivot_months(months: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``period, merchant, measure, value, previous_value`` of ``adjoining_months``; a total of 0 counts as none."""
    def total(side: str, measure: str) -> str:
        name = f"{side}.{quote(measure)}"
        return f"CASE WHEN abs({name}) > 0.0D THEN CAST(CAST({name} AS {PROFILE_VALUE}) AS decimal(37,8)) END"

    structs = ", ".join(
        f"named_struct('measure', {_string_literal(m)}, 'value', {total('now', m)}, 'previous_value', {total('before', m)})"
        for m in measures
    )
    return months.selectExpr("period", "merchant", f"inline(array({structs}))")


# Whole-stage code generation stops at 100 fields per stage; a decimal sum keeps
# two buffer fields (sum and an empty flag), other sums one.
CODEGEN_FIELD_BUDGET = 90


def measure_chunks(df: DataFrame, measures: Sequence[str], budget: int = CODEGEN_FIELD_BUDGET) -> list[list[str]]:
    """Split ``measures`` into groups whose aggregate buffers fit the code-generation budget."""
    chunks: list[list[str]] = [[]]
    used = 0
    for m in measures:
        cost = 2 if isinstance(df.schema[m].dataType, T.DecimalType) else 1
        if chunks[-1] and used + cost > budget:
            chunks.append([])
            used = 0
        chunks[-1].append(m)
        used += cost
    return chunks


def long_totals(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], min_abs: float = 0
) -> DataFrame:
    """Long totals ``keys..., measure, value`` of many measures, aggregated in chunks.

    Each chunk is one aggregate small enough for whole-stage code generation,
    expanded to long form and unioned with the others.  On a columnar fact
    every chunk scans only its own columns, so the chunks together read the
    data once; measured on 390 measures over all months this halved the warm
    run time against a single aggregate with several hundred buffer fields.
    """
    parts = [
        unpivot_measures(wide_totals(rows, keys, chunk), keys, chunk, min_abs)
        for chunk in measure_chunks(rows, measures)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile(
    fact: DataFrame, measures: Sequence[str], options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Long per-merchant totals: ``period, merchant, measure, value``; with ``ordered`` sorted by the first three."""
    rows = profile_rows(fact, options)
    totals = long_totals(rows, ["period", "merchant"], measures, options.min_abs)
    return order_result(totals, ["period", "merchant", "measure"], options.ordered)


def first_n_groups(rows: DataFrame, n: int, keys: Sequence[str] = ("merchant", "period")) -> DataFrame:
    """The first ``n`` groups by ascending keys, NULL first: a top-k of at most ``n`` rows."""
    distinct = rows.select(*keys).distinct()
    return distinct.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def first_n_merchants(
    fact: DataFrame, measures: Sequence[str], n: int = 500, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Trial profile restricted to the first ``n`` merchant-period groups.

    The group keys are chosen from a narrow distinct before any measure is
    summed; they are at most ``n`` rows, so the semi join broadcasts a side
    whose size is bounded by the parameter.
    """
    rows = profile_rows(fact, options)
    chosen = F.broadcast(first_n_groups(rows, n))
    cond = (F.col("r.period") == F.col("k.period")) & F.col("r.merchant").eqNullSafe(F.col("k.merchant"))
    picked = rows.alias("r").join(chosen.alias("k"), cond, "left_semi")
    return long_totals(picked, ["period", "merchant"], measures, options.min_abs)


def pivot_profile(long: DataFrame, merchants: Sequence[int], prefix: str = "m_") -> DataFrame:
    """Measures as rows and the listed merchants as columns, gaps filled with 0.

    The merchant list is explicit, so the pivot has a fixed width and needs no
    extra job to find its values.
    """
    keep = long.where(F.col("merchant").isin(*merchants))
    wide = keep.groupBy("measure").pivot("merchant", list(merchants)).agg(F.sum("value"))
    vtype = long.schema["value"].dataType.simpleString()
    cols = [
        F.coalesce(F.col(str(m)), F.lit(0).cast(vtype)).cast(vtype).alias(f"{prefix}{m}") for m in merchants
    ]
    return wide.select("measure", *cols)


def profile_size(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Dry run: distinct usable merchants, measure count and their product (an estimate)."""
    n = len(measures)
    return rows.agg(F.count_distinct("merchant").alias("merchants")).select(
        F.col("merchants").cast("bigint").alias("merchants"),
        F.lit(n).cast("int").alias("measures"),
        (F.col("merchants") * F.lit(n)).cast("bigint").alias("estimated_rows"),
    )


def measure_audit(spark: SparkSession, rows: DataFrame, measures: Sequence[str], table: DataFrame) -> DataFrame:
    """Position, name and type of each measure with non-NULL and non-zero row counts.

    Each row is expanded to one small ``(measure, non_null, non_zero)`` record
    per measure inside the scan stage and counted by a partial aggregate keyed
    by measure, so only a few hundred rows per task are shuffled and the code
    stays small (a single aggregate with two counters per measure would
    generate one enormous class).
    """
    pairs = [(m, f"named_struct('nn', {quote(m)} IS NOT NULL, 'nz', {quote(m)} <> 0)") for m in measures]
    flags = rows.selectExpr(*long_rows([], pairs, ("measure", "f")))
    counts = flags.groupBy("measure").agg(
        F.count_if(F.col("f.nn")).alias("nn"), F.count_if(F.coalesce(F.col("f.nz"), F.lit(False))).alias("nz")
    )
    positions = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)}
    catalogue = spark.createDataFrame(
        [(positions[m][0], m, positions[m][1]) for m in measures], "position int, measure string, data_type string"
    )
    out = catalogue.join(counts, "measure", "left")
    return out.select(
        "position",
        "measure",
        "data_type",
        F.coalesce(F.col("nn"), F.lit(0)).cast("bigint").alias("non_null_rows"),
        F.coalesce(F.col("nz"), F.lit(0)).cast("bigint").alias("non_zero_rows"),
    )
