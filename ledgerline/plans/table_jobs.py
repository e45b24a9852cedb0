"""Jobs that maintain tables: ingestion, export, monthly profile upsert, incremental margins.

Each job takes the folder it writes to; when none is given it takes a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import profile as P
from ledgerline.operators.chart import StatementOptions
from ledgerline.operators.statement import MARGIN_COLUMNS, REPORT_GRAIN, segment_margins
from ledgerline.session import new_folder, shared_root
from ledgerline.sources import sinks
from ledgerline.sources.tables import FACT, read_fact, read_segments, table_path

PROFILE_COLUMNS = ["period", "merchant", "measure", "value"]
PROFILE_TYPES = {"period": "int", "merchant": "bigint", "value": P.PROFILE_VALUE}
MARGIN_TABLE_COLUMNS = [*REPORT_GRAIN, *MARGIN_COLUMNS]
REFRESH_WATERMARK = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)


def ingest_fact(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the raw fact files into a period-partitioned table with a quarantine for bad months.

    The table is written where the readers look for the fact
    (``<target>/profit_base.parquet``), so every job can run on ``target``
    and its period filters prune whole partitions.
    """
    target = target or new_folder(spark, "fact_table")
    return sinks.ingest_fact(
        spark, table_path(base, FACT), table_path(target, FACT), f"{target.rstrip('/')}/{FACT}_quarantine"
    )


def export_profile(
    spark: SparkSession, base: str, target: str | None = None, periods: Sequence[int] | None = None
) -> DataFrame:
    """Write the long profile of every period (or of ``periods``) partitioned by period; read it back.

    Only the partitions of the profiled periods are replaced, so exporting a
    subset of months later leaves the other months as they were.
    """
    target = target or new_folder(spark, "profile_export")
    fact = read_fact(spark, base)
    if periods:
        fact = fact.where(F.col("period").isin(*periods))
    long = P.profile(fact, P.discover_measures(fact), P.ProfileOptions(period=None))
    sinks.export_result(long, target)
    return sinks.read_partitioned(spark, target, PROFILE_COLUMNS, PROFILE_TYPES)


def merge_period(spark: SparkSession, target: str, rows: DataFrame, period: int) -> dict[str, int]:
    """Merge one period's profile into the target keyed by ``(period, merchant, measure)``.

    Matching keys take the new value, new keys are inserted and keys of that
    period missing from ``rows`` are deleted: the period's partition ends up
    equal to ``rows``, and other periods are untouched.  Returns counts of
    inserted, updated, deleted and unchanged keys; when nothing changes the
    partition is not rewritten.  The new rows feed both the counts and the
    write, so they are checkpointed once to the shared checkpoint folder
    instead of being computed twice.
    """
    shared_root(spark)
    rows = rows.checkpoint()
    new = rows.select("merchant", "measure", F.col("value").alias("new_value"))
    try:
        old = spark.read.parquet(f"{target}/period={period}").select(
            "merchant", "measure", F.col("value").alias("old_value")
        )
    except AnalysisException:
        old = spark.createDataFrame([], f"merchant bigint, measure string, old_value {P.PROFILE_VALUE}")
    cond = F.col("o.merchant").eqNullSafe(F.col("n.merchant")) & (F.col("o.measure") == F.col("n.measure"))
    joined = old.alias("o").join(new.alias("n"), cond, "full_outer")
    stats = joined.agg(
        F.count_if(F.col("o.measure").isNull()).alias("inserted"),
        F.count_if(F.col("n.measure").isNull()).alias("deleted"),
        F.count_if(F.col("o.measure").isNotNull() & F.col("n.measure").isNotNull()
                   & ~F.col("old_value").eqNullSafe(F.col("new_value"))).alias("updated"),
        F.count_if(F.col("o.measure").isNotNull() & F.col("n.measure").isNotNull()
                   & F.col("old_value").eqNullSafe(F.col("new_value"))).alias("unchanged"),
    ).first().asDict()
    if stats["inserted"] or stats["deleted"] or stats["updated"]:
        sinks.replace_partition(rows.select("merchant", "measure", "value"), target, "period", period)
    return stats


def upsert_monthly_profile(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    periods: Sequence[int] = (202601, 202602, 202603, 202604, 202605, 202606, 202607, 202608, 202608),
) -> DataFrame:
    """Keep a long profile table current by merging each month's profile in turn; read it back."""
    target = target or new_folder(spark, "profile_table")
    fact = read_fact(spark, base)
    measures = P.discover_measures(fact)
    for period in periods:
        rows = P.profile(fact, measures, P.ProfileOptions(period=period))
        merge_period(spark, target, rows, period)
    return sinks.read_partitioned(spark, target, PROFILE_COLUMNS, PROFILE_TYPES)


def _margins(fact: DataFrame, segments: DataFrame, options: StatementOptions) -> DataFrame:
    m = segment_margins(fact, segments, options)
    return m.select(*REPORT_GRAIN, *[F.col(c).cast("double").alias(c) for c in MARGIN_COLUMNS])


def incremental_margin_refresh(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    lo: int = 202301,
    hi: int = 202608,
    initial_watermark: datetime.datetime = REFRESH_WATERMARK,
) -> DataFrame:
    """Build segment margins from rows loaded before a watermark, then refresh only restated periods.

    The refresh finds the periods that received rows at or after the stored
    watermark (a list bounded by the number of months), recomputes their
    margins from all rows and replaces just those partitions.  The watermark
    is advanced past the newest load only after the refresh succeeded.
    """
    target = target or new_folder(spark, "segment_margins")
    table, state = f"{target}/margins", f"{target}/_watermark"
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    wm_micros = _epoch_micros(initial_watermark)

    before = fact.where(F.col("loaded_at") < F.timestamp_micros(F.lit(wm_micros)))
    sinks.write_partitions(_margins(before, segments, StatementOptions(lo=lo, hi=hi)), table)
    sinks.write_state(spark, state, {"watermark_micros": wm_micros})

    refresh_margins(spark, fact, segments, table, state, lo, hi)
    return sinks.read_partitioned(spark, table, MARGIN_TABLE_COLUMNS, {"period": "int"})


def refresh_margins(
    spark: SparkSession, fact: DataFrame, segments: DataFrame, table: str, state: str, lo: int, hi: int
) -> list[int]:
    """Recompute the margins of periods with loads at or after the stored watermark."""
    stored = sinks.read_state(spark, state, "watermark_micros bigint")
    if stored is None:
        raise ValueError(f"no stored watermark under {state}")
    watermark = F.timestamp_micros(F.lit(stored["watermark_micros"]))
    fresh = fact.where((F.col("loaded_at") >= watermark) & F.col("period").between(lo, hi))
    summary = fresh.groupBy("period").agg(F.unix_micros(F.max("loaded_at")).alias("newest")).collect()
    periods = sorted(r["period"] for r in summary)
    if periods:
        options = StatementOptions(lo=min(periods), hi=max(periods), periods=tuple(periods))
        sinks.write_partitions(_margins(fact, segments, options), table)
        newest = max(r["newest"] for r in summary)
        sinks.write_state(spark, state, {"watermark_micros": newest + 1})
    return periods


def _epoch_micros(moment: datetime.datetime) -> int:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=datetime.timezone.utc)
    delta = moment - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
