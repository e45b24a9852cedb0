"""Running totals over fact files as they land, with checkpointed progress.

The fact arrives as Parquet files in a landing folder, oldest loads first.  A
file-stream source picks them up a few files per micro-batch; the aggregation
state and the source offsets live in the checkpoint folder, so a stopped or
failed query restarts exactly where it left off.  Late loads (rows arriving
months after their period) are welcome: there is no watermark, because the
state is one row per period and source, which stays small however long the
history grows.

Each micro-batch hands the complete, current totals to ``foreachBatch``,
which overwrites a small Parquet snapshot.  Replaying a batch after a failure
rewrites the same snapshot, so the sink is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.keys import is_late_load
from ledgerline.sources.fact_schema import fact_schema

DEC2 = "decimal(38,2)"


def read_fact_stream(
    spark: SparkSession, landing: str, schema: T.StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The landing folder as a stream, in file arrival order; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema or fact_schema())
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def period_totals(stream: DataFrame) -> DataFrame:
    """Row count and summed amounts per period and source (NULL source a group)."""
    return stream.groupBy("period", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast(DEC2).alias("volume"),
        F.coalesce(F.sum("txns"), F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce(F.sum("total_commission"), F.lit(0)).cast(DEC2).alias("total_commission"),
        F.coalesce(F.sum("acquirer_commission"), F.lit(0)).cast(DEC2).alias("acquirer_commission"),
    )


def late_loads(stream: DataFrame, grace_days: int = 30) -> DataFrame:
    """Per period, the rows loaded after the month closed plus the grace period."""
    late = stream.where(is_late_load("loaded_at", "period", grace_days))
    return late.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast(DEC2).alias("late_volume"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def snapshot_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that overwrites ``sink`` with the complete totals."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    return write


# The aggregation state is one row per period (and source): a few state-store
# partitions hold it, where one per shuffle partition would commit hundreds of
# tiny stores on every micro-batch.
STATE_PARTITIONS = 8


def start_totals(
    aggregated: DataFrame,
    checkpoint: str,
    sink: str,
    name: str | None = None,
    available_now: bool = True,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a complete-mode query that keeps ``sink`` equal to the running totals.

    A streaming query runs on its own copy of the session, so the number of
    state partitions is set only while the query starts (on restart the
    checkpoint keeps the number it was created with).
    """
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = aggregated.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_until_caught_up(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    build: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file that has landed (resuming from the checkpoint) and return the totals."""
    stream = read_fact_stream(spark, landing, files_per_batch=files_per_batch)
    query = start_totals(build(stream), checkpoint, sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return spark.read.parquet(sink)


def stream_period_totals(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running totals per period and source of the landed fact files."""
    out = run_until_caught_up(spark, landing, checkpoint, sink, period_totals, files_per_batch)
    return out.select("period", "source", "rows", "volume", "txns", "total_commission", "acquirer_commission")


def stream_late_loads(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Late-load counts, volume and newest load time per period of the landed fact files."""
    out = run_until_caught_up(spark, landing, checkpoint, sink, late_loads, files_per_batch)
    return out.select("period", "late_rows", "late_volume", "last_loaded_at")
