"""Writers: partitioned Parquet tables, partition replacement and small state files.

Every writer replaces whole partitions, so a rerun of the same months gives
the same table (idempotent), and months not being written are untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.keys import is_valid_month
from ledgerline.sources.fact_schema import fact_schema, schema_problems


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("period",)) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    The rows of a partition are brought together first, in pieces of the advised size, so that
    not every task writes a small file into every partition.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: int | str) -> None:
    """Replace one partition with ``df`` (which lacks ``column``), even when ``df`` is empty."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str], column_types: dict[str, str]) -> DataFrame:
    """Read a partitioned table back with the given column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in columns])


def export_result(df: DataFrame, path: str, partition_by: Sequence[str] = ("period",)) -> None:
    """Export a (possibly very large) result as Parquet instead of returning it to a client."""
    write_partitions(df, path, partition_by)


def missing_columns(spark: SparkSession, files: Sequence[str], names: Sequence[str]) -> dict[str, str]:
    """Columns that some Parquet file lacks, each with one such file.

    Spark reads a column that a file lacks as NULL, so the footers are compared one by one, in
    tasks.  Partition columns stand in the path instead.
    """
    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                system, path = FileSystem.from_uri(file)
                have = set(pq.read_schema(path, filesystem=system).names)
                found += [(name, file) for name in names if name not in have and f"/{name}=" not in file]
            yield pd.DataFrame(found, columns=["name", "file"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200) or 1)
    lacked = listed.mapInPandas(lacking, "name string, file string").groupBy("name").agg(F.min("file").alias("file"))
    return {r["name"]: r["file"] for r in lacked.collect()}


def ingest_fact(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    declared: T.StructType | None = None,
) -> DataFrame:
    """Load raw fact files into a period-partitioned table, quarantining rows without a valid month.

    Fails when any file lacks a declared column or holds it with another type.
    Valid rows are written unchanged, with repeats and undeclared columns; a
    rerun replaces the periods it writes.  Quarantined rows go to
    ``quarantine_path`` in a partition named by a digest of the input's full
    path, so a rerun replaces the quarantine of this input only, also by none.
    Returns ``period, rows`` for the periods written, read back from the table.
    """
    declared = declared or fact_schema()
    raw = spark.read.option("mergeSchema", "true").parquet(source_path)
    problems = schema_problems(raw.schema, declared)
    if not problems:
        lacking = missing_columns(spark, raw.inputFiles(), declared.names)
        problems = [f"missing column {name} in {file}" for name, file in sorted(lacking.items())]
    if problems:
        raise ValueError("fact files do not match the declared schema: " + "; ".join(problems))
    further = [name for name in raw.columns if name not in declared.names]
    rows = raw.select(*[f"`{name}`" for name in [*declared.names, *further]])
    valid = is_valid_month("period")
    write_partitions(rows.where(valid), table_path)
    batch = hashlib.sha256(source_path.rstrip("/").encode()).hexdigest()[:32]
    replace_partition(rows.where(~valid), quarantine_path, "input", batch)
    written = rows.where(valid).select("period").distinct()
    table = spark.read.parquet(table_path)
    counts = table.join(F.broadcast(written), "period", "left_semi").groupBy("period").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(F.col("period").cast("int").alias("period"), F.col("rows").cast("bigint").alias("rows"))


def write_state(spark: SparkSession, path: str, values: dict) -> None:
    """Store a one-row state record (such as a watermark) next to a table."""
    spark.createDataFrame([values]).coalesce(1).write.mode("overwrite").json(path)


def read_state(spark: SparkSession, path: str, schema: str) -> dict | None:
    """The stored state record, or None when nothing was stored yet."""
    try:
        rows = spark.read.schema(schema).json(path).collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None
