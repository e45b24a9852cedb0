"""Balanced contiguous shards by global prefix sums of text bytes.

Rows are put in one global order, each partition reports its total size, the totals are
summed into each partition's starting offset, and a row's shard follows from the offset of
its middle byte: the order is cut at equal targets.  Shard sizes therefore differ by at
most one document or one small group of equal texts, however the sizes are distributed.  Only keys and sizes are
shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_root

#: Groups up to this share of a shard's bytes are never divided; larger ones would unbalance the shards.
GROUP_SHARE = 0.01


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) plus one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def whole_groups(cut: DataFrame, group: str, size: str, most: float) -> Column:
    """The shard of each row of ``cut`` once groups of at most ``most`` bytes that a cut divides are whole again.

    A divided group goes where most of its bytes are.  ``cut`` is ordered by ``group``, which holds no NULL, so
    there are fewer divided groups than shards.
    """
    ends = cut.groupBy("shard").agg(F.min(group).alias("low"), F.max(group).alias("high")).orderBy("shard").collect()
    divided = {a["high"] for a, b in zip(ends[:-1], ends[1:], strict=True) if a["high"] == b["low"]}
    shard = F.col("shard")
    if not divided:
        return shard
    parts: dict = {}
    for r in cut.where(F.col(group).isin(*divided)).groupBy(group, "shard").agg(F.sum(size).alias("bytes")).collect():
        parts.setdefault(r[group], []).append((r["bytes"], -r["shard"]))
    for key, held in parts.items():
        if sum(size for size, _ in held) <= most:
            shard = F.when(F.col(group) == key, F.lit(-max(held)[1])).otherwise(shard)
    return shard


def shard_by_bytes(rows: DataFrame, shards: int, order: list[str], size: str = "size", group: str | None = None) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within its shard).

    ``rows`` are cut in the order of the ``order`` columns, which may hold NULLs (first) and
    ties; rows equal in all of them are interchangeable.  ``size`` is a positive number per
    row.  An empty input gives an empty result; with fewer rows than shards some stay empty.
    The ordered rows are checkpointed once, so that every later step sees the same partitions.
    With ``group``, the first column of ``order``, rows equal in it stay in one shard unless they
    hold more than ``GROUP_SHARE`` of a shard's bytes.
    """
    spark = rows.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        rows.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    totals = placed.groupBy("_part").agg(F.sum(size).alias("bytes")).orderBy("_part").collect()  # one row per partition
    starts, total = [], 0
    for r in totals:
        starts.append((r["_part"], total))
        total += r["bytes"]
    offsets = spark.createDataFrame(starts, "_part int, _start bigint")
    before = Window.partitionBy("_part").orderBy(*order, size).rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_start") + F.coalesce(F.sum(size).over(before), F.lit(0)) + F.col(size) / 2
    cut = (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order, size)))
        .checkpoint()
    )
    if group:
        cut = cut.withColumn("shard", whole_groups(cut, group, size, GROUP_SHARE * total / shards))
    pieces = cut.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    firsts, filled = [], {}
    for r in sorted(pieces.collect(), key=lambda r: (r["shard"], r["_part"])):  # at most partitions + shards rows
        firsts.append((r["_part"], r["shard"], filled.get(r["shard"], 0) - r["first"]))
        filled[r["shard"]] = filled.get(r["shard"], 0) + r["n"]
    slots = spark.createDataFrame(firsts, "_part int, shard int, _shift bigint")
    return (
        cut.join(F.broadcast(slots), ["_part", "shard"])
        .withColumn("slot", F.col("_row") + F.col("_shift"))
        .select(*rows.columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's size, checksum and place in one of ``shards`` shards of nearly equal bytes.

    Documents are ordered by a hash of their text, so equal texts lie side by side.  They stay in one
    shard unless they hold more than ``GROUP_SHARE`` of it; such a group is cut like any other run of
    rows.  NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
    )
    return shard_by_bytes(keys, shards, ["_text", "doc_id"], group="_text").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
