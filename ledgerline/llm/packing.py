"""Best-fit packing of documents into training sequences under conflict constraints.

Documents are cut into pieces no longer than a sequence and packed largest first.  Open
bins are kept in the order of their residual room; each bin carries a bitmap of the sources
and one of the duplicate clusters it holds.  A piece goes to the tightest bin with room whose
bitmaps do not conflict: the search starts at the first bin with enough room and goes on to
the next successor until one is compatible.

Rows are dealt by a hash into packing groups of bounded size, which are packed
independently, so tasks stay small at any corpus size and a hot source is spread over all
groups.  Only lengths and identities are shuffled, never texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows per packing group on average.
GROUP_ROWS = 20_000
SEQUENCE_WORDS = 2048
_BITS = 64
_PACKED = "doc_id string, piece int, start bigint, length int, bin_id bigint, position int"


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and position in the bin of each piece; pieces come largest first.

    ``sources`` and ``clusters`` hold one set bit per piece.  Two different values may share a
    bit: that can only keep pieces apart, never let two equal ones meet.
    """
    n = len(lengths)
    bins, positions = np.empty(n, np.int64), np.empty(n, np.int64)
    # Open bins sorted by residual room, in parallel arrays with ``used`` entries.
    room, number = np.empty(n + 1, np.int64), np.empty(n + 1, np.int64)
    held_sources, held_clusters = np.empty(n + 1, np.uint64), np.empty(n + 1, np.uint64)
    columns = (room, number, held_sources, held_clusters)
    used = opened = 0
    for i in range(n):
        length, source, cluster = lengths[i], sources[i], clusters[i]
        at, step, found = int(np.searchsorted(room[:used], length)), 32, -1
        while at < used:
            to = min(at + step, used)
            free = ((held_sources[at:to] & source) | (held_clusters[at:to] & cluster)) == 0
            k = int(free.argmax())
            if free[k]:
                found = at + k
                break
            at, step = to, step * 2
        if found < 0:
            entry, fill = (capacity - length, opened, source, cluster), 0
            opened += 1
        else:
            fill = capacity - room[found]
            entry = (room[found] - length, number[found], held_sources[found] | source, held_clusters[found] | cluster)
            for c in columns:
                c[found : used - 1] = c[found + 1 : used].copy()
            used -= 1
        bins[i], positions[i] = entry[1], fill
        if entry[0] > 0:
            to = int(np.searchsorted(room[:used], entry[0]))
            for c, value in zip(columns, entry, strict=True):
                c[to + 1 : used + 1] = c[to:used].copy()
                c[to] = value
            used += 1
    return bins, positions


def pack(rows: DataFrame, capacity: int = SEQUENCE_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Packs documents into bins of ``capacity``, no two pieces of one source or cluster in a bin.

    ``rows`` holds ``doc_id``, ``length``, ``source`` and ``cluster``.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its offset in the document), ``length``, ``bin_id``
    and ``position`` (its offset in the bin).  A document longer than a bin becomes several pieces,
    in different bins.  Rows of NULL or zero length get one empty piece in bin -1; a NULL source
    or cluster conflicts with nothing.  Repeated rows are packed once each.
    """
    groups = max(1, -(-rows.count() // group_rows))

    def bit(column: str) -> Column:
        return F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(column), F.lit(_BITS))).cast("int")

    pieces = (
        rows.select(
            # As text: pandas would turn whole numbers beside a NULL into inexact floats.
            F.col("doc_id").cast("string").alias("doc_id"),
            F.coalesce("length", F.lit(0)).cast("bigint").alias("whole"),
            bit("source").alias("source"),
            bit("cluster").alias("cluster"),
        )
        .withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(whole - 1, 0L), {capacity}L)")))
        .withColumn("length", F.least(F.col("whole") - F.col("start"), F.lit(capacity)).cast("int"))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    )

    def packed(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        lengths = part["length"].to_numpy(np.int64)
        n = int((lengths > 0).sum())

        def bits(name: str) -> np.ndarray:
            value = part[name].to_numpy(np.int64)[:n]
            return np.where(value < 0, np.uint64(0), np.uint64(1) << np.maximum(value, 0).astype(np.uint64))

        bins, positions = best_fit(lengths[:n], bits("source"), bits("cluster"), capacity)
        none = np.full(len(part) - n, -1, np.int64)
        return pd.DataFrame(
            {
                "doc_id": part["doc_id"].to_numpy(),
                "piece": (part["start"] // capacity).to_numpy(np.int32),
                "start": part["start"].to_numpy(),
                "length": lengths.astype(np.int32),
                "bin_id": np.concatenate([bins + (int(key[0]) << 32), none]),
                "position": np.concatenate([positions, none * 0]).astype(np.int32),
            }
        )

    result = pieces.groupBy("group").applyInPandas(packed, _PACKED)
    return result.withColumn("doc_id", F.col("doc_id").cast(rows.schema["doc_id"].dataType))
