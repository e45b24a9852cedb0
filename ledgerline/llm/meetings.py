"""Comparing members of a group that are still in different classes.

Groups hold texts that may be similar.  Comparing every two of them as rows would make as many rows as a
group has pairs.  Here the members of a group are read together, compared inside the task, and only links
that join two classes leave it.  The class with most members of a group stays where it is and all others look
for partners.  Large groups are dealt out in blocks of bounded size, so that several tasks share them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import saved

#: Members of a group on either side of one comparison.
BLOCK = 512
_FEATURES = 4096


def waiting_members(members: DataFrame) -> DataFrame:
    """``group, doc_id, own, seeks, seekers, size``: the members of all groups that hold more than one class.

    ``members`` holds ``group, doc_id, own``, with ``own`` the class so far.
    """
    counts = members.groupBy("group", "own").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("group").agg(F.sum("n").alias("size"), F.max(F.struct("n", "own")).alias("main")).where("main.n < size")
    mixed = saved(mixed.select("group", "size", F.expr("size - main.n").alias("seekers"), F.col("main.own").alias("main")), "mixed")
    return members.join(mixed, "group").select("group", "doc_id", "own", F.expr("own != main").alias("seeks"), "seekers", "size")


def dealt_out(waiting: DataFrame) -> DataFrame:
    """Adds ``block`` and ``looks``, so that every seeker looks once at every member of its group; sorted by block."""

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK)

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), blocks(count) - 1)

    def place(row: Column, column: Column, looks: bool) -> Column:
        return F.struct(F.xxhash64("group", row, column).alias("block"), F.lit(looks).alias("looks"))

    row, column = (F.pmod(F.xxhash64("doc_id"), blocks(count)) for count in ("seekers", "size"))
    found = F.transform(numbers("seekers"), lambda i: place(i, column, False))
    looking = F.transform(numbers("size"), lambda i: place(row, i, True))
    places = F.explode(F.when(F.col("seeks"), F.concat(found, looking)).otherwise(found))
    dealt = waiting.withColumn("place", places).select("*", "place.*").drop("place", "group", "seeks", "seekers", "size")
    # A fixed number of partitions, as the work lies in the comparisons and not in the size of the rows.
    partitions = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, "block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if held and low < high and held[0]["block"][0].as_py() != block[low]:
                yield pa.Table.from_batches(held)
                held = []
            if low < high:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def shared_weight(text: np.ndarray, feature: np.ndarray, weight: np.ndarray, looks: np.ndarray) -> np.ndarray:
    """The weight that each text that looks shares with each other one, or a little more where it differs in the two.

    ``text`` numbers the text of every ``feature``; a text lists a feature once.
    """
    _, feature, counts = np.unique(feature, return_inverse=True, return_counts=True)
    number = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[feature]
    order = np.argsort(number, kind="stable")
    number, text, root = number[order], text[order], np.sqrt(weight[order])
    shared = np.zeros((looks.sum(), (~looks).sum()), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, _FEATURES):
        low, high = np.searchsorted(number, (start, start + _FEATURES))
        table = np.zeros((len(looks), min(_FEATURES, int(number[-1]) + 1 - start)), np.float32)
        table[text[low:high], number[low:high] - start] = root[low:high]
        shared += table[looks] @ table[~looks].T
    return shared


def joining_pairs(own: np.ndarray, looks: np.ndarray, likely: np.ndarray, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Similar pairs that join all classes with similar texts; texts already joined are not compared.

    ``likely`` holds for each text that looks and each other one how promising they are, 0 for those that cannot be similar.
    """
    rows, columns = np.flatnonzero(looks), np.flatnonzero(~looks)
    i, j = np.nonzero((likely > 0) & (own[rows][:, None] != own[columns]))
    label, found = own.copy(), []
    for k in np.argsort(-likely[i, j], kind="stable"):
        a, b = int(rows[i[k]]), int(columns[j[k]])
        if label[a] != label[b] and similar(a, b):
            found.append((a, b))
            label[label == label[b]] = label[a]
    return found
