"""Repeated passages by sparse suffix arrays.

Of all suffixes of all texts, only those are kept that start at a content-selected place: the
smallest hash of ``ANCHOR`` words among ``SPREAD`` neighbouring ones.  Any two equal passages of
``PASSAGE`` words contain such a place at the same offset.  The kept suffixes are sorted, and a
suffix that starts like a neighbour marks a match.  Matches are then extended to the left and to
the right: every passage of full length around a matching place is looked up the same way, so a
match ends exactly where the texts part.

Texts that are equal as a whole enter once.  Sorting spreads a frequent passage over as many
tasks as its rows need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import text_key, words_of
from ledgerline.operators.skew import heavy_keys, salted_left_join
from ledgerline.session import saved, shared_root

PASSAGE = 50
ANCHOR = 25
SPREAD = PASSAGE - ANCHOR + 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK_WORDS = 400_000
_ROWS = "key bigint, doc_id bigint, place int"


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words (wrapping 64-bit arithmetic)."""
    n = len(words)
    powers, inverse = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    powers[:1] = inverse[:1] = 1
    sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(powers), dtype=np.uint64)]
    hashes = (sums[length:] - sums[:-length]) * np.cumprod(inverse)[: max(n - length + 1, 0)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all full passages inside one text, the anchor of each, and the anchor hashes.

    ``words`` holds the word hashes of texts of the given ``lengths`` in a row.
    """
    hashes = rolling_hashes(words, ANCHOR)
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.int64), hashes
    end = np.repeat(np.cumsum(lengths), lengths)[: len(words) - PASSAGE + 1]
    starts = np.flatnonzero(np.arange(len(end)) + PASSAGE <= end)
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, SPREAD)[: len(end)].argmin(axis=1)
    return starts, starts + smallest[starts], hashes


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole texts with their word hashes and lengths, of bounded size unless one text is longer."""
    lengths = batch["words"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    chunk = np.cumsum(lengths) // _CHUNK_WORDS
    edges = np.r_[0, np.flatnonzero(np.diff(chunk)) + 1, len(chunk)]
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        part = batch.slice(lo, hi - lo)
        yield part, part["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64), lengths[lo:hi]


def _rows(part: pa.RecordBatch, lengths: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Keys with the text and the word number at each overall position ``at``."""
    begins = np.cumsum(lengths) - lengths
    text = np.searchsorted(begins + lengths, at, side="right")
    ids = part["doc_id"].to_numpy(zero_copy_only=False)[text]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(ids), pa.array((at - begins[text]).astype(np.int32))],
        names=["key", "doc_id", "place"],
    )


def kept_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The selected suffixes: the hash they start with, their text and their place."""
    for batch in batches:
        for part, words, lengths in _chunks(batch):
            _, anchor, hashes = anchors(words, lengths)
            at = np.unique(anchor)
            yield _rows(part, lengths, hashes[at], at)


def passages_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every full passage whose anchor is among the text's matching ``places``."""
    for batch in batches:
        for part, words, lengths in _chunks(batch):
            starts, anchor, _ = anchors(words, lengths)
            counts = part["places"].value_lengths().to_numpy(zero_copy_only=False)
            begins = np.repeat(np.cumsum(lengths) - lengths, counts)
            matching = begins + part["places"].flatten().to_numpy(zero_copy_only=False)
            at = starts[np.isin(anchor, matching)]
            yield _rows(part, lengths, rolling_hashes(words, PASSAGE)[at] if len(at) else np.empty(0, np.uint64), at)


def equal_neighbours(rows: DataFrame) -> DataFrame:
    """Rows of ``key, doc_id, place`` whose key occurs again, with ``again``: not its first occurrence.

    Rows are sorted over all partitions and compared with their neighbours.  A key that runs
    over the border of two partitions is known from the partitions' ends.
    """
    order = ["key", "doc_id", "place"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    ends = placed.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()
    border: dict[int, int] = {}  # key -> the first partition that holds it
    for before, after in zip(ends[:-1], ends[1:], strict=True):
        if before["high"] == after["low"]:
            border.setdefault(after["low"], before["part"])
    line = Window.partitionBy("part").orderBy(*order)
    same_before = F.coalesce(F.lag("key").over(line) == F.col("key"), F.lit(False))
    same_after = F.coalesce(F.lead("key").over(line) == F.col("key"), F.lit(False))
    over = F.col("key").isin(*border) if border else F.lit(False)
    later = F.lit(False)
    for part in sorted(set(border.values())):
        later = later | (F.col("key").isin(*[k for k, p in border.items() if p == part]) & (F.col("part") > part))
    return (
        placed.select(*order, (same_before | later).alias("again"), (same_before | same_after | over).alias("equal"))
        .where("equal").drop("equal")
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, first``: all stretches of repeated passages, in word numbers, end exclusive.

    A word belongs to a stretch if a run of at least ``PASSAGE`` words around it occurs somewhere
    else, in any document or in the same one.  ``first`` is false for the words of
    passages that occurred earlier (in the order of ids) and true for the others, so whatever is
    deleted with the false ones stays in an earlier place.  Further copies of a whole text are one stretch each;
    the copy of the smallest id is first except where an earlier text holds its passages.  Shorter and NULL texts have none, rows with a NULL id are
    left out, and a repeated id is treated as one text per different text.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    keys = saved(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.size(words_of(F.col("text"))).alias("end"))
        .where(F.col("end") >= PASSAGE), "texts",
    )
    groups = keys.groupBy("text_key").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    known = saved(
        salted_left_join(keys, groups, "text_key", heavy_keys(keys, "text_key"), ["doc_id"], how="inner")
        .select("doc_id", "end", "copies", (F.col("doc_id") == F.col("lowest")).alias("first")).distinct(), "copies",
    )
    words = docs.select("doc_id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    suffixes = saved(words.mapInArrow(kept_suffixes, _ROWS), "suffixes")
    matches = equal_neighbours(suffixes.join(known.where("first").select("doc_id"), "doc_id", "left_semi"))
    places = saved(matches.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "matches")
    around = saved(words.join(places, "doc_id").mapInArrow(passages_around, _ROWS), "passages")
    by_place = Window.partitionBy("doc_id").orderBy("place")
    by_stretch = Window.partitionBy("doc_id").orderBy("stretch")
    follows = (F.col("place") <= F.lag("place").over(by_place) + PASSAGE) & (F.col("again") == F.lag("again").over(by_place))
    # Words that a new passage shares with a neighbour that occurred earlier are no longer new.
    after = F.when(~F.lag("first").over(by_stretch), F.lag("end").over(by_stretch))
    before = F.when(~F.lead("first").over(by_stretch), F.lead("start").over(by_stretch))
    stretches = saved(
        equal_neighbours(around)
        .withColumn("new", F.when(follows, 0).otherwise(1))
        .withColumn("stretch", F.sum("new").over(by_place))
        .groupBy("doc_id", "stretch")
        .agg(F.min("place").alias("start"), (F.max("place") + PASSAGE).alias("end"), (~F.bool_or("again")).alias("first"))
        .select(
            "doc_id",
            F.when(F.col("first"), F.greatest("start", after)).otherwise(F.col("start")).alias("start"),
            F.when(F.col("first"), F.least("end", before)).otherwise(F.col("end")).alias("end"),
            "first",
        )
        .where(F.col("start") < F.col("end")), "stretches",
    )
    whole = known.where("copies > 1").select("doc_id", F.lit(0).alias("start"), "end", "first")
    # The copy of the smallest id keeps what lies between the passages that occurred earlier.
    earlier = stretches.where("NOT first").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")
    lowest = (
        whole.where("first").join(earlier, "doc_id", "left").withColumn("cuts", F.coalesce("cuts", none))
        .select("doc_id", F.inline(F.concat(
            F.transform("cuts", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit(False).alias("first"))),
            F.zip_with(
                F.concat(F.array(F.lit(0)), F.col("cuts.end")), F.concat(F.col("cuts.start"), F.array("end")),
                lambda a, b: F.struct(a.alias("start"), b.alias("end"), F.lit(True).alias("first")),
            ),
        )))
        .where(F.col("start") < F.col("end"))
    )
    return whole.where("NOT first").unionByName(lowest).unionByName(stretches.join(whole.select("doc_id"), "doc_id", "left_anti"))
