"""Near-duplicate texts by consistent weighted sampling over TF-IDF shingles.

A text is a weighted set of five-word shingles; a shingle weighs its count times the mean
inverse document frequency of its words.  Improved consistent weighted sampling draws one
shingle per hash function so that two texts draw the same one with a probability equal to
their weighted Jaccard similarity.  Samples are banded: texts that agree on a whole band are
candidates.  Candidates are verified with the exact weighted similarity of the whole texts.

Exact copies are collapsed first.  Inside a bucket of many texts, members are compared with
the one that meets most texts, not with each other.  Where that leaves members in different classes,
those that share one of their rarest shingles with another class, which similar texts always do, are
compared with each other inside blocks of the bucket.  Verified links are closed to classes by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.meetings import dealt_out, joining_pairs, shared_weight, waiting_members, whole_blocks
from ledgerline.llm.words import text_key, word_hashes
from ledgerline.operators.clusters import connected_components
from ledgerline.session import saved

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
#: Word frequencies are kept in a table of this many hashed entries, whatever the corpus.
WORD_BUCKETS = 1 << 18
#: Candidates whose samples agree less often than this are not worth reading their texts.
LEAST_AGREEMENT = 0.45
#: Wanted ids are marked in a table of this many bits, whatever the corpus.
ID_BITS = 1 << 24
_CHUNK_WORDS = 400_000
_LEVELS = 1 << 16


def _mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values in place (wrapping arithmetic)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _gamma_levels() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at evenly spaced probabilities."""
    x = np.linspace(1e-4, 30, 600_000)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def padded_word_hashes(text: Column) -> Column:
    """Word hashes; a text of one to four words is filled up to one shingle."""
    words = word_hashes(text)
    return F.when(F.size(words) == 0, words).otherwise(
        F.concat(words, F.array_repeat(F.lit(0).cast("bigint"), F.greatest(SHINGLE - F.size(words), F.lit(0))))
    )


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket over all documents."""
    buckets = F.transform(word_hashes(F.col("text")), lambda h: h.bitwiseAND(F.lit(WORD_BUCKETS - 1)).cast("int"))
    seen = docs.select(F.explode(F.array_distinct(buckets)).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = seen.toPandas()  # at most WORD_BUCKETS rows
    weights = np.ones(WORD_BUCKETS, np.float32)
    if len(counts):
        weights[counts["bucket"]] = np.log(1 + max(docs.count(), 1) / counts["n"])
    return weights


def weighted_shingles(words: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and TF-IDF weight of the distinct shingles, text by text.

    ``words`` holds the hashes of all texts in a row; each text has none or at least five.
    """
    windows = np.maximum(lengths - SHINGLE + 1, 0)
    text = np.repeat(np.arange(len(lengths)), windows)
    at = np.arange(len(text)) + np.repeat((np.cumsum(lengths) - lengths) - (np.cumsum(windows) - windows), windows)
    idf = weights[words & np.uint64(WORD_BUCKETS - 1)]
    hashes, weight = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32)
    for j in range(SHINGLE):
        hashes = _mix(hashes + words[at + j])
        weight += idf[at + j]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]) if len(text) else order
    count = np.diff(np.r_[first, len(text)])
    return text[first], hashes[first], weight[order][first] * count / SHINGLE


def weighted_samples(text: np.ndarray, shingles: np.ndarray, weight: np.ndarray, texts: int, levels: np.ndarray) -> np.ndarray:
    """One row of ``BANDS * ROWS`` samples per text (zeros for a text without shingles)."""
    samples = np.zeros((texts, BANDS * ROWS), np.uint64)
    if not len(text):
        return samples
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    sizes, owners = np.diff(np.r_[starts, len(text)]), text[starts]
    log_weight, log_levels = np.log(weight), np.log(levels)
    for k in range(BANDS * ROWS):
        h = _mix(shingles + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        rate = levels[h & np.uint64(_LEVELS - 1)]
        shift = ((h >> np.uint64(32)).astype(np.float32)) * np.float32(2.0**-32)
        step = np.floor(log_weight / rate + shift)
        cost = log_levels[(h >> np.uint64(16)) & np.uint64(_LEVELS - 1)] - rate * (step - shift + 1)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), sizes))[::-1]
        drawn = np.zeros(texts, np.int64)
        drawn[text[least]] = least  # of equals the first stays
        drawn = drawn[owners]
        samples[owners, k] = _mix(shingles[drawn] + step[drawn].astype(np.int64).view(np.uint64) * np.uint64(0xA24BAED4963EE407))
    return samples


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key``, ``bands`` (one hash per band) and ``marks`` (16 bits per sample)."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, _gamma_levels()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, levels = shared.value
        for batch in batches:
            all_lengths = batch["words"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            chunk = np.cumsum(all_lengths) // _CHUNK_WORDS
            edges = np.r_[0, np.flatnonzero(np.diff(chunk)) + 1, len(chunk)]
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                part, lengths = batch.slice(lo, hi - lo), all_lengths[lo:hi]
                words = part["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                samples = weighted_samples(*weighted_shingles(words, lengths, idf), hi - lo, levels)
                bands = np.zeros((hi - lo, BANDS), np.uint64)
                for r in range(ROWS):
                    bands = _mix(bands + samples[:, r::ROWS])
                has = np.where(lengths > 0, 1, 0)
                offsets = np.r_[0, np.cumsum(has)]

                def listed(values: np.ndarray, kind: str, width: int) -> pa.Array:
                    flat = pa.array(values[has > 0].ravel().view(kind))
                    return pa.ListArray.from_arrays(pa.array((offsets * width).astype(np.int32)), flat)

                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], listed(bands, "int64", BANDS), listed(samples.astype(np.uint16), "int16", BANDS * ROWS)],
                    names=["doc_id", "text_key", "bands", "marks"],
                )

    return docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), padded_word_hashes(F.col("text")).alias("words")
    ).mapInArrow(sign, "doc_id bigint, text_key string, bands array<bigint>, marks array<smallint>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, doc_id, met``: the texts of every bucket that holds more than one, saved.

    ``met`` counts how many others a text meets over all its buckets.
    """
    members = texts.select("doc_id", F.posexplode("bands").alias("band", "hash")).select(F.xxhash64("band", "hash").alias("bucket"), "doc_id")
    # Saved first, so that the join can split a large bucket while it runs.
    sizes = saved(members.groupBy("bucket").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0"), "bucket-sizes")
    shared = members.join(sizes, "bucket").groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"), F.sum("others").alias("met"))
    return saved(shared.select(F.explode("buckets").alias("bucket"), "doc_id", "met"), "buckets")


def first_leaders(members: DataFrame) -> DataFrame:
    """``bucket, leader``: the member of each bucket that meets most texts.

    An original meets more texts than its edited copies do, and one text leads in all buckets of
    its copies, so each of them is compared with it once.
    """
    first = F.max(F.struct("met", F.xxhash64("doc_id"), "doc_id")).alias("first")
    return members.groupBy("bucket").agg(first).select("bucket", F.col("first.doc_id").alias("leader"))


def agreeing_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, agreement``: the pairs ``doc_id, leader`` whose samples agree often enough, each once."""
    pairs = pairs.where("doc_id != leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()

    def marks(side: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(side), F.col("marks").alias(f"{side}_marks"))

    equal = F.zip_with("a_marks", "b_marks", lambda x, y: (x == y).cast("int"))
    agreement = F.aggregate(equal, F.lit(0), lambda acc, x: acc + x) / (BANDS * ROWS)
    return (
        pairs.join(marks("a"), "a").join(marks("b"), "b").select("a", "b", agreement.alias("agreement"))
        .where(F.col("agreement") >= LEAST_AGREEMENT)
    )


def wanted_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text``: the documents whose id is in the only column of ``ids``, and a few others, saved.

    Joins that need few texts would otherwise shuffle all of them.  The ids are marked in a table of bits, which
    every task looks up.  Another id can have the same bit, so a join still has to follow.
    """
    # The bitmap functions count from one.
    place = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("bigint")), F.lit(ID_BITS)) + 1
    marked = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    parts = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()  # at most ID_BITS bits
    table = np.zeros((ID_BITS // 32768, 4096), np.uint8)
    for part in parts:
        table[part.part - 1] = np.frombuffer(part.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def wanted(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0)

    return saved(docs.where(wanted(F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(ID_BITS)))).select("doc_id", "text"), "wanted-texts")


def similar_pairs(docs: DataFrame, pairs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose whole texts reach the weighted Jaccard ``similarity``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                sides = []
                for side in ("a_words", "b_words"):
                    lengths = batch[side].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                    words = batch[side].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    sides.append(weighted_shingles(words, lengths, shared.value))
                pair, shingle, weight = (np.concatenate(x) for x in zip(*sides, strict=True))
                order = np.lexsort((shingle, pair))
                pair, shingle, weight = pair[order], shingle[order], weight[order].astype(np.float64)
                twin = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
                both = np.bincount(pair[twin], np.minimum(weight[twin], weight[twin + 1]), batch.num_rows)
                total = np.bincount(pair, weight, batch.num_rows) - both
                ratio = both / np.maximum(total, 1e-9)
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(ratio)], names=["a", "b", "similarity"])

    def texts(side: str) -> DataFrame:
        return docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))

    pairs = saved(pairs.select("a", "b"), "candidates")
    docs = wanted_texts(docs, pairs.select(F.explode(F.array("a", "b"))))
    joined = pairs.join(texts("a"), "a").join(texts("b"), "b")
    return (
        joined.select("a", "b", padded_word_hashes(F.col("a_text")).alias("a_words"), padded_word_hashes(F.col("b_text")).alias("b_words"))
        .mapInArrow(compare, "a bigint, b bigint, similarity double")
        .where(F.col("similarity") >= similarity)
    )


def shingle_parts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, shingle, part``: the distinct shingles of every text with their share of its weight."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                lengths = batch["words"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                words = batch["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                text, shingles, weight = weighted_shingles(words, lengths, shared.value)
                part = weight / np.bincount(text, weight, len(lengths))[text]
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)[text]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shingles.view(np.int64)), pa.array(part)], names=["doc_id", "shingle", "part"])

    return docs.select("doc_id", padded_word_hashes(F.col("text")).alias("words")).mapInArrow(parts, "doc_id bigint, shingle bigint, part double")


def rare_partners(docs: DataFrame, waiting: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """``doc_id``: the texts that share one of their rarest shingles with a text of another class.

    ``waiting`` holds ``doc_id, own``.  At most ``1 - similarity`` of a text's weight can be missing in a similar
    one.  If both list their shingles from the rarest on, the first one they share therefore comes before more than
    that has passed in either.  Edited copies of one text have few rare shingles in common, unless one stems
    from the other, so most texts without a partner need not be compared.
    """
    parts = saved(shingle_parts(docs.join(waiting, "doc_id", "left_semi"), weights), "shingles")
    # A shingle that only one text has takes up weight but finds nobody.
    counts = saved(parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingle-counts")
    listed = parts.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    rarest = Window.partitionBy("doc_id").orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = F.sum("part").over(rarest) - F.col("part")
    rare = listed.withColumn("passed", passed).where((F.col("passed") <= 1 - similarity + 1e-6) & (F.col("n") > 1)).select("doc_id", "shingle")
    rare = saved(rare.join(waiting, "doc_id"), "rare-shingles")
    mixed = rare.groupBy("shingle").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first != last")
    return rare.join(saved(mixed.select("shingle"), "mixed-shingles"), "shingle", "left_semi").select("doc_id").distinct()


def joining_links(docs: DataFrame, waiting: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """``a, b``: similar texts that join all classes of a bucket that have any; ``waiting`` is as in ``waiting_members``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            ids, own, looks = (block[c].to_numpy() for c in ("doc_id", "own", "looks"))
            texts = [words.values.to_numpy(zero_copy_only=False).view(np.uint64) for words in block["words"]]
            text, shingles, weight = weighted_shingles(np.concatenate(texts), np.array([len(t) for t in texts]), shared.value)
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            total = np.bincount(text, weight, len(texts))
            both = shared_weight(text, shingles, weight, looks)
            most = both / np.maximum(total[looks][:, None] + total[~looks] - both, 1e-9)

            def similar(a: int, b: int) -> bool:
                one, two = (slice(edges[x], edges[x + 1]) for x in (a, b))
                _, i, j = np.intersect1d(shingles[one], shingles[two], assume_unique=True, return_indices=True)
                common = np.minimum(weight[one][i], weight[two][j]).sum(dtype=np.float64)
                return common >= similarity * (total[a] + total[b] - common)

            # Sums of single precision can be a little too low.
            found = joining_pairs(own, looks, np.where(most >= similarity - 1e-3, most, 0), similar)
            pairs = ids[np.array(found, int).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    dealt = dealt_out(waiting.join(docs.select("doc_id", "text"), "doc_id"))
    return dealt.select("block", "looks", "doc_id", "own", padded_word_hashes(F.col("text")).alias("words")).mapInArrow(compare, "a bigint, b bigint")


def settled_classes(docs: DataFrame, members: DataFrame, links: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """``doc_id, own``: the class of each linked text, after texts that differ from their leaders have met each other.

    ``members`` holds ``bucket, doc_id`` and ``links`` the pairs found so far.
    """
    label = saved(connected_components(links).toDF("doc_id", "own"), "classes")
    known = members.join(label, "doc_id", "left").select(F.col("bucket").alias("group"), "doc_id", F.coalesce("own", "doc_id").alias("own"))
    waiting = saved(waiting_members(saved(known, "members")), "waiting")
    docs = wanted_texts(docs, waiting.select("doc_id"))
    partners = saved(rare_partners(docs, waiting.select("doc_id", "own").distinct(), weights, similarity), "partners")
    more = saved(joining_links(docs, waiting.join(partners, "doc_id", "left_semi"), weights, similarity), "links")
    # The classes so far stand for their links, which takes fewer steps.
    return connected_components(label.select("own", "doc_id").toDF("a", "b").unionByName(more)).toDF("doc_id", "own")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id``: every document with the smallest id of its near-duplicate class.

    Texts are compared by their words, ignoring letter case.  Texts without words (NULL, empty,
    blank) are alike only if they are exactly equal, NULL and empty counting as one.  Each
    ``doc_id`` gives one row: repeated ids join the classes of all their texts.  A NULL id is left
    out.  An empty table gives an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    weights = word_weights(docs)
    signed = saved(signatures(docs, weights), "signatures")
    texts = saved(signed.groupBy("text_key").agg(F.min(F.struct("doc_id", "bands", "marks")).alias("first")).select("text_key", "first.*"), "texts")
    placed = saved(signed.select("doc_id", "text_key").join(texts.select("text_key", F.col("doc_id").alias("first")), "text_key").select("doc_id", "first"), "copies")
    members = shared_buckets(texts)
    leaders = saved(first_leaders(members), "leaders")
    candidates = agreeing_pairs(texts, members.join(leaders, "bucket").select("doc_id", "leader"))
    links = similar_pairs(docs, candidates, weights, similarity).select("a", "b")
    # An id that stands for several texts links them.
    several = placed.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b").select("doc_id", "a")
    links = saved(links.unionByName(placed.join(several, "doc_id").select("a", F.col("first").alias("b"))), "links")
    waiting = members.join(leaders.toDF("bucket", "doc_id"), ["bucket", "doc_id"], "left_anti")
    classes = settled_classes(docs, waiting, links, weights, similarity)
    return placed.join(classes.toDF("first", "own"), "first", "left").select("doc_id", F.coalesce("own", "first").alias("class_id")).distinct()
