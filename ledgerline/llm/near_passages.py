"""Near-duplicate passages by compact windows.

A passage is described by the smallest hashes of its five-word shingles.  For one hash function
the passages of a text that share their smallest hash form a compact window: a node of the
Cartesian tree over the hashes.  Only nodes as long as a passage are needed, and these are the runs
of equal values in the sliding minimum over the text, so the tree below them is never built.

One shared minimum says little.  The windows of two hash functions are therefore joined as intervals
within the text, and every overlap gives one key: its passages agree in both minima.  Of four such
pairs of functions, at least one agrees for 98 % of passages of similarity 0.8, and all for equal ones.

The texts of a key are linked to the first of them, and every link is verified shingle by shingle.
Where a text is not similar enough to the first one, the passages of the key are compared with each
other until all similar ones are linked.  Texts that are equal as a whole enter once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.meetings import dealt_out, joining_pairs, shared_weight, waiting_members, whole_blocks
from ledgerline.llm.words import text_key, words_of
from ledgerline.operators.clusters import connected_components
from ledgerline.operators.skew import HOT_SHARE, SALTS, heavy_keys, salted_left_join
from ledgerline.session import saved, shared_root

SHINGLE = 5
PASSAGE = 50
SIMILARITY = 0.8
#: Pairs of hash functions; both functions of one pair must agree.
BANDS = 4
#: Texts looked at to find the keys whose rows are spread over several tasks.  No result depends on it.
PROBE = 20_000
_SPAN = PASSAGE - SHINGLE + 1
_PLACES = "doc_id bigint, start int, end int, other_doc_id bigint, other_start int, other_end int, similarity double"


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """The hash function number ``seed`` of 64-bit values."""
    out = (values ^ (values >> np.uint64(31))) * np.uint64((0xB0A3F85A9929ACFC * (seed + 1) + 1) & (2**64 - 1))
    return out ^ (out >> np.uint64(32))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five words."""
    words = words.astype(np.uint64)
    n = max(len(words) - SHINGLE + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        out = (out ^ words[j : j + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def smallest_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every stretch of ``_SPAN`` shingles; its runs are the compact windows."""
    low, width = hashes, 1
    while 2 * width <= _SPAN:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = _SPAN - width
    return np.minimum(low[: len(low) - rest], low[rest:])


def key_runs(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, first, last``: a key for each overlap of the compact windows of two paired hash functions.

    The passages that start at the shingles from ``first`` to ``last`` have this key.
    """
    if len(shingles) < _SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    keys, firsts, lasts = [], [], []
    for band in range(BANDS):
        one, two = (smallest_hashes(mixed(shingles, 2 * band + k)) for k in (0, 1))
        starts = np.flatnonzero(np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        keys.append(mixed(one[starts] ^ mixed(two[starts], 2 * BANDS), 2 * BANDS + 1 + band))
        firsts.append(starts)
        lasts.append(np.r_[starts[1:], len(one)] - 1)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)


def passage_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of all passages of a text."""
    return np.unique(key_runs(shingles)[0])


def text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, doc_id`` for all passage keys of every text."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            keys = [passage_keys(shingle_hashes(words.values.to_numpy(zero_copy_only=False))) for words in part["words"]]
            ids = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], names=["key", "doc_id"])


def shared_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` with equal shingles: the first of each, and the n-th in ``a`` with the n-th in ``b``."""
    def numbered(values: np.ndarray) -> np.ndarray:
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(values[order]) != 0])
        nth = np.arange(len(values)) - np.repeat(starts, np.diff(np.r_[starts, len(values)]))
        out = np.empty_like(values)
        out[order] = mixed(values[order] + nth.astype(np.uint64), 0)
        return out

    if not len(a) or not len(b):
        return np.zeros(0, int), np.zeros(0, int)
    (one, one_at), (two, two_at) = (np.unique(x, return_index=True) for x in (a, b))
    firsts = np.intersect1d(one, two, assume_unique=True, return_indices=True)[1:]
    firsts = one_at[firsts[0]], two_at[firsts[1]]
    if len(one) == len(a) and len(two) == len(b):
        return firsts
    nths = np.intersect1d(numbered(a), numbered(b), assume_unique=True, return_indices=True)[1:]
    places = np.unique(np.r_[firsts[0], nths[0]] * len(b) + np.r_[firsts[1], nths[1]])
    return places // len(b), places % len(b)


def similar_stretches(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """``a_first, a_last, b_first, b_last, similarity`` of the similar passages of two texts, in shingles.

    Shared shingles are grouped by how far they moved, allowing for a few inserted or deleted
    words, and each group is cut at its widest gap until what is left is similar or too short.
    """
    at, to = shared_places(a, b)
    order = np.argsort(to - at, kind="stable")
    moved = np.flatnonzero(np.diff((to - at)[order]) > PASSAGE // 5) + 1
    todo = [group[np.argsort(at[group])] for group in np.split(order, moved)]
    found = []
    while todo:
        group = todo.pop()
        if not len(group) or at[group[-1]] - at[group[0]] + 1 < _SPAN * SIMILARITY:
            continue
        gaps = np.diff(at[group])  # Never empty: the group spans several places.
        cut = int(gaps.argmax()) + 1
        if gaps[cut - 1] <= _SPAN // 4:
            ends = int(at[group[0]]), int(at[group[-1]]), int(to[group].min()), int(to[group].max())
            left, right = np.unique(a[ends[0] : ends[1] + 1]), np.unique(b[ends[2] : ends[3] + 1])
            both = len(np.intersect1d(left, right, assume_unique=True))
            similarity = both / (len(left) + len(right) - both)
            if similarity >= SIMILARITY:
                found.append((*ends, similarity))
                continue
        todo += [group[:cut], group[cut:]]
    return found


def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The similar passages of linked texts ``a, b, a_words, b_words``."""
    for batch in batches:
        found = [
            (a, a_first, a_last + SHINGLE, b, b_first, b_last + SHINGLE, similarity)
            for a, b, a_words, b_words in batch.itertuples(index=False)
            for a_first, a_last, b_first, b_last, similarity in similar_stretches(shingle_hashes(a_words), shingle_hashes(b_words))
        ]
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _PLACES.split(", ")])


def shared_keys(texts: DataFrame, single: DataFrame) -> DataFrame:
    """``group, doc_id, first``: the passage keys that several of the ``single`` texts have, each with the first of them, saved.

    The rows of a key that many texts share are spread over ``SALTS`` tasks, which find the first text of their
    part; the first of these is that of the key.
    """
    keys, count = "key bigint, doc_id bigint", single.count()
    probe = texts.sample(min(1.0, PROBE / max(count, 1)), seed=1).join(single, "doc_id", "left_semi").mapInArrow(text_keys, keys)
    # A text has a bounded number of keys per word, so few keys can occur in a hundredth of the texts.
    hot = saved(probe.groupBy("key").count().where(F.col("count") > max(100, HOT_SHARE * min(count, PROBE))).select("key"), "hot-keys")
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(F.lit(0))
    together = Window.partitionBy("key", part)
    met = saved(
        texts.join(single, "doc_id", "left_semi").mapInArrow(text_keys, keys)
        .join(F.broadcast(hot.withColumn("hot", F.lit(True))), "key", "left")
        .select("key", "doc_id", "hot", F.min("doc_id").over(together).alias("first"), F.max("doc_id").over(together).alias("last"))
        .where("first != last OR hot").select(F.col("key").alias("group"), "doc_id", "first", "hot"), "met",
    )
    firsts = met.where("hot").groupBy("group").agg(F.min("first").alias("low"))  # at most as many as there are hot keys
    return met.join(F.broadcast(firsts), "group", "left").select("group", "doc_id", F.coalesce("low", "first").alias("first"))


def linked_texts(keys: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts that share a passage key, ``a`` being the first text of the key."""
    return keys.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()


def keyed_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of each text that has a wanted key: all its passages with that key."""
    for batch in batches:
        rows = []
        for doc_id, words, wanted in zip(batch["doc_id"].to_pylist(), batch["words"], batch["wanted"].to_pylist(), strict=True):
            words = words.values.to_numpy(zero_copy_only=False)
            keys, first, last = key_runs(shingle_hashes(words))
            groups = {w["group"]: w for w in wanted}
            for at in np.flatnonzero(np.isin(keys.view(np.int64), np.fromiter(groups, np.int64))):
                place = {"doc_id": doc_id, "start": int(first[at]), "words": words[first[at] : last[at] + PASSAGE]}
                rows.append(groups[int(keys[at].view(np.int64))] | place)
        yield pa.RecordBatch.from_pylist(rows, schema=_STRETCHES)


_STRETCHES = pa.schema({
    "group": pa.int64(), "own": pa.int64(), "seeks": pa.bool_(), "seekers": pa.int64(), "size": pa.int64(),
    "doc_id": pa.int64(), "start": pa.int32(), "words": pa.list_(pa.int16()),
})


def pairs_with_room(hashes: list[np.ndarray], ids: np.ndarray, looks: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Which of the ``likely`` pairs can hold a similar passage, judged by where their shared shingles lie.

    A similar passage spans shared places of the text with the smaller id without a wide gap, and for each shingle that
    the other text lacks it has four that both have.  ``similar_stretches`` finds nothing in a text without such a range.
    """
    lengths = np.array([len(h) for h in hashes])
    edges, least = np.r_[0, np.cumsum(lengths)], int(np.ceil(_SPAN * SIMILARITY))
    _, number = np.unique(np.concatenate(hashes), return_inverse=True)
    key = np.repeat(np.arange(len(lengths)), lengths) * (int(number.max(initial=0)) + 1) + number
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    nth = np.empty(len(key), int)
    nth[order] = np.arange(len(key)) - np.repeat(starts, np.diff(np.r_[starts, len(key)]))
    # What a place adds to a range: a repeated shingle counts once at most, in favour of the pair.
    gain, loss = np.r_[True, key[1:] != key[:-1]].astype(int), np.where(nth == 0, -4, 0)
    rows, columns = np.flatnonzero(looks), np.flatnonzero(~looks)
    room = np.zeros((len(looks), len(looks)), bool)
    i, j = np.nonzero(likely)
    one, two = rows[i], columns[j]
    low, high = np.where(ids[one] < ids[two], one, two), np.where(ids[one] < ids[two], two, one)
    by_high = np.argsort(high, kind="stable")
    counts = np.zeros(int(number.max(initial=0)) + 1, int)
    for texts in np.split(by_high, np.flatnonzero(np.diff(high[by_high])) + 1) if len(by_high) else []:
        other, texts = high[texts[0]], low[texts]
        size = lengths[texts]
        text = np.repeat(np.arange(len(texts)), size)
        place = np.arange(len(text)) + np.repeat(edges[texts] - (np.cumsum(size) - size), size)
        values = number[edges[other] : edges[other + 1]]
        np.add.at(counts, values, 1)
        common = counts[number[place]]
        counts[values] = 0
        at = np.flatnonzero(common > nth[place])
        if not len(at):
            continue
        new = np.flatnonzero(np.r_[True, (np.diff(at) > _SPAN // 4) | (np.diff(text[at]) != 0)])
        first, last = at[new], at[np.r_[new[1:], len(at)] - 1]
        wide = last - first + 1 >= least
        first, size = first[wide], (last - first + 1)[wide]
        if not len(first):
            continue
        # The ranges without a wide gap, one after the other; sums never run from one into the next.
        run = np.repeat(np.arange(len(first)), size)
        inside = np.arange(len(run)) + np.repeat(first - (np.cumsum(size) - size), size)
        total = np.r_[0, np.cumsum(np.where(common[inside] > 0, gain[place[inside]], loss[place[inside]]))]
        apart = run * (8 * len(total))
        lowest = np.minimum.accumulate(total[:-1] - apart)
        end = np.arange(least, len(total))
        enough = (run[end - 1] == run[end - least]) & (total[end] + 1 - apart[end - 1] >= lowest[end - least])
        room[texts[text[inside[end[enough] - 1]]], other] = True
    return likely & (room | room.T)[np.ix_(rows, columns)]


def joined_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar passages that join all stretches of a key that have any."""
    for block in whole_blocks(batches):
        ids, starts, own, looks = (block[c].to_numpy() for c in ("doc_id", "start", "own", "looks"))
        hashes = [shingle_hashes(words.values.to_numpy(zero_copy_only=False)) for words in block["words"]]
        sets = [np.unique(h) for h in hashes]
        repeats = np.array([len(h) - len(s) for h, s in zip(hashes, sets, strict=True)])
        text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        shared = shared_weight(text, np.concatenate(sets), np.ones(len(text), np.float32), looks)
        # A similar passage has at least this many different shingles, and shares most of them.
        least = SIMILARITY * (SIMILARITY * _SPAN - np.maximum(repeats[looks][:, None], repeats[~looks]))
        found = []

        def similar(one: int, two: int) -> bool:
            a, b = sorted((one, two), key=lambda x: ids[x])
            places = similar_stretches(hashes[a], hashes[b])
            for a_first, a_last, b_first, b_last, similarity in places:
                a_place, b_place = ((ids[x], starts[x] + low, starts[x] + high + SHINGLE) for x, low, high in ((a, a_first, a_last), (b, b_first, b_last)))
                found.append((*a_place, *b_place, similarity))
            return bool(places)

        likely = (shared > 0) & (shared >= least - 0.01) & (own[looks][:, None] != own[~looks])
        joining_pairs(own, looks, np.where(pairs_with_room(hashes, ids, looks, likely), shared, 0), similar)
        if found:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=_COLUMNS), schema=_FOUND, preserve_index=False)


_COLUMNS = [c.split()[0] for c in _PLACES.split(", ")]
_FOUND = pa.schema([(c, {"doc_id": pa.int64(), "other_doc_id": pa.int64(), "similarity": pa.float64()}.get(c, pa.int32())) for c in _COLUMNS])


def further_passages(texts: DataFrame, keys: DataFrame, similar: DataFrame) -> DataFrame:
    """Similar passages of texts that share a key but are not both ``similar`` to its first text."""
    known = similar.select(F.col("doc_id").alias("first"), F.col("other_doc_id").alias("doc_id"), F.lit(True).alias("known")).distinct()
    own = F.when(F.col("known") | (F.col("doc_id") == F.col("first")), F.col("first")).otherwise(F.col("doc_id"))
    waiting = waiting_members(keys.join(known, ["first", "doc_id"], "left").select("group", "doc_id", own.alias("own")))
    wanted = waiting.groupBy("doc_id").agg(F.collect_list(F.struct("group", "own", "seeks", "seekers", "size")).alias("wanted"))
    kinds = "group bigint, own bigint, seeks boolean, seekers bigint, size bigint, doc_id bigint, start int, words array<smallint>"
    stretches = texts.join(saved(wanted, "wanted"), "doc_id").select("doc_id", "words", "wanted").mapInArrow(keyed_stretches, kinds)
    return dealt_out(stretches).mapInArrow(joined_stretches, _PLACES).distinct()


def near_passages(docs: DataFrame) -> DataFrame:
    """Pairs of similar passages of at least about ``PASSAGE`` words.

    Returns ``doc_id, start, end, other_doc_id, other_start, other_end, similarity``: two documents and the
    passages in them, in word numbers, end exclusive.  Copies of a whole text are paired with the copy
    of the smallest id over their full length.  A passage that many documents share is paired with
    its first document, or with another one that is similar to it if the first is not.  Letter case is ignored.  Short and NULL texts have no passages, and rows
    with a NULL id are left out.  An empty table gives an empty result; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    # Sixteen bits tell the words of a shingle apart well enough and keep the texts small in shuffles.
    short = F.transform(words_of(F.lower("text")), lambda w: F.shiftright(F.xxhash64(w), 48).cast("smallint"))
    # Every text is split into words once.  The short ones go when it is read back, as a filter before that would split it again.
    words = docs.where("doc_id IS NOT NULL").select("doc_id", text_key(F.col("text")).alias("text_key"), short.alias("words"))
    texts = saved(words.select("*", F.size("words").alias("n")), "texts").where(F.col("n") >= PASSAGE)
    keys = texts.select("doc_id", "text_key", "n")
    lowest = keys.groupBy("text_key").agg(F.min("doc_id").alias("a"))
    known = saved(
        salted_left_join(keys, lowest, "text_key", heavy_keys(keys, "text_key"), ["doc_id"], how="inner")
        .select("doc_id", "a", "n").distinct(), "copies",
    )
    copies = known.where("doc_id != a").select(
        F.col("a").alias("doc_id"), F.lit(0).alias("start"), F.col("n").alias("end"), F.col("doc_id").alias("other_doc_id"),
        F.lit(0).alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity"),
    )
    texts, single = texts.select("doc_id", "words"), known.where("doc_id = a").select("doc_id")
    keys = shared_keys(texts, single)
    links = saved(linked_texts(keys), "links")
    linked = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(texts.join(linked, "doc_id", "left_semi"), "linked-texts")
    similar = saved(
        links.join(texts.toDF("b", "b_words"), "b").join(texts.toDF("a", "a_words"), "a")
        .select("a", "b", "a_words", "b_words").mapInPandas(verified, _PLACES), "similar",
    )
    return copies.unionByName(similar).unionByName(further_passages(texts, keys, similar))


def passage_classes(pairs: DataFrame) -> DataFrame:
    """One row for each document of ``near_passages``: ``doc_id, class_id, passages, closest``.

    Documents joined by similar passages have the same ``class_id``, the smallest id among them.  ``passages``
    lists the places of the document's own passages, ``closest`` the most similar passage and where it is found again.
    """
    pairs = saved(pairs, "pairs")
    turned = pairs.select("other_doc_id", "other_start", "other_end", "doc_id", "start", "end", "similarity").toDF(*pairs.columns)
    found = pairs.unionByName(turned).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("passages"),
        F.max(F.struct("similarity", "start", "end", "other_doc_id", "other_start", "other_end")).alias("closest"),
    )
    classes = connected_components(pairs.select("doc_id", "other_doc_id")).toDF("doc_id", "class_id")
    return classes.join(found, "doc_id")
