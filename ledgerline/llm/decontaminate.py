"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Each test item is cut into three-word seeds, and the corpus tells how rare each one is.  Of the
seeds that a document shares with an item, the rarer half counts: an edit can destroy any seed of an
item, so the choice is made among those that are left.  Where several of them fall close together, that
passage and the whole item are aligned word by word.  The alignment score, as a share of
the item's perfect score, also finds copies with words replaced, inserted or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import word_hashes
from ledgerline.session import saved

SEED = 3
#: Of the different seeds that a document shares with an item, the rarer half counts, and at least this many.
LEAST_RARE = 8
MATCH, MISMATCH, GAP = 2, -1, -2
#: Share of an item's perfect alignment score from which a document counts as contaminated.
THRESHOLD = 0.5
_CELLS = 2_000_000


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the item's perfect score."""
    scores = np.zeros(len(items))
    order = sorted(range(len(items)), key=lambda i: (len(items[i]), len(passages[i])))
    start = 0
    while start < len(order):
        stop, width = start, 1
        while stop < len(order):
            wider = max(width, len(passages[order[stop]]))
            if stop > start and wider * (stop - start + 1) > _CELLS:
                break
            width, stop = wider, stop + 1
        group = order[start:stop]
        longest = len(items[group[-1]])
        item, passage = np.zeros((len(group), longest), np.int64), np.zeros((len(group), width), np.int64)
        inside, within = np.zeros(item.shape, bool), np.zeros(passage.shape, bool)
        for row, i in enumerate(group):
            item[row, : len(items[i])], inside[row, : len(items[i])] = items[i], True
            passage[row, : len(passages[i])], within[row, : len(passages[i])] = passages[i], True
        slope = np.arange(width + 1, dtype=np.int32) * -GAP
        above, best = np.zeros((len(group), width + 1), np.int32), np.zeros(len(group), np.int32)
        for k in range(longest):
            same = (passage == item[:, k : k + 1]) & within & inside[:, k : k + 1]
            here = np.zeros_like(above)
            np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP, out=here[:, 1:], casting="unsafe")
            np.maximum(here, 0, out=here)
            # Gaps along the passage: the best earlier cell, less the cost of the way from it.
            above = np.maximum.accumulate(here + slope, axis=1) - slope
            best = np.maximum(best, above.max(axis=1))
        for row, i in enumerate(group):
            scores[i] = best[row] / (MATCH * max(len(items[i]), 1))
        start = stop
    return scores


def _seeds(words: str) -> Column:
    """The hash of every three neighbouring words of an array of word hashes."""
    size = F.greatest(F.size(words) - SEED + 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, F.slice(words, 3, size), lambda a, b: F.xxhash64(a, b))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, score``: every document that holds a test item, in any edited form.

    ``benchmark`` holds ``item_id`` and ``text``.  Letter case is ignored.  Items of fewer than three
    words, NULL texts among them, are too short to tell and match nothing; NULL and empty
    documents hold nothing.  Repeated rows give one result for each pair of ids.
    """
    items = saved(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") >= SEED).distinct(), "items"
    )
    seeds = saved(items.select("item_id", F.size("item").alias("n"), F.posexplode(_seeds("item")).alias("at", "seed")), "seeds")
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = saved(
        words.select("doc_id", F.posexplode(_seeds("words")).alias("place", "seed")).join(seeds.select("seed").distinct(), "seed", "left_semi"),
        "found-seeds",
    )
    # The seeds grow with the benchmark, not with the corpus: Spark broadcasts them if they are small.
    known = saved(seeds.join(found.groupBy("seed").agg(F.count(F.lit(1)).alias("frequency")), "seed"), "known-seeds")
    shared = Window.partitionBy("doc_id", "item_id")
    hits = (
        found.join(known, "seed")
        .withColumn("rank", F.dense_rank().over(shared.orderBy("frequency", "seed")))
        .withColumn("different", F.max("rank").over(shared))
        .where(F.col("rank") <= F.greatest(F.lit(LEAST_RARE), F.ceil(F.col("different") / 2)))
    )
    # A seed says where the item would begin; the document is divided into stretches of the item's length.
    near = (
        hits.select("doc_id", "item_id", "n", "seed", F.floor((F.col("place") - F.col("at")) / F.col("n")).cast("int").alias("stretch"))
        .withColumn("stretch", F.explode(F.array(F.col("stretch"), F.col("stretch") - 1)))
        .groupBy("doc_id", "item_id", "n", "stretch")
        .agg(F.count_distinct("seed").alias("seeds"))
        .where(F.col("seeds") >= F.when(F.col("n") < 12, 1).otherwise(2))
    )
    places = saved(
        near.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "n", "stretch")).alias("places")), "passages"
    )
    # From half an item before the stretch to half an item after the last possible end.
    first = F.greatest(F.col("place.stretch") * F.col("place.n") - F.floor(F.col("place.n") / 2), F.lit(0)).cast("int")
    passages = (
        docs.select("doc_id", "text").join(places, "doc_id")
        .select("doc_id", word_hashes(F.col("text")).alias("words"), "places")
        .select("doc_id", "words", F.explode("places").alias("place"))
        .select("doc_id", "place.item_id", F.slice("words", first + 1, F.col("place.n") * 4).alias("passage"))
        .join(items, "item_id")
    )

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = alignment_scores(batch["item"].tolist(), batch["passage"].tolist())
            yield batch[["doc_id", "item_id"]].assign(score=scores)

    return (
        passages.mapInPandas(align, "doc_id bigint, item_id bigint, score double")
        .where(F.col("score") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("score").alias("score"))
    )
