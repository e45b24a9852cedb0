"""Near-duplicate classes against the exact similarity of every two texts, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import minhash

DOCS = "doc_id bigint, text string, own string, bucket string"


def edited_family(seed: int, members: int, length: int = 120) -> list[str]:
    """Copies of copies of one text, each with a few words replaced."""
    rng = random.Random(seed)
    family = [[f"w{seed}x{rng.randrange(400)}" for _ in range(length)]]
    while len(family) < members:
        copy = list(rng.choice(family))
        for place in rng.sample(range(length), rng.randint(1, 4)):
            copy[place] = f"new{rng.randrange(10**6)}"
        family.append(copy)
    return [" ".join(words) for words in family]


def exact_classes(docs, weights: np.ndarray) -> dict[int, int]:
    """Connected components of all pairs whose exact weighted Jaccard similarity reaches the limit."""
    rows = docs.select("doc_id", minhash.padded_word_hashes(F.col("text")).alias("words")).collect()
    sets = {}
    for r in rows:
        words = np.array(r.words, np.int64).view(np.uint64)
        _, shingles, weight = minhash.weighted_shingles(words, np.array([len(words)]), weights)
        sets[r.doc_id] = Counter(dict(zip(shingles.tolist(), weight.tolist(), strict=True)))
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sum((sets[a] & sets[b]).values()) >= minhash.SIMILARITY * sum((sets[a] | sets[b]).values()):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_classes_match_the_similarity_of_every_two_texts(spark):
    texts = edited_family(1, 40) + edited_family(2, 25, 60) + [" ".join(f"t{i}y{k}" for k in range(30)) for i in range(20)]
    docs = spark.createDataFrame([(3 * i, t, "x", "y") for i, t in enumerate(texts + texts[:3])], DOCS)
    expected = exact_classes(docs, minhash.word_weights(docs))
    assert 10 < len(set(expected.values())) < len(texts)
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == expected


def test_repeated_ids_join_the_classes_of_their_texts(spark):
    one, two, three = (" ".join(f"{k}v{i}" for i in range(20)) for k in "abc")
    docs = spark.createDataFrame([(1, one, "", ""), (5, one, "", ""), (5, two, "", ""), (3, two, "", ""), (4, three, "", ""), (None, three, "", "")], DOCS)
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == {1: 1, 3: 1, 5: 1, 4: 4}


def test_texts_that_share_only_frequent_shingles_are_no_partners(spark):
    common = [f"c{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join([*common, *(f"own{i}x{k}" for k in range(60))]), "", "") for i in range(12)], DOCS)
    waiting = docs.select("doc_id", F.col("doc_id").alias("own"))
    assert minhash.rare_partners(docs, waiting, np.ones(minhash.WORD_BUCKETS, np.float32), 0.8).count() == 0


def test_only_wanted_texts_are_shuffled(spark):
    docs = spark.range(-500, 4500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    ids = spark.createDataFrame([(i,) for i in (-7, 0, 5, 5, 4000, 9999)], "a bigint")
    found = {r.doc_id: r.text for r in minhash.wanted_texts(docs, ids).collect()}
    assert {i: found[i] for i in (-7, 0, 5, 4000)} == {i: f"text {i}" for i in (-7, 0, 5, 4000)}
    assert len(found) < 20
    assert minhash.wanted_texts(docs, ids.where("a > 9999")).count() == 0
