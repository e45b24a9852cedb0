"""Similar passages against the comparison of every two texts, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import near_passages
from ledgerline.llm.words import words_of
from ledgerline.operators.clusters import connected_components


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(words)
    for place in rng.sample(range(len(out)), edits):
        out[place] = f"new{rng.randrange(10**9)}"
    return out


def test_texts_unlike_the_first_of_their_key_meet_each_other(spark):
    rng = random.Random(3)
    texts = []
    for family in range(12):
        original = [f"f{family}w{k}" for k in range(54)]
        # The first text is a distant version; the later ones are close to each other but not to it.
        later = edited(original, 2, rng)
        texts += [original, *(edited(later, 1, rng) for _ in range(6))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    short = F.transform(words_of(F.lower("text")), lambda w: F.shiftright(F.xxhash64(w), 48).cast("smallint"))
    hashes = {r.doc_id: near_passages.shingle_hashes(np.array(r.words)) for r in docs.select("doc_id", short.alias("words")).collect()}
    keys = {i: near_passages.passage_keys(h) for i, h in hashes.items()}
    similar = [
        (a, b) for a in hashes for b in hashes
        if a < b and len(np.intersect1d(keys[a], keys[b])) and near_passages.similar_stretches(hashes[a], hashes[b])
    ]
    links = spark.createDataFrame(similar, "a bigint, b bigint")
    expected = {r.node: r.label for r in connected_components(links).collect()}
    got = near_passages.passage_classes(near_passages.near_passages(docs)).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    assert all(r.passages and r.closest.other_doc_id != r.doc_id for r in got)


def test_texts_that_share_scattered_phrases_are_not_compared():
    rng = random.Random(5)
    phrases = [[f"p{i}w{k}" for k in range(12)] for i in range(6)]
    texts = []
    for i in range(30):
        # Made-up texts: frequent phrases between words of their own, edited copies, and runs of one word.
        scattered = [w for p in rng.sample(phrases, 6) for w in (*p, *(f"own{i}x{rng.randrange(10**6)}" for _ in range(14)))]
        copy = edited([w for p in phrases for w in p], rng.randrange(4), rng)
        texts += [scattered, copy, ["same"] * rng.randrange(10, 90) + copy[:40]]
    number: dict[str, int] = {}
    hashes = [near_passages.shingle_hashes(np.array([number.setdefault(w, len(number)) for w in t])) for t in texts]
    ids, looks = np.array(rng.sample(range(1000), len(texts))), np.arange(len(texts)) % 2 == 0
    rows, columns = np.flatnonzero(looks), np.flatnonzero(~looks)
    room = near_passages.pairs_with_room(hashes, ids, looks, np.ones((len(rows), len(columns)), bool))
    kinds = np.arange(len(texts)) % 3
    for i, a in enumerate(rows):
        for j, b in enumerate(columns):
            low, high = sorted((a, b), key=lambda x: ids[x])
            assert room[i, j] or not near_passages.similar_stretches(hashes[low], hashes[high])
            assert not (room[i, j] and kinds[a] == kinds[b] == 0)
    assert room.any()


def test_every_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    rng = random.Random(7)
    original = [f"w{k}" for k in range(80)]
    # Made-up texts: edited copies, exact copies and a short one.
    texts = [*(edited(original, 1, rng) for _ in range(4)), original, original, original[:20]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    docs = docs.select("doc_id", counted.asNondeterministic()("text").alias("text"))
    got = near_passages.passage_classes(near_passages.near_passages(docs)).collect()
    assert {r.doc_id for r in got} == set(range(6)) and {r.class_id for r in got} == {0}
    assert reads.value == len(texts)
