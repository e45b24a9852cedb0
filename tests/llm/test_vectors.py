"""Centroid clustering and hard negatives against plain computations, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import centroids, hard_negatives

ROWS = "vec_id bigint, embedding array<float>, label int, cluster string, rank string, score string"


def made_vectors(count: int, size: int, seed: int, grid: int = 0) -> list[tuple]:
    """Rows with clashing column names; a coarse ``grid`` gives many equal scores."""
    rng = random.Random(seed)

    def component() -> float:
        return rng.randint(-grid, grid) / 256 if grid else float(np.float32(rng.gauss(0, 0.15)))

    return [(i, [component() for _ in range(size)], rng.randrange(3), "x", "y", "z") for i in range(count)]


def plain_clusters(rows: list[tuple], size: int, clusters: int = 8, rounds: int = 10, scale: int = 1024) -> dict:
    kept = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    means = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(means))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        means = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(means)]
    placed = {i: nearest(v) for i, v in kept.items()}
    inertia = {n: sum(d for d, m in placed.values() if m == n) for n in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    return {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in placed.items()}


def test_clusters_match_plain_k_means(spark):
    rows = made_vectors(300, 6, 1)
    rows += [(900, None, 1, "", "", ""), (901, [0.5], 1, "", "", ""), (902, [0.1] * 5 + [None], 1, "", "", ""), (903, [float("nan")] * 6, 1, "", "", "")]
    rows += [(904, [float("inf")] * 6, 1, "", "", ""), (905, rows[7][1], None, "", "", ""), (906, rows[7][1], 2, "", "", "")]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, ROWS), size=6).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_clusters(rows, 6)
    assert len(got) == 302


def test_few_repeated_and_missing_vectors_are_clustered(spark):
    rows = made_vectors(3, 4, 2)
    got = centroids.cluster_vectors(spark.createDataFrame(rows + rows[:1], ROWS), size=4).collect()
    assert sorted(r.vec_id for r in got) == [0, 0, 1, 2] and {r.distance for r in got} == {0}
    assert centroids.cluster_vectors(spark.createDataFrame([], ROWS)).collect() == []


def plain_negatives(rows: list[tuple], anchors: set[int], size: int, count: int = 5) -> set[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v] + [0] * (size - len(v)), label) for i, v, label, *_ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, a, label in kept:
        if i in anchors:
            ranked = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), j, other == label) for j, v, other in kept if j != i)
            for p, j, _ in [r for r in ranked if r[2]][:count]:
                fits = [r for r in ranked if not r[2] and 80 * -p <= 100 * -r[0] <= 100 * -p][:count]
                found |= {(i, j, n, k, -p, -q) for n, (q, k, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("grid", [0, 2])
def test_hard_negatives_match_brute_force(spark, monkeypatch, grid):
    # Small blocks, shares and pages, so that the choice of blocks has work to do.
    for name, value in {"BLOCK_BITS": 4, "SHARE_ANCHORS": 8, "PAGE_BLOCKS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_vectors(400, 5, 3, grid)
    rows += [(1000, None, 1, "", "", ""), (1010, [0.3] * 5, None, "", "", ""), (1020, [0.1, None], 1, "", "", ""), (1030, [0.5, 0.25], 1, "", "", "")]
    rows += [(1040, [float("-inf")] * 5, 1, "", "", ""), (1050, [], 2, "", "", "")]
    mined = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in mined} == plain_negatives(rows, set(range(0, 2000, 10)), 5)
    assert len(mined) == len({tuple(r) for r in mined}) > 100


def test_clustered_vectors_leave_blocks_unread(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 4)
    rng = random.Random(4)
    rows = []
    for i in range(640):
        centre = [1.0 if d == i % 8 else 0.0 for d in range(8)]
        rows.append((i, [x + rng.uniform(0, 0.02) for x in centre], i % 2, "", "", ""))
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, ROWS), "embedding", 256).select("vec_id", "label", "vector")
    blocks = hard_negatives.ordered_blocks(vectors, 8)
    zones = hard_negatives.zone_maps(blocks, 8)
    anchor = vectors.where("vec_id = 0").selectExpr("vec_id AS anchor_id", "vec_id AS positive_id", "label", "vector", "30000L AS low", "9000000L AS high")
    read = hard_negatives.chosen_blocks(anchor, zones, True, 5).count()
    assert 0 < read < zones.where("block_label = 0").count() / 2


def test_rows_without_partners_give_nothing(spark):
    rows = made_vectors(4, 3, 5)
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
    same = spark.createDataFrame([(*r[:2], 1, *r[3:]) for r in rows], ROWS)
    assert hard_negatives.hard_negatives(same, F.lit(True)).collect() == []


def test_hilbert_places_are_a_path_of_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(cells, 2)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
