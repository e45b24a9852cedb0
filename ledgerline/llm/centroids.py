"""Centroid clustering of integer vectors by lookup tables.

Components are small whole numbers, so few different values occur.  In each round a task tabulates,
for each dimension, the squared difference of every value that occurs in a batch to every centroid.
The distances of all vectors are then table entries, gathered and added up.  Sums, means and distances are
exact, so the result does not depend on how the vectors are spread over tasks.

The vectors stay where they are: a round reads them once and sends only one sum for each task, centroid and
dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix, whole_vectors
from ledgerline.session import saved


def table_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (row) to each centroid (column)."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    values, places = np.unique(vectors, return_inverse=True)
    places = places.reshape(vectors.shape)
    for d in range(vectors.shape[1]):
        table = (values[:, None] - centroids[None, :, d]) ** 2
        total += table[places[:, d]]
    return total


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``; of equal ids the smallest vectors."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its nearest vectors, rounded down; one without any stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            part = matrix(batch["vector"])
            nearest = table_distances(part, centroids).argmin(axis=1)
            counts += np.bincount(nearest, minlength=len(centroids))
            for c in range(len(centroids)):
                sums[c] += part[nearest == c].sum(axis=0)
        cluster, dimension = np.indices(centroids.shape)
        columns = [cluster.ravel(), dimension.ravel(), np.repeat(counts, centroids.shape[1]), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dimension", "members", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster bigint, dimension bigint, members bigint, total bigint")
    sums = parts.groupBy("cluster", "dimension").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
    moved = centroids.copy()
    for row in sums.where("members > 0").collect():  # one row for each centroid and dimension
        moved[row.cluster, row.dimension] = row.total // row.members
    return moved


def cluster_vectors(
    rows: DataFrame, column: str = "embedding", clusters: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64, seed: int = 3
) -> DataFrame:
    """The nearest of ``clusters`` centroids for each vector, after ``rounds`` rounds of k-means.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units of ``1 / scale``), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; NULL beyond 64 bits) and
    ``centroid_sha256`` (of the centroid's components joined by commas).  Of equally near centroids the first counts.

    Vectors that are NULL, of another size than ``size``, or with a NULL or non-finite component are left
    out.  Repeated rows are clustered one by one.  With fewer vectors than ``clusters`` there are as many
    centroids as vectors, and an empty table gives an empty result.  Other columns are ignored.
    """
    vectors = saved(whole_vectors(rows, column, scale, size).select("vec_id", "vector"), "vectors")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = table_distances(matrix(batch["vector"]), centroids)
                nearest, least = distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest), pa.array(least)], names=["vec_id", "cluster", "distance"])

    placed = saved(vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = placed.sparkSession.createDataFrame(
        [(c, _in_long(int(t)), _in_long(int(sum(sums.values()))), digests[c]) for c, t in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _in_long(value: int) -> int | None:
    return value if value < 1 << 63 else None
