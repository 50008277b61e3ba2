"""Centroid clustering: k-means on whole numbers, with dot products that are kept up to date.

Every vector keeps its dot product with each centroid. When a centroid moves, only the
components that changed are multiplied and added; the squared distance then follows from the
dot product and the two squared lengths. All of it is integer arithmetic, so the same vectors
give the same clusters however they are partitioned.

Vectors stay where they are: a round gathers one sum per cluster and component, and nothing
else. The dot products are cached on the executors. What a lost executor held is computed again
from the vectors by at most one pass per round, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Components are below this in size, so that a squared distance of ``MOST_COMPONENTS`` fits 64 bits.
LARGEST = 1 << 26
MOST_COMPONENTS = 256


def whole_vectors(rows: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``rows`` with ``vector`` as whole numbers: each component times ``scale``, rounded down.

    Rows are left out if the vector is null, has another number of components than ``size``, or
    has one that is null, infinite or not a number.
    """
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    small = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where((F.size(vector) == size) & ~unusable).withColumn(
        vector, F.when(small, whole).otherwise(F.raise_error(F.lit(f"a component times {scale} is {LARGEST} or more"))))


def first_centroids(rows: DataFrame, vector: str, order: Column, k: int) -> np.ndarray:
    """The vectors of the first ``k`` rows by ``order``, rows without one last; ties by the vector."""
    chosen = rows.select(order.alias("place"), vector).orderBy(F.asc_nulls_last("place"), vector).limit(k).collect()
    return np.array([row[1] for row in chosen], np.int64)


def _update(state: DataFrame, vector: str, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``state`` with dot products, nearest centroid and distance for the centroids ``new``."""
    moved = [np.flatnonzero(step) for step in new - old]
    lengths = (new * new).sum(1)
    own = ("dots", "cluster", "distance")
    kept = [f for f in state.schema.fields if f.name not in own]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column(vector).flatten().to_numpy().reshape(-1, new.shape[1]).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(-1, len(new)).copy()
            for k, changed in enumerate(moved):
                if len(changed):
                    dots[:, k] += at[:, changed] @ (new[k, changed] - old[k, changed])
            distances = (at * at).sum(1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(1)
            bounds = np.arange(0, dots.size + 1, len(new), dtype=np.int32)
            yield pa.record_batch(
                [*(batch.column(f.name) for f in kept), pa.ListArray.from_arrays(bounds, dots.ravel()),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(at)), nearest])],
                names=[*(f.name for f in kept), *own])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "dots array<bigint>", "cluster int", "distance bigint"])
    return state.mapInArrow(step, schema)


def _means(state: DataFrame, vector: str, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every cluster; an empty one keeps its centroid."""
    sums = state.groupBy("cluster").agg(
        F.count("*"), *[F.sum(F.col(vector)[i]) for i in range(centroids.shape[1])]).collect()
    moved = centroids.copy()
    for cluster, count, *totals in sums:
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(rows: DataFrame, key: str, vector: str, centroids: np.ndarray, rounds: int
                    ) -> tuple[DataFrame, np.ndarray]:
    """(``key``, cluster, distance) per row, and the centroids after ``rounds`` rounds.

    ``vector`` holds whole numbers, as many as a centroid has (see ``whole_vectors``). A round
    gives every vector to the nearest centroid (the first one on a tie) and moves each centroid to
    the rounded-down mean of its vectors. At the end vectors are given to the centroids once more.
    ``distance`` is squared. Rows with equal or null keys stay apart; other columns are ignored. No
    centroids, as without rows, give an empty result.
    """
    if not len(centroids):
        return rows.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    if centroids.shape[1] > MOST_COMPONENTS:
        raise ValueError(f"vectors have at most {MOST_COMPONENTS} components")
    start = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"),
                        F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots"))
    states = [_update(start, "vector", np.zeros_like(centroids), centroids).persist(StorageLevel.MEMORY_AND_DISK)]
    for _ in range(rounds):
        moved = _means(states[-1], "vector", centroids)  # fills the cache
        if len(states) > 1:
            states.pop(0).unpersist()
        if (moved == centroids).all():
            break  # no later round would change anything
        states.append(_update(states[-1], "vector", centroids, moved).persist(StorageLevel.MEMORY_AND_DISK))
        centroids = moved
    found = cut_lineage(states[-1].select(F.col("key").alias(key), "cluster", "distance"), "clusters")
    for state in states:
        state.unpersist()
    return found, centroids


def with_inertia(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``clustered`` with the summed distances of each row's cluster and of all, and a digest.

    ``centroid_sha256`` is the SHA-256 of the centroid's components, written with commas between.
    """
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for k, c in enumerate(centroids.tolist())]
    inertia = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in inertia)
    sums = {r.cluster: r.cluster_inertia for r in inertia}
    facts = clustered.sparkSession.createDataFrame(
        [(k, sums.get(k, 0), total, digest) for k, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(facts), "cluster")  # a row per centroid
