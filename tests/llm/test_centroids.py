"""Clusters equal a plain k-means in Python's whole numbers. All vectors are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightdesk.llm import centroids

SCHEMA = "vec_id long, v array<float>, key int, vector int, dots string, cluster string"


def _rows(n: int = 240) -> list[tuple]:
    r = random.Random(8)
    rows = [(i, [r.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(n)]
    rows += [rows[5], (6, rows[6][1]), (None, rows[7][1]), (None, rows[7][1]), (900, [0.0] * 4), (901, [0.0] * 4)]
    odd = [(902, None), (903, []), (904, [1.0] * 5), (905, [1.0, None, 1.0, 1.0]),
           (906, [math.nan, 1.0, 1.0, 1.0]), (907, [1.0, -math.inf, 1.0, 1.0])]
    return [(i, v, 1, 2, "d", "c") for i, v in rows + odd]


def _plain(vectors: list[tuple], start: list[list[int]], rounds: int) -> tuple[Counter, list[list[int]]]:
    def nearest(v):
        distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in ends]
        return distances.index(min(distances)), min(distances)

    ends = [list(c) for c in start]
    for _ in range(rounds):
        groups = [[] for _ in ends]
        for _, v in vectors:
            groups[nearest(v)[0]].append(v)
        ends = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, ends, strict=True)]
    return Counter((i, *nearest(v)) for i, v in vectors), ends


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_ones(spark, rounds):
    rows = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    whole = centroids.whole_vectors(rows, "v", 4, 1024)
    vectors = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in _rows()[:-6]]
    # The last centroid is far from all vectors, so its cluster stays empty.
    start = np.array([vectors[0][1], vectors[1][1], vectors[0][1], [10**6] * 4])
    found, ends = centroids.cluster_vectors(whole, "vec_id", "v", start, rounds)
    want, want_ends = _plain(vectors, start.tolist(), rounds)
    assert Counter(map(tuple, found.collect())) == want
    assert ends.tolist() == want_ends
    sums = {r.cluster: r.cluster_inertia for r in centroids.with_inertia(found, ends).collect()}
    assert sums == {k: sum(d * n for (_, c, d), n in want.items() if c == k) for k in {c for _, c, _ in want}}
    assert {r.inertia for r in centroids.with_inertia(found, ends).collect()} == {sum(sums.values())}


def test_first_centroids_are_whole_rows(spark):
    rows = centroids.whole_vectors(spark.createDataFrame(_rows(9), SCHEMA), "v", 4, 1)
    order = F.when(F.col("vec_id") < 900, -F.col("vec_id"))
    got = centroids.first_centroids(rows, "v", order, 3)
    assert got.tolist() == [[math.floor(x) for x in _rows(9)[i][1]] for i in (8, 7, 6)]


def test_no_vectors(spark):
    rows = centroids.whole_vectors(spark.createDataFrame([], SCHEMA), "v", 4, 1024)
    start = centroids.first_centroids(rows, "v", F.col("vec_id"), 8)
    found, ends = centroids.cluster_vectors(rows, "vec_id", "v", start, 10)
    assert centroids.with_inertia(found, ends).collect() == []


def test_large_components_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e30] * 4, 1, 1, "", "")], SCHEMA)
    with pytest.raises(Exception, match="a component times 1024"):
        centroids.whole_vectors(rows, "v", 4, 1024).collect()
