"""Clustering against plain Python on small rows."""

from __future__ import annotations

import hashlib

import numpy as np

from omicsweave.llm.centroids import cluster_vectors
from omicsweave.llm.topk import whole_vectors

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, n long, cluster int, distance long"


def plain_clusters(vectors, k, rounds):
    """Cluster and squared distance of each vector, and the centroids."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:k]]

    def nearest(vector):
        found = [(sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids)]
        return min(found)

    for _ in range(rounds):
        members = [[v for v in vectors.values() if nearest(v)[1] == number] for number in range(len(centroids))]
        centroids = [[sum(x) // len(held) for x in zip(*held)] if held else c for held, c in zip(members, centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def check(spark, made, k, rounds=3):
    odd = [None, [], [1.0] * 63, [NAN] * 64, [INF] + [1.0] * 63, [None] + [1.0] * 63]
    rows = [(i, v, 1, 2, 3) for i, v in enumerate([*made, *odd])]
    assigned, centroids = cluster_vectors(whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)), k, rounds)
    whole = {i: [int(x) for x in np.floor(64 * np.array(v))] for i, v in enumerate(made)}
    want, moved = plain_clusters(whole, k, rounds)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in assigned.collect()} == want
    for row in centroids.collect():
        held = [distance for cluster, distance in want.values() if cluster == row["cluster"]]
        assert (row["centroid"], row["n"], row["inertia"]) == (moved[row["cluster"]], len(held), sum(held))


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(8)
    groups = rng.normal(size=(6, 64))
    made = groups[rng.integers(0, 6, 200)] * 0.3 + rng.normal(size=(200, 64)) * 0.1
    # Ties: repeated vectors start several centroids, of which one stays empty.
    made[50:120] = made[0]
    check(spark, made.tolist(), 16)


def test_few_and_large_vectors(spark):
    check(spark, [[float(i)] * 64 for i in range(3)], 16)
    check(spark, [[1e6 * (-1) ** (i + j) * (i + 1) / 8 for j in range(64)] for i in range(12)], 4, 2)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [df.collect() for df in cluster_vectors(whole_vectors(empty))] == [[], []]
    rows = [(None, [1.0] * 64, 1, 2, 3), (None, [1.0] * 64, 1, 2, 3), (4, [2.0] * 64, 1, 2, 3)]
    assigned, _ = cluster_vectors(whole_vectors(spark.createDataFrame(rows, SCHEMA)), 1, 0)
    # The vector with an id is the first centroid.
    assert sorted((row["vec_id"] or 0, row["distance"]) for row in assigned.collect()) == [(0, 64**3), (0, 64**3), (4, 0)]
