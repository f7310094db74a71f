"""Embedding operators on small rows against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from omicsweave.llm import embedding_dedup, topk
from omicsweave.llm.embedding_dedup import linked_pairs, near_duplicate_vectors, spanning_labels
from omicsweave.llm.topk import top_k, whole_vectors

NAN, INF = float("nan"), float("inf")


def vectors():
    """Random vectors, near and exact copies, and some that cannot be compared."""
    rng = np.random.default_rng(3)
    made = rng.normal(size=(150, 16))
    made[100:140] = made[7] + rng.normal(size=(40, 16)) * rng.uniform(0.05, 0.4, (40, 1))
    made[140:] = made[:10]
    odd = [None, [0.0] * 16, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [None] + [1.0] * 15, []]
    return list(enumerate([*made.tolist(), *odd]))


@pytest.mark.parametrize("bucket_rows, block_rows", [(2048, 4096), (8, 4096), (8, 6)])
def test_links_equal_brute_force(spark, monkeypatch, bucket_rows, block_rows):
    """In one bucket, in several tables of many buckets, and with large buckets in blocks."""
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = vectors()
    got = near_duplicate_vectors(spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, n int, rep int"))
    data = np.array([v for _, v in rows[:150]])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    linked = data @ data.T >= 0.95
    group = list(range(len(rows)))
    for a, b in zip(*np.nonzero(linked)):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    links = [*(linked.sum(axis=1) - 1).tolist(), *[0] * 6]
    want = [(i, links[i], group[i], group[i] == i) for i in range(len(rows))]
    assert sorted(map(tuple, got.select("vec_id", "n_links", "component_id", "kept").collect())) == want


def test_parts_of_a_dense_group_are_small_and_complete(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_VALUES", 16 * 100)
    rng = np.random.default_rng(5)
    made = (np.ones(16) + rng.normal(size=(300, 16)) * 0.2).tolist()
    classes = spark.createDataFrame([(i, 1, v) for i, v in enumerate(made)], "rep long, n long, embedding array<double>")
    coded = embedding_dedup.code_vectors(classes, 0, 1).toPandas().sort_values("rep", ignore_index=True)
    parts = list(linked_pairs(coded, coded, 16, np.float64, 0.95))
    unit = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    want = {(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.95)) if i < j}
    assert max(len(i) for i, _ in parts) <= 100 and len(want) > 10_000
    assert sorted(pair for i, j in parts for pair in zip(i, j)) == sorted(want)


def test_labels_found_in_parts():
    label = spanning_labels(np.arange(7), np.array([5, 3]), np.array([6, 4]))
    assert label.tolist() == [0, 1, 2, 3, 3, 5, 5]
    assert spanning_labels(label, np.array([1, 6]), np.array([6, 4])).tolist() == [0, 1, 2, 1, 1, 1, 1]


@pytest.mark.parametrize("shard_rows, query_rows", [(8192, 2048), (40, 3), (4, 3)])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows, query_rows):
    """In one shard, in several with blocks of queries, and with shards that hold fewer than k rows."""
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", query_rows)
    rows = vectors()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, score int, length int")
    got = top_k(whole_vectors(table), F.col("vec_id") % 20 == 0, 5)
    whole = np.floor(64 * np.array([v for _, v in rows[:150]])).astype(int)
    want = []
    for query in range(0, 150, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != query][:5]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(empty).collect() == []
    assert top_k(whole_vectors(empty), F.col("vec_id") % 20 == 0).collect() == []
