"""Exact top-k search by inner product with MaxScore.

Vectors are scored in whole numbers, so results are exact and ties are real. Rows are dealt
into shards; a shard keeps, per dimension, the column of its weights and their extremes. For
a query the extremes bound what each dimension can add to a score. The dimensions with the
largest bounds are essential: their columns are added up for all rows of the shard. As soon
as the others together could not lift a row over the k-th best score known, only the rows
still competitive are probed in them. The k best rows of each shard are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize
from omicsweave.sources.tables import read_table

# Rows of one shard and queries of one block: what a task holds at once.
SHARD_ROWS = 8192
QUERY_ROWS = 2048
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """``vec_id`` and its components as whole numbers, floor(scale * x).

    Vectors that are missing or hold a missing or non-finite component are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def search_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of a shard for each query: their positions and scores, ties to smaller ids.

    A row is no candidate for the query with its own id.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    columns = np.ascontiguousarray(rows.T)
    high, low = columns.max(axis=1), columns.min(axis=1)
    for number, query in enumerate(queries):
        bounds = np.maximum(query * high, query * low)
        by_bound = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[by_bound][::-1])[::-1], 0)
        own = row_ids == query_ids[number]
        # A first k-th best score, from the rows that do best in the strongest dimensions.
        lead = by_bound[: max(1, len(by_bound) // 4)]
        scores = query[lead] @ columns[lead]
        scores[own] = -np.inf
        known = min(len(scores), 4 * k)
        sample = np.argpartition(-scores, known - 1)[:known]
        sample = sample[~own[sample]]
        full = rows[sample] @ query
        least = np.partition(full, -k)[-k] if len(full) >= k else -np.inf
        candidates, done = None, len(lead)
        while done < len(by_bound):
            possible = scores + rest[done] >= least
            if possible.mean() < 0.5:
                candidates = np.flatnonzero(possible)
                break
            step = by_bound[done : done + 8]
            scores += query[step] @ columns[step]
            done += len(step)
        if candidates is None:
            candidates = np.flatnonzero(scores >= least)
        candidates = candidates[~own[candidates]]
        full = rows[candidates] @ query
        if len(full) > k:
            keep = full >= np.partition(full, -k)[-k]
            candidates, full = candidates[keep], full[keep]
        best = np.lexsort((candidates, -full))[:k]
        yield number, row_ids[candidates[best]], full[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` with ``is_query`` its ``k`` best other rows by inner product.

    ``vectors`` is a table of whole-number vectors, as from :func:`whole_vectors`; those
    of another length than the query and those without an id take no part. Returns ``query_id, rank, vec_id, score``: fewer than ``k`` rows
    per query if the table has fewer others; equal scores go to smaller ids. Repeated ids
    are one row each as candidates, never partners of their own id, and count once as query.
    """
    vectors = materialize(vectors.where(F.col("vec_id").isNotNull()), "search-vectors")
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_shards = max(1, -(-vectors.count() // SHARD_ROWS))
    n_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    # Every block of queries meets every shard, in a group of its own.
    keys = ["length", "shard", "block"]
    all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
    columns = ["vec_id", "vector", F.size("vector").alias("length")]
    shards = vectors.select(*columns, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards)).alias("shard"), all_blocks.alias("block"))
    blocks = queries.select(*columns, all_shards.alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            # Sums of whole numbers are exact in double precision up to 2^53.
            query_ids = asked["vec_id"].to_numpy()
            result = search_shard(
                np.stack(asked["vector"]).astype(float), query_ids, np.stack(rows["vector"]).astype(float), rows["vec_id"].to_numpy(), k
            )
            found = [pd.DataFrame({"query_id": query_ids[i], "vec_id": ids, "score": scores.astype(np.int64)}) for i, ids, scores in result]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = blocks.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every 20th, over 64ths of each component."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
