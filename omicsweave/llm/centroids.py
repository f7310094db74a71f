"""Clustering of whole-number vectors around centroids with a progressive Walsh-Hadamard search.

The transform turns the components of vectors and centroids into whole-number sums and
differences and keeps their squared distances but for a constant factor. Its coefficients
stand from coarse (few changes of sign) to fine. The first ones tell which centroid looks
nearest; its full distance bounds all others, which drop out as soon as the coefficients
added up so far exceed it. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize
from omicsweave.llm.topk import whole_vectors
from omicsweave.sources.tables import read_table

LENGTH = 64
# Coefficients are compared in these portions.
PORTIONS = (slice(0, 8), slice(8, 16), slice(16, 32), slice(32, LENGTH))
# Up to the first size of components transformed distances fit into 64 bits; beyond it they
# are computed as Python numbers. Beyond the second, distances themselves would not fit.
SMALL, LARGEST = 1 << 21, 1 << 27
# Vectors compared with all centroids in one step.
SLICE_ROWS = 2048


def add_and_subtract(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, by sums and differences over doubling distances."""
    step = 1
    while step < LENGTH:
        pairs = vectors.reshape(len(vectors), -1, 2, step)
        sums, differences = pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]
        vectors = np.stack([sums, differences], axis=2).reshape(len(vectors), LENGTH)
        step *= 2
    return vectors


# Places of the coefficients by the number of sign changes of their patterns.
COARSE_TO_FINE = np.argsort((np.diff(add_and_subtract(np.eye(LENGTH, dtype=np.int64))) != 0).sum(axis=1))


def coefficients(vectors: np.ndarray) -> np.ndarray:
    return add_and_subtract(vectors)[:, COARSE_TO_FINE]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the nearest centroid and the squared distance of the vectors.

    Of equally near centroids the one with the smaller number wins.
    """
    first, rows = PORTIONS[0], np.arange(len(vectors))
    sums = ((vectors[:, None, first] - centroids[None, :, first]) ** 2).sum(axis=2)
    leader = sums.argmin(axis=1)
    rest = slice(first.stop, LENGTH)
    bound = sums[rows, leader] + ((vectors[:, rest] - centroids[leader, rest]) ** 2).sum(axis=1)
    for portion in PORTIONS[1:]:
        # Sums only grow, so a centroid above the bound stays above it unfinished.
        row, centroid = np.nonzero(sums <= bound[:, None])
        sums[row, centroid] += ((vectors[row, portion] - centroids[centroid, portion]) ** 2).sum(axis=1)
    nearest = sums.argmin(axis=1)
    return nearest, sums[rows, nearest] // LENGTH


def assign_batches(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with their vectors, nearest centroids and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(start, SLICE_ROWS)
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, LENGTH)
            largest = max(int(vectors.max()), -int(vectors.min()))
            if largest > LARGEST:
                raise ValueError(f"components up to {largest} are too large for distances of 64 bits")
            kind = np.int64 if max(largest, *(abs(x) for centroid in centroids for x in centroid)) <= SMALL else object
            nearest, distance = nearest_centroids(coefficients(vectors.astype(kind)), coefficients(np.array(centroids, kind)))
            yield rows, vectors, nearest, distance.astype(np.int64)


def mean_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The rounded-down means of the vectors nearest to each centroid; one without vectors stays.

    Every task adds up its own vectors, so one row per task and centroid is shuffled.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), LENGTH), np.int64), np.zeros(len(centroids), np.int64)
        for _, members, nearest, _ in assign_batches(batches, centroids):
            np.add.at(sums, nearest, members)
            counts += np.bincount(nearest, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts, "sums": sums.tolist()})

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>").where("n > 0")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(LENGTH)]).alias("sums"))
    means = {row["cluster"]: [x // row["n"] for x in row["sums"]] for row in total.collect()}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, n_rounds: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Assigns whole-number vectors (``vec_id``, ``vector``) to centroids moved ``n_rounds`` times.

    The first centroids are the vectors with the smallest hash of ``<seed>:<vec_id>``; fewer
    vectors give fewer centroids. Vectors without exactly 64 components take no part. Those
    without an id do, but are first centroids only if too few others exist; repeated rows
    count as often as they occur.

    Returns one row per vector with ``cluster`` and squared ``distance``, and one per centroid
    that has vectors, with its components, their number ``n`` and summed distance ``inertia``.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.where(F.size("vector") == LENGTH).select("vec_id", "vector"), "whole-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last()
    centroids = [row["vector"] for row in vectors.orderBy(by_hash, "vector").limit(n_clusters).collect()]
    for _ in range(n_rounds if centroids else 0):
        centroids = mean_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, nearest, distance in assign_batches(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id"), "cluster": pa.array(nearest, pa.int32()), "distance": distance})

    assigned = materialize(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()
    described = [(row["cluster"], centroids[row["cluster"]], row["n"], row["inertia"]) for row in sizes]
    return assigned, spark.createDataFrame(described, "cluster int, centroid array<long>, n long, inertia long")


def clusters_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters all embeddings, in 64ths of each component; centroids are given as a digest."""
    assigned, centroids = cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    total = centroids.agg(F.sum("inertia")).first()[0]
    described = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"),
    )
    # One row per centroid: small whatever the number of vectors.
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
