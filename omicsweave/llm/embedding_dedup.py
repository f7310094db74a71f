"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is turned by a random rotation and stored as the signs of its components with
one correction factor, the inner product of the vector and its own code. The inner product
of a code and another vector, divided by the factor, estimates the cosine of the two vectors
without bias, and the factor bounds its error. Only pairs whose bound reaches the threshold
are computed exactly.

Which vectors meet at all is decided by hyperplanes: tables of buckets, in which similar
vectors fall together at least once with a chosen probability. Buckets grow no larger with
the data, as more planes cut them; one that is large nevertheless, for its vectors are alike,
is compared in blocks. Links stay inside the tasks: these return counts and, as edges, one
spanning tree per connected part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize
from omicsweave.operators.traversal import connected_components
from omicsweave.sources.tables import read_table

# Vectors per bucket that the number of planes aims at, and per block of a larger bucket.
BUCKET_ROWS = 2048
BLOCK_ROWS = 4096
# Components that a task looks up at once to compute pairs exactly.
PART_VALUES = 1_000_000
# Chance that a pair just at the threshold shares no bucket.
MISS = 1e-5
# Width of the confidence bound: the estimate errs by more with a chance below exp(-ERROR_WIDTH**2 / 2).
ERROR_WIDTH = 5.0

CODED = "rep long, n long, length int, vector binary, code binary, factor double, buckets array<long>"
LINKED = "rep long, n_links long, other long"


def rotation(length: int) -> np.ndarray:
    """A random rotation, the same for all vectors of one length."""
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def plane_numbers(n: int, threshold: float) -> tuple[int, int]:
    """Planes per table and tables for ``n`` vectors."""
    planes = max(0, math.ceil(math.log2(max(1, n) / BUCKET_ROWS)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if together > 1 - MISS else math.ceil(math.log(MISS) / math.log(1 - together))


def code_vectors(classes: DataFrame, planes: int, tables: int) -> DataFrame:
    """Adds code, correction factor and buckets to ``(rep, n, embedding)``."""
    wide = "double" if "double" in dict(classes.dtypes)["embedding"] else "float"
    dtype = np.float64 if wide == "double" else np.float32

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = np.diff(vectors.offsets.to_numpy())
            for length in np.unique(lengths):
                rows = pa.array(np.flatnonzero(lengths == length))
                data = vectors.take(rows).flatten().to_numpy().reshape(len(rows), length).astype(dtype)
                unit = data / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
                turned = unit @ rotation(length).T
                cuts = np.random.default_rng([length, tables]).normal(size=(length, tables, planes))
                sides = np.einsum("nd,dtp->ntp", unit, cuts, optimize=True) > 0
                buckets = sides @ (1 << np.arange(planes)) if planes else np.zeros((len(rows), tables), int)
                yield pa.RecordBatch.from_pydict(
                    {
                        "rep": batch.column("rep").take(rows),
                        "n": batch.column("n").take(rows),
                        "length": pa.array(np.full(len(rows), length), pa.int32()),
                        "vector": [v.tobytes() for v in data],
                        "code": [c.tobytes() for c in np.packbits(turned > 0, axis=1)],
                        "factor": np.abs(turned).sum(axis=1) / math.sqrt(length),
                        "buckets": pa.array(buckets.astype(np.int64).tolist(), pa.list_(pa.int64())),
                    }
                )

    return classes.select("rep", "n", F.col("embedding").cast(f"array<{wide}>").alias("embedding")).mapInArrow(code, CODED)


def linked_pairs(
    coded: pd.DataFrame, against: pd.DataFrame, length: int, dtype: type, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of a row of ``coded`` and one of ``against`` with a cosine of at least ``threshold``.

    They come in parts, as nearly all rows of a dense group are linked. Of a table with itself, each pair comes once.
    """
    left, right = (np.frombuffer(b"".join(t["vector"]), dtype).reshape(len(t), length).astype(float) for t in (coded, against))
    left, right = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (left, right))
    bits = np.frombuffer(b"".join(coded["code"]), np.uint8).reshape(len(coded), -1)
    codes = (np.unpackbits(bits, axis=1, count=length).astype(np.float32) * 2 - 1) / math.sqrt(length)
    turned = (right @ rotation(length).T).astype(np.float32)
    factor = coded["factor"].to_numpy()
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * ERROR_WIDTH / math.sqrt(length - 1) if length > 1 else np.full(len(factor), 2.0)
    # estimate + error >= threshold, brought to the side of the plain product.
    least = ((threshold - error) * factor).astype(np.float32) - 1e-5
    at_once = max(1, PART_VALUES // length)
    for start in range(0, len(right), 256):
        a, b = np.nonzero(codes @ turned[start : start + 256].T >= least[:, None])
        b += start
        if coded is against:
            once = a < b
            a, b = a[once], b[once]
        for part in range(0, len(a), at_once):
            i, j = a[part : part + at_once], b[part : part + at_once]
            exact = np.einsum("nd,nd->n", left[i], right[j]) >= threshold
            yield i[exact], j[exact]


def spanning_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected with each position by the pairs ``(a, b)`` and those found before.

    ``label`` holds what was found before, at first each position itself.
    """
    a, b = np.append(a, np.arange(len(label))), np.append(b, label)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before, label.copy())
        label = label[label]
        if (label == before).all():
            break
    return label


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links vectors with a cosine of at least ``threshold``; one row per row of ``vectors``.

    ``vectors`` holds ``vec_id`` and ``embedding``. Returns ``n_links``, the number of other
    vectors linked directly, ``component_id``, the smallest id reachable by links, and
    ``kept``, whether that is the vector itself. Missing and zero vectors, those with missing
    or non-finite components and those without an id link with nothing; neither do vectors of
    different lengths. Equal vectors are compared once and counted as often as they stand.
    """
    spark = vectors.sparkSession
    dtype = np.float64 if "double" in dict(vectors.dtypes)["embedding"] else np.float32
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("n"))
    classes = materialize(classes, "vector-classes")
    planes, tables = plane_numbers(classes.count(), threshold)
    coded = materialize(code_vectors(classes.select("rep", "n", "embedding"), planes, tables), "vector-codes")

    dealt = coded.select("*", F.posexplode("buckets").alias("table", "bucket"))
    sizes = coded.select("length", F.posexplode("buckets").alias("table", "bucket")).groupBy("length", "table", "bucket").count()
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    # A row meets every block of its bucket; each pair of blocks is one group.
    dealt = (
        dealt.join(sizes.withColumn("blocks", blocks).drop("count"), ["length", "table", "bucket"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
    )

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        length, table, _, low, high = map(int, key)
        rows = rows.sort_values("rep", ignore_index=True)
        if low == high:
            first = second = np.arange(len(rows))
            pairs = linked_pairs(rows, rows, length, dtype, threshold)
        else:
            first, second = (np.flatnonzero(rows["own"] == block) for block in (low, high))
            pairs = linked_pairs(rows.iloc[first], rows.iloc[second], length, dtype, threshold)
        buckets = np.stack(rows["buckets"])[:, :table]
        reps, n = rows["rep"].to_numpy(), rows["n"].to_numpy()
        links, label = np.zeros(len(rows)), np.arange(len(rows))
        for i, j in pairs:
            i, j = first[i], second[j]
            # A pair counts in the first table that brings it together.
            new = np.ones(len(i), bool)
            for earlier in buckets.T:
                new &= earlier[i] != earlier[j]
            i, j = i[new], j[new]
            links += np.bincount(i, n[j], len(rows)) + np.bincount(j, n[i], len(rows))
            # Pairs within a part that is connected already tell nothing new.
            apart = label[i] != label[j]
            if apart.any():
                label = spanning_labels(label, i[apart], j[apart])
        out = pd.DataFrame({"rep": reps, "n_links": links.astype(np.int64), "other": reps[label]})
        return out[(out["n_links"] > 0) | (out["rep"] != out["other"])]

    links = materialize(dealt.groupBy("length", "table", "bucket", "low", "high").applyInPandas(link, LINKED), "vector-links")
    components = connected_components(links.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    summed = links.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    result = (
        classes.join(summed, "rep", "left")
        .join(components.withColumnRenamed("vertex", "rep"), "rep", "left")
        .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    linked = rows.where("usable").join(result, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_dedup_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
