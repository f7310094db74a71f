"""Mixing of sources to target weights by balanced sampling with the cube method.

A source's documents all enter the mix equally often on average: target size over source
size. The whole part of that number is taken for every document. The fraction is an
inclusion probability, which the flight phase turns into yes or no three documents at a
time: it moves their probabilities along the one direction that keeps both their sum and
the sum of the sizes taken, until one of them reaches 0 or 1. So the mix hits the expected
number of documents and of words at once, but for the two documents left at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize, number_rows
from omicsweave.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
# Documents whose probabilities one call moves; a large source is spread over many groups.
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame, weights: Iterable[float], cap: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (``source``, ``source_size``): the total size shared by weight.

    Sources take the repeating ``weights`` in code-point order, a missing source last. None
    gets more than ``cap`` times its own size; what capped sources leave is shared among the
    others by weight until none exceeds its cap.
    """
    weights = [float(weight) for weight in weights]
    place = (F.col("position") % len(weights) + 1).cast("int")
    weighted = number_rows(sizes, F.asc_nulls_last("source")).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
    unit, rest = 0.0, F.lit(0.0)
    while True:
        # What one unit of weight gets if exactly the sources above their cap at the last unit are capped.
        capped = F.lit(unit) * F.col("weight") > cap * F.col("source_size")
        rest = F.sum(F.col("source_size") - F.when(capped, cap * F.col("source_size")).otherwise(0))
        size, weight = weighted.agg(rest, F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight or size / weight <= unit:
            break
        unit = size / weight
    target = F.least(F.lit(unit) * F.col("weight"), cap * F.col("source_size"))
    return weighted.withColumn("target", target.cast("double")).drop("position", "weight")


def fly(probabilities: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Moves probabilities to 0 or 1 with count and total size in balance; at most two stay between."""
    p, size = probabilities.tolist(), sizes.tolist()
    chance = iter(np.random.default_rng(seed).random(2 * len(p) + 2).tolist())
    waiting = [i for i in range(len(p) - 1, -1, -1) if 0 < p[i] < 1]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) == 3:
            a, b, c = (size[i] for i in active)
            move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        elif len(active) == 2 and size[active[0]] == size[active[1]]:
            move = (1, -1)
        else:
            break
        up = min((1 - p[i]) / m if m > 0 else -p[i] / m for i, m in zip(active, move) if m)
        down = min(p[i] / m if m > 0 else (p[i] - 1) / m for i, m in zip(active, move) if m)
        step = up if next(chance) * (up + down) < down else -down
        for i, m in zip(active, move):
            p[i] += step * m
            if p[i] < 1e-9:
                p[i] = 0.0
            elif p[i] > 1 - 1e-9:
                p[i] = 1.0
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def land(probabilities: np.ndarray, sizes: np.ndarray, open_before: np.ndarray, flips: int = 8) -> np.ndarray:
    """Decides the last documents so that the total size comes nearest to its expectation.

    One of the two may be longer than many others together. While it helps, the decision of
    one document that the flight phase had a choice about is turned round to make up for it.
    """
    left = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    options = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
    off = (options - probabilities[left]) @ sizes[left]
    best = int(np.argmin(np.abs(off)))
    out = probabilities.copy()
    out[left] = options[best]
    off = off[best]
    for _ in range(flips):
        change = np.where(open_before, sizes * (1 - 2 * out), 0)
        if not len(out) or abs(off + change[i := int(np.argmin(np.abs(off + change)))]) >= abs(off):
            break
        out[i] = 1 - out[i]
        off += change[i]
    return out


def mix_sources(docs: DataFrame, weights: Iterable[float] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """How often each document of ``docs`` (``doc_id``, ``source``, ``text``) enters the mix.

    Size is the number of words, 0 for a null or blank text. Every input row gives one row
    with ``copies`` and ``taken`` (words, repeats counted); repeated rows are decided apart,
    a missing source is a source of its own. The same rows give the same mix in any order.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "mix-sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    shares = materialize(source_targets(per_source, weights, cap), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (
        sized.join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.floor(rate))
        .withColumn("p", rate - F.col("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / GROUP_ROWS)))
        .drop("of", "n")
    )

    def flight(last: bool):
        def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            if key[1] == 0 and not last:
                return rows
            rows = rows.sort_values(["doc_id", "size"], kind="stable").reset_index(drop=True)
            p, sizes = rows["p"].to_numpy(), rows["size"].to_numpy(float)
            flown = fly(p, sizes, zlib.crc32(repr((key[0], int(key[1]))).encode()))
            rows["p"] = land(flown, sizes, (p > 0) & (p < 1)) if last else flown
            return rows

        return decide

    # Each round leaves at most two open documents per group, which meet in fewer groups. The
    # first group of each source stays open until the last round, where its documents make up
    # for what the others left, however large the source is.
    groups = -(-(shares.agg(F.max("n")).first()[0] or 1) // GROUP_ROWS)
    decided = []
    while True:
        last = groups <= 1
        units = materialize(units.groupBy("source", "bucket").applyInPandas(flight(last), units.schema), "mix-flight")
        open_units = (F.col("p") > 0) & (F.col("p") < 1)
        decided.append(units if last else units.where(~open_units))
        if last:
            break
        groups = -(-groups * 2 // GROUP_ROWS)
        dealt = F.when(F.col("bucket") > 0, F.pmod(F.xxhash64("bucket"), F.lit(groups))).otherwise(0)
        units = units.where(open_units).withColumn("bucket", dealt.cast("long"))
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    copies = (F.col("copies") + F.col("p")).cast("long")
    return mixed.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source", copies.alias("copies")
    )


def mixing_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents with source weights 5, 2, 1 and at most three copies of each."""
    return mix_sources(read_table(spark, data_dir, "documents"))
