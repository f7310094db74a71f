"""Text quality by logistic regression over hashed word n-grams.

Features are words, pairs of neighbouring words and repeats of a word, hashed to a fixed number
of weights and valued by their share of the text, so that long and short texts compare. Weights are learnt
with follow-the-regularised-leader updates: each keeps its own learning rate, and those that
never gather evidence stay exactly zero. A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.token_ids import text_slices
from omicsweave.sources.tables import read_table

# Runs of letters, of digits and of other signs are words: "THE!!" is two.
WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
N_WEIGHTS = 1 << 18
# Stand for "x x" and "x . x" with any word x.
REPEATS = np.array([0x0123456789ABCDEF, 0x7EDCBA9876543210], np.uint64)
# Brings shares of a text to the size of features that are there or not.
SHARE_SCALE = 20.0
# Words whose hashes a worker keeps, and characters of the texts that it takes apart at once.
MAX_KEPT_WORDS = 100_000
SLICE_CHARACTERS = 500_000


class WordHashes(dict):
    """Hash of each word met, computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def ngram_places(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Weight of every word and word pair of all texts in a row, and the text of each."""
    if len(hashes) > MAX_KEPT_WORDS:
        hashes.clear()
    words = [WORD.findall(text or "") for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    single = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, counts.sum())
    text = np.repeat(np.arange(len(words)), counts)
    together = text[1:] == text[:-1]
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F))[together]
    # A word that comes back at once, or after one other, is the same n-gram whatever the word.
    pairs[(single[:-1] == single[1:])[together]] = REPEATS[0]
    again = text[2:][(single[2:] == single[:-2]) & (text[2:] == text[:-2])]
    mixed = np.concatenate([single * np.uint64(0xFF51AFD7ED558CCD), pairs, np.full(len(again), REPEATS[1])])
    return (mixed >> np.uint64(40)).astype(np.int64) % N_WEIGHTS, np.concatenate([text, text[1:][together], again])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None], hashes: WordHashes) -> np.ndarray:
        places, text = ngram_places(texts, hashes)
        sums = np.bincount(text, self.weights[places], len(texts))
        counts = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-(self.bias + SHARE_SCALE * sums / counts)))


@dataclass(frozen=True)
class Learning:
    """Settings of the updates and the bound on labelled texts used."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 3
    max_texts: int = 20_000
    shards: int = 8


def learn(texts: list[str | None], labels: np.ndarray, settings: Learning) -> np.ndarray:
    """Follow-the-regularised-leader over the texts in order; returns the weights, the bias last."""
    examples, hashes = [], WordHashes()
    for first, last in text_slices(texts, SLICE_CHARACTERS):
        places, text = ngram_places(texts[first:last], hashes)
        order = np.argsort(text, kind="stable")
        ends = np.cumsum(np.bincount(text, minlength=last - first))
        for found in np.split(places[order], ends[:-1]):
            index, counts = np.unique(found, return_counts=True)
            examples.append((np.append(index, N_WEIGHTS), np.append(SHARE_SCALE * counts / max(1, len(found)), 1.0)))
    z, n = np.zeros(N_WEIGHTS + 1), np.zeros(N_WEIGHTS + 1)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n[index])) / settings.alpha + settings.l2
        return np.where(np.abs(z[index]) <= settings.l1, 0, (np.sign(z[index]) * settings.l1 - z[index]) / rate)

    for _ in range(settings.epochs):
        for (index, values), label in zip(examples, labels):
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / settings.alpha * w
            n[index] += gradient**2
    return weights(slice(None))


def train_quality_model(docs: DataFrame, labels: DataFrame, settings: Learning = Learning()) -> QualityModel:
    """Fits a model to the texts of ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``quality``).

    At most ``max_texts`` labelled documents are used, a fixed choice by the hash of their
    id; rows without id or label are left out. Shards of them learn apart and their weights
    are averaged. Without any labelled document every text scores 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_texts)
    )
    shard = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(settings.shards))
    # The ids chosen are few by their bound, so only their texts are moved.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("shard", shard)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        order = np.random.default_rng(len(rows)).permutation(len(rows))
        learnt = learn([rows["text"][i] for i in order], rows["quality"].to_numpy()[order], settings)
        return pd.DataFrame({"weights": [learnt.astype("<f4").tobytes()], "n": [len(rows)]})

    # One vector of fixed length per shard, so what the driver gathers is bounded.
    parts = examples.groupBy("shard").applyInPandas(fit, "weights binary, n long").collect()
    if not parts:
        return QualityModel(np.zeros(N_WEIGHTS), 0.0)
    learnt = np.average([np.frombuffer(p["weights"], "<f4") for p in parts], axis=0, weights=[p["n"] for p in parts])
    return QualityModel(learnt[:-1].astype(np.float32), float(learnt[-1]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance, 0 to 1, that a text is of good quality; a null or empty text gets the model's prior."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            parts = [model.scores(texts.iloc[a:b].tolist(), hashes) for a, b in text_slices(texts, SLICE_CHARACTERS)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in four by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Scores every row of ``docs`` with a model that has not seen the held-out documents' labels."""
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels table."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
