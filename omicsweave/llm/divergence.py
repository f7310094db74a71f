"""How far the sources of a language differ in their words, by hash-consed segment trees.

The kept terms of a language are dealt into segments. A segment's counts in one source are
the leaves of a binary tree. Equal subtrees, of whatever sources, are one shared node, so a
pair of sources is compared by walking two trees at once and pricing every pair of nodes only
once, with the number of times it occurs: stretches in which two sources hold the same counts
as others before, above all none, cost nothing more. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omicsweave.llm.byte_words import text_bytes, word_table
from omicsweave.llm.storage import materialize
from omicsweave.sources.tables import read_table

TABLE = word_table(with_digits=False)
# Distinct terms that a task counts before it passes them on, which bounds its memory.
COUNTED_TERMS = 300_000
# Terms of one segment, and counts (terms times sources) of one at most.
SEGMENT_TERMS, SEGMENT_COUNTS = 4096, 1 << 19
# Shares are whole numbers in units of 1 / UNIT; every term counts SMOOTHING times more often.
UNIT, SMOOTHING = 1_000_000_000, 5
# Up to this count, shares are computed in 64 bits, beyond it as Python numbers.
LARGEST_COUNT = 9_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term)`` with occurrences ``n`` and documents ``n_docs``, in partial sums.

    Every source also gives rows without a term, so that one without any is not lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, in_docs) in counts.items():
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.repeat(lang, len(found) + 1),
                        "source": pa.repeat(source, len(found) + 1),
                        "term": pa.array([None, *found], pa.binary()).cast(pa.string()),
                        "n": pa.array([0, *found.values()], pa.int64()),
                        "n_docs": pa.array([0, *(in_docs[term] for term in found)], pa.int64()),
                    }
                )
            counts.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), text_bytes(batch.column("text"))):
                found, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TABLE).split()
                held -= len(found)
                found.update(terms)
                in_docs.update(set(terms))
                held += len(found)
                if held > COUNTED_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The share of terms that occur ``counts`` times among ``totals`` smoothed occurrences."""
    kind = np.int64 if counts.max(initial=0) < LARGEST_COUNT else object
    return (1 + UNIT * (counts.astype(kind) + SMOOTHING) // np.maximum(totals, 1).astype(kind)).astype(np.int64)


def share_nodes(leaves: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Trees over the rows of ``leaves``: per level the children of each distinct node, and the roots.

    Nodes are numbered within their level; nodes with the same children are one.
    """
    levels, nodes = [], leaves
    while nodes.shape[1] > 1:
        base = int(nodes.max()) + 1
        distinct, numbers = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
        levels.append(np.divmod(distinct, base))
        nodes = numbers.reshape(len(nodes), -1)
    return levels, nodes[:, 0]


def tree_distances(levels: list[tuple[np.ndarray, np.ndarray]], root: int, others: np.ndarray, price) -> np.ndarray:
    """Summed price of the leaves of one tree against those of each of ``others`` in the same places.

    ``price(other, leaf, other_leaf)`` is asked once for every distinct pair of leaves.
    """
    other, times = np.arange(len(others)), np.ones(len(others), np.int64)
    left, right = np.full(len(others), root), others
    for first, second in reversed(levels):
        other, times = np.tile(other, 2), np.tile(times, 2)
        left, right = np.append(first[left], second[left]), np.append(first[right], second[right])
        # Equal pairs of nodes are followed once from here, as often as they count.
        size = int(max(left.max(), right.max())) + 1
        pairs, where = np.unique((other * size + left) * size + right, return_inverse=True)
        times = np.bincount(where, times).astype(np.int64)
        (other, left), right = np.divmod(pairs // size, size), pairs % size
    out = np.zeros(len(others), np.int64)
    np.add.at(out, other, times * price(other, left, right))
    return out


def compare_segment(rows: pd.DataFrame, n_top: int) -> pd.DataFrame:
    """Distances of all pairs of sources over one segment and each source's own strongest terms.

    ``rows`` holds the counts of the segment's terms and, without a term, each source's total.
    """
    totals = rows[rows["term"].isna()]
    sources, totals = pd.Index(totals["source"]), totals["n"].to_numpy()
    counted = rows[rows["term"].notna()]
    # Frequent terms first, so that terms missing in most sources stand together.
    terms = counted.groupby("term")["n"].sum().sort_values(ascending=False, kind="stable").index
    width = 1 << max(0, len(terms) - 1).bit_length()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[sources.get_indexer(counted["source"]), terms.get_indexer(counted["term"])] = counted["n"]
    # Leaves are numbers of distinct counts; 0 fills the tree up and costs nothing.
    values, leaves = np.unique(counts, return_inverse=True)
    values = np.append(0, values)
    levels, roots = share_nodes(np.pad(leaves.reshape(counts.shape) + 1, ((0, 0), (0, width - len(terms)))))
    found = []
    for number in range(len(sources) - 1):

        def price(other: np.ndarray, leaf: np.ndarray, other_leaf: np.ndarray) -> np.ndarray:
            own = shares(values[leaf], totals[number])
            return np.where(leaf > 0, np.abs(own - shares(values[other_leaf], totals[number + 1 :][other])), 0)

        distances = tree_distances(levels, roots[number], roots[number + 1 :], price)
        found.append(pd.DataFrame({"source": sources[number], "part": "pair", "item": sources[number + 1 :], "value": distances}))
    language = shares(counts.sum(axis=0), rows["lang_total"].max())
    by_name = np.argsort(np.argsort(terms))
    for number, source in enumerate(sources):
        above = shares(counts[number], totals[number]) - language
        own = np.flatnonzero((counts[number] > 0) & (above > 0))
        best = own[np.lexsort((by_name[own], -above[own]))[:n_top]]
        found.append(pd.DataFrame({"source": source, "part": "term", "item": terms[best], "value": above[best]}))
    return pd.concat(found).assign(lang=rows["lang"].iloc[0])


def source_divergence(docs: DataFrame, min_docs: int = 30, n_top: int = 50) -> DataFrame:
    """Compares the sources of each language in ``docs`` (``lang``, ``source``, ``text``) by their terms.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased; a language keeps
    those in at least ``min_docs`` of its documents. Missing texts, languages and sources
    count as empty text. Returns for each source, ranked by value:

    * ``part`` "pair": every other source of the language with the summed difference of the
      shares of all kept terms (0 without any);
    * ``part`` "term": the ``n_top`` terms whose share lies furthest above the language's.
    """
    texts = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("string").alias("text")
    )
    # All rows of a term meet in one task, after every task has added up its own.
    counts = term_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    in_language = F.sum("n_docs").over(Window.partitionBy("lang", "term"))
    kept = counts.withColumn("in_language", in_language).where(F.col("term").isNull() | (F.col("in_language") >= min_docs))
    kept = materialize(kept.select("lang", "source", "term", "n"), "kept-terms")

    n_terms = kept.where("term is not null").select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    smoothed = F.col("n") + SMOOTHING * F.coalesce("n_terms", F.lit(0))
    in_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    of_language = Window.partitionBy("lang")
    totals = in_source.join(n_terms, "lang", "left").select(
        "lang",
        "source",
        F.lit(None).cast("string").alias("term"),
        smoothed.alias("n"),
        (F.sum("n").over(of_language) + smoothed - F.col("n")).alias("lang_total"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.count("*").over(of_language).alias("n_sources"),
    )
    totals = materialize(totals, "source-totals")
    most_terms, most_sources = totals.agg(F.max("n_terms"), F.max("n_sources")).first()
    width = max(1, min(SEGMENT_TERMS, SEGMENT_COUNTS // (most_sources or 1)))
    n_segments = max(1, -(-(most_terms or 0) // width))
    # Every segment needs the totals of all sources, also of those that lack its terms.
    all_segments = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_segments - 1).cast("long")))
    segments = totals.drop("n_terms", "n_sources").withColumn("segment", all_segments)
    segment = F.pmod(F.xxhash64("term"), F.lit(n_segments).cast("long"))
    segments = segments.unionByName(kept.where("term is not null").withColumns({"lang_total": F.lit(0).cast("long"), "segment": segment}))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_segment(rows, n_top)

    found = segments.groupBy("lang", "segment").applyInPandas(compare, "lang string, source string, part string, item string, value long")
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    ways = F.explode(F.when(F.col("part") == "pair", both).otherwise(F.slice(both, 1, 1)))
    summed = found.select("lang", "part", "value", ways.alias("of")).groupBy("lang", "of.source", "part", "of.item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= n_top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def divergence_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
