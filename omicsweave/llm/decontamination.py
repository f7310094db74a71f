"""Benchmark passages in training documents, found with an FM-index per shard of documents.

A benchmark item is searched as its windows of consecutive words. Tasks read their documents
shard by shard, index the words of a shard and search all windows in the index at once. The
places of all windows together are the words to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.byte_words import text_bytes, word_table
from omicsweave.llm.phrase_index import PhraseIndex
from omicsweave.llm.storage import materialize
from omicsweave.llm.token_ids import text_slices
from omicsweave.sources.tables import read_table

TABLE = word_table(with_digits=True)
# The same words in a decoded text, for their places.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Text of one shard and of the items that are searched together, which bound a task's memory.
SHARD_BYTES = 8_000_000
ITEM_BYTES = 4_000_000

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOUND = (
    "doc_id long, n_words long, n_hit long, items array<string>, "
    "hit_words array<struct<start:long,end:long>>, spans array<struct<start:long,end:long>>"
)


@dataclass
class Windows:
    """The distinct windows of some items as rows of word numbers, filled up with 0 in front."""

    vocabulary: dict[bytes, int]
    phrases: np.ndarray
    names: list[str | None]
    # Numbers of the items that hold window ``i``: owners[ends[i]:ends[i + 1]].
    owners: np.ndarray
    ends: np.ndarray


def item_windows(items: list[tuple[str | None, str]], width: int) -> Windows:
    """Windows of ``width`` words; an item with fewer words is one window, one without words none."""
    vocabulary: dict[bytes, int] = {}
    rows, owners = [np.empty((0, width), np.int64)], [np.empty(0, np.int64)]
    for number, (_, text) in enumerate(items):
        words = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in text.encode().translate(TABLE).split()]
        if words:
            filled = np.array([0] * (width - len(words)) + words)
            rows.append(np.lib.stride_tricks.sliding_window_view(filled, width))
            owners.append(np.full(len(rows[-1]), number))
    phrases, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    ends = np.append(0, np.cumsum(np.bincount(which, minlength=len(phrases))))
    by_window = np.argsort(which, kind="stable")
    return Windows(vocabulary, phrases, [name for name, _ in items], np.concatenate(owners)[by_window], ends)


def search_shard(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows in ``words`` (0: break, also at the end) and the window at each."""
    lengths = (windows.phrases > 0).sum(axis=1)
    # Stretches between breaks that are shorter than every window hold none of them.
    stretches = np.diff(np.flatnonzero(words == 0), prepend=-1)
    kept = np.flatnonzero(np.repeat(stretches > lengths.min(initial=len(words)), stretches))
    if not len(kept):
        return kept, kept
    index = PhraseIndex(words[kept], len(windows.vocabulary) + 1)
    low, high = index.search(windows.phrases)
    counts = high - low
    found = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    return kept[index.locate(places)], found


def mark_passages(texts: list[bytes], windows: Windows, earlier: list[list[dict]], earlier_items: list[list[str]]) -> dict[str, list]:
    """Result columns for the texts of one shard, together with what earlier searches found."""
    number = windows.vocabulary.get
    numbered = [np.fromiter(map(number, text.translate(TABLE).split(), repeat(0)), np.int64) for text in texts]
    n_words = np.array([len(words) for words in numbered])
    # One break behind each document keeps phrases and spans inside of it.
    starts = np.cumsum(n_words + 1) - n_words - 1
    words = np.insert(np.concatenate(numbered), np.cumsum(n_words), 0)
    positions, found = search_shard(words, windows)
    lengths = (windows.phrases > 0).sum(axis=1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, positions, 1)
    np.add.at(covered, positions + lengths[found], -1)
    for start, spans in zip(starts, earlier):
        for span in spans:
            covered[start + span["start"]] += 1
            covered[start + span["end"]] -= 1
    edges = np.diff(np.cumsum(covered) > 0, prepend=False)
    span_starts, span_ends = np.flatnonzero(edges).reshape(-1, 2).T
    span_docs = np.searchsorted(starts, span_starts, "right") - 1

    hit_words: list[list[dict]] = [[] for _ in texts]
    for doc, a, b in zip(span_docs.tolist(), (span_starts - starts[span_docs]).tolist(), (span_ends - starts[span_docs]).tolist()):
        hit_words[doc].append({"start": a, "end": b})
    spans: list[list[dict]] = [[] for _ in texts]
    for doc in np.unique(span_docs).tolist():
        bounds = [match.span() for match in WORD.finditer(texts[doc].decode())]
        spans[doc] = [{"start": bounds[span["start"]][0], "end": bounds[span["end"] - 1][1]} for span in hit_words[doc]]
    items = [list(names) for names in earlier_items]
    pairs = np.unique((np.searchsorted(starts, positions, "right") - 1) * max(1, len(windows.phrases)) + found)
    docs, held = np.divmod(pairs, max(1, len(windows.phrases)))
    for doc, of_doc in zip(np.unique(docs).tolist(), np.split(held, np.flatnonzero(np.diff(docs)) + 1)):
        owners = np.unique(np.concatenate([windows.owners[windows.ends[i] : windows.ends[i + 1]] for i in of_doc]))
        items[doc] = sorted({*items[doc], *(name for i in owners if (name := windows.names[i]) is not None)})
    n_hit = [sum(span["end"] - span["start"] for span in found) for found in hit_words]
    return {"n_words": n_words, "n_hit": n_hit, "items": items, "hit_words": hit_words, "spans": spans}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Words of ``docs`` (``doc_id``, ``text``) that stand in a window of ``width`` words of ``benchmark``.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. Every
    input row gives one row: its number of words and of words hit, the sorted ids of the
    items (``item_id``, ``text``) found in it, and the passages to remove as merged ranges of
    words (``hit_words``) and of characters (``spans``), ends exclusive. A missing text has no
    words. Items without an id mark words but are not listed; rows that share an item id are
    one item; items without words are never found.

    A benchmark larger than ``ITEM_BYTES`` is searched in several passes over the documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    n_passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES))
    nothing = "cast(array() as array<struct<start:long,end:long>>) as hit_words", "cast(array() as array<string>) as items"
    found = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text", *nothing)
    for number in range(n_passes):
        of_pass = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n_passes)) == number)
        windows = item_windows([tuple(row) for row in of_pass.collect()], width)
        last = number == n_passes - 1

        def search(batches: Iterator[pa.RecordBatch], windows: Windows = windows, last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = text_bytes(batch.column("text"))
                for a, b in text_slices(texts, SHARD_BYTES):
                    rows = batch.slice(a, b - a)
                    columns = mark_passages(texts[a:b], windows, rows.column("hit_words").to_pylist(), rows.column("items").to_pylist())
                    columns["items"] = pa.array(columns["items"], pa.list_(pa.string()))
                    columns["hit_words"], columns["spans"] = pa.array(columns["hit_words"], SPANS), pa.array(columns["spans"], SPANS)
                    kept = {} if last else {"text": rows.column("text")}
                    yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id")} | columns | kept)

        found = found.mapInArrow(search, FOUND if last else f"{FOUND}, text string")
        if not last:
            found = materialize(found, "searched-documents")
    return found


def decontamination_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches all documents for all benchmark items; item ids are given as a digest."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
