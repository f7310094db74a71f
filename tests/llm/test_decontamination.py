"""Benchmark search against a plain search; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from omicsweave.llm import decontamination
from omicsweave.llm.decontamination import find_benchmark_passages
from omicsweave.llm.phrase_index import PhraseIndex, sort_suffixes

# The columns of documents and some whose names the search uses itself.
SCHEMA = "doc_id long, text string, items long, words string, n_hit long"


def plain_search(text, items, width):
    """Words, words hit and items found, window by window."""

    def split(value):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words, hit, found = split(text), set(), set()
    for name, item in items:
        held = split(item)
        size = min(width, len(held))
        windows = {tuple(held[i : i + size]) for i in range(len(held) - size + 1)} if held else set()
        for i in range(len(words)):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_suffixes_are_sorted_and_phrases_located():
    rng = np.random.default_rng(5)
    words = np.append(rng.integers(0, 4, 400), 0)
    words[100:160] = words[200:260]
    # A break is a symbol of its own and smaller than every word.
    symbols = [(w, 0) if w else (0, i) for i, w in enumerate(words.tolist())]
    order = sort_suffixes(words)
    assert order.tolist() == sorted(range(401), key=lambda i: symbols[i:])
    index = PhraseIndex(words, 4)
    phrases = np.array([[0, 0, 1], [0, 2, 3], [1, 1, 2], [3, 3, 3], [0, 1, 3]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        held = phrase[phrase > 0]
        want = [i for i in range(401 - len(held)) if (words[i : i + len(held)] == held).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


@pytest.mark.parametrize("item_bytes, shard_bytes", [(4_000_000, 8_000_000), (200, 300)])
def test_search_equals_plain_search(spark, monkeypatch, item_bytes, shard_bytes):
    """Once with one shard and one pass, once with many of both."""
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)

    def prose(n):
        return rng.choice([" ", "-", "\n", "\x7f"]).join(rng.choice(["a", "B", "c3", "Ünit", "É"]) for _ in range(n))

    items = [(i, prose(rng.randint(4, 14))) for i in range(12)]
    items += [(3, prose(7)), (None, "only here"), (20, ""), (21, None), (22, "?!"), (23, "Rare"), (24, items[0][1])]
    texts = [prose(rng.randint(0, 60)) for _ in range(60)]
    texts += [None, "", "x@y", "RARE rare", "it stands only HERE, only", f"{items[0][1]}. {items[1][1]}", items[5][1], items[5][1]]
    texts += [" ".join(["a"] * 5000), "b" * 9000, f"{'z ' * 3000}{items[2][1]}"]
    docs = spark.createDataFrame([(i, text, 1, "x", 2) for i, text in enumerate(texts)], SCHEMA).repartition(2)
    benchmark = spark.createDataFrame([(i, text, 3) for i, text in items], "item_id long, text string, name long")
    got = {row["doc_id"]: row for row in find_benchmark_passages(docs, benchmark, 6).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n_words, n_hit, names = plain_search(text, items, 6)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (n_words, n_hit, names)
        # Removed passages hold exactly the words hit.
        assert sum(plain_search(text[s["start"] : s["end"]], [], 6)[0] for s in got[i]["spans"]) == n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words"), (1, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 0, []), (None, 2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []
