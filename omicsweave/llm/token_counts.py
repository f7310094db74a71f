"""Token counts of whole texts by merging the pairs of all words at once in numpy arrays.

The distinct words of a slice of texts lie behind each other in one array of symbols. Every
step finds the pair of lowest rank in each word and merges it in all words simultaneously;
words without a mergeable pair leave. A word counts as many tokens as symbols survive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from omicsweave.llm.token_ids import MAX_KEPT_CHARACTERS, PLAIN, UNIT, byte_letters, read_tokenizer, text_slices
from omicsweave.sources.tables import read_table

# Characters whose words are merged together.
SLICE = 2_000_000
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class PairMerger:
    """The merge table of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.final = np.array([vocab[letters[b] + suffix] for b in range(256)])
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        made = np.array([vocab[a + b] for a, b in merges])
        keys, ranks = np.unique(keys, return_index=True)
        self.keys, self.ranks, self.made = keys, ranks, made[ranks]

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word, given as its bytes; empty words have none."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        filled = np.flatnonzero(lengths)
        last = np.cumsum(lengths)[filled] - 1
        symbols[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        none = len(self.keys)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.size + symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[place] == pair) & (word[:-1] == word[1:]), self.ranks[place], none)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            # The last symbol starts no pair; it stands at the end of the last word.
            lowest = np.minimum.reduceat(np.append(rank, none), begins)
            sizes = np.diff(np.append(begins, len(word)))
            merge = np.flatnonzero((rank == np.repeat(lowest, sizes)[:-1]) & (rank < none))
            if not len(merge):
                counts[word[begins]] = sizes
                break
            # In a run of overlapping equal pairs every second one merges, from the left.
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
            merge = merge[(np.arange(len(merge)) - np.repeat(run, np.diff(np.append(run, len(merge))))) % 2 == 0]
            symbols[merge] = self.made[place[merge]]
            stay = np.ones(len(symbols), bool)
            stay[merge + 1] = False
            done = lowest == none
            counts[word[begins[done]]] = sizes[done]
            stay &= ~np.repeat(done, sizes)
            symbols, word = symbols[stay], word[stay]
        if len(symbols) == 1:
            counts[word] = 1
        return counts


class TokenCounter(dict):
    """Token counts of stretches of text; splitting follows the tokenizer's own steps."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.characters = 0
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = PairMerger(spec["model"])
        steps = json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
        self.lowers, self.drops_space = "Lowercase" in steps, "Removed" in steps
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.bytes = {ord(letter): byte for byte, letter in byte_letters().items()}

    def pieces(self, unit: str) -> tuple[list[bytes], int]:
        """The words of one stretch as the vocabulary's bytes, and its number of special tokens."""
        word = unit[1:] if unit[0] == " " else unit
        if PLAIN.fullmatch(word):
            word = word if self.drops_space else unit
            return [(word.lower() if self.lowers else word).encode()], 0
        normalizer = self.tokenizer.normalizer
        found, parts = [], self.special.split(unit)
        for part in parts:
            part = normalizer.normalize_str(part) if normalizer else part
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                found.append(piece.translate(self.bytes).encode("latin-1"))
        return found, len(parts) - 1

    def learn(self, units: set[str]) -> None:
        """Counts the tokens of stretches not met before, all of their words together."""
        units = list(units)
        pieces, specials = zip(*map(self.pieces, units)) if units else ((), ())
        counts = self.merger.count(list(chain.from_iterable(pieces)))
        ends = np.cumsum([0, *map(len, pieces)])
        totals = np.diff(np.append(0, np.cumsum(counts))[ends]) + np.array(specials, np.int64)
        self.update(zip(units, totals.tolist()))
        self.characters += sum(map(len, units))

    def count(self, texts: list[str | None]) -> np.ndarray:
        units = [UNIT.findall(text or "") for text in texts]
        if self.characters > MAX_KEPT_CHARACTERS:
            self.clear()
            self.characters = 0
        self.learn(set(chain.from_iterable(units)) - self.keys())
        return np.array([sum(map(self.__getitem__, found)) for found in units], np.int64)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. One row per input
    row, repeated rows and missing ids included; a null text counts as empty. Special tokens
    are added nowhere; where their text stands in a document it counts as that token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for batch in batches:
            column = batch.column("text")
            texts = column.to_pylist()
            tokens = np.concatenate([counter.count(texts[a:b]) for a, b in text_slices(texts, SLICE)] or [np.zeros(0, np.int64)])
            n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_bytes": n_bytes, "n_tokens": tokens, "over_limit": tokens > limit}
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(count, COUNTS)


def token_counts_from_tables(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Counts all documents with the lower-case word vocabulary against a context of 2048 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizers, "word_bpe_49k.json"), 2048)
