"""FM-index over the words of one shard of texts, searched for many phrases at once.

The words are numbers from 1; 0 is a break that no phrase crosses. Suffixes are sorted with
every break as a symbol of its own, so their order is total and ends at the next break. The
index keeps the word before each suffix in a wavelet matrix, whose ranks narrow the range of
suffixes that start with a phrase from its last word to its first, and the positions of
sampled suffixes, from which all others are found by stepping back.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) > 0

    def ones(self, places: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[places >> 6] + np.bitwise_count(self.words[places >> 6] & low)


class WaveletMatrix:
    """A sequence of numbers below ``2 ** n_bits`` that counts each number before any position."""

    def __init__(self, values: np.ndarray, n_bits: int):
        self.levels: list[tuple[int, BitRanks, int]] = []
        for bit in reversed(range(n_bits)):
            ones = (values >> bit & 1).astype(bool)
            values = np.concatenate([values[~ones], values[ones]])
            self.levels.append((bit, BitRanks(ones), len(ones) - int(ones.sum())))

    def follow(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` end up when only ``numbers`` are followed down the levels."""
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(places)
            places = np.where(numbers >> bit & 1, zeros + ones, places - ones)
        return places

    def read(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        numbers = np.zeros_like(places)
        for bit, ranks, zeros in self.levels:
            is_one = ranks[places]
            ones = ranks.ones(places)
            numbers |= is_one.astype(places.dtype) << bit
            places = np.where(is_one, zeros + ones, places - ones)
        return numbers


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of ``words`` in order; breaks come first, by position.

    ``words`` ends with a break. Suffixes that start alike are told apart by doubling: after
    ``step`` words the order of what follows is known. Only suffixes that still tie go on.
    """
    breaks = words == 0
    keys = np.where(breaks, np.cumsum(breaks), words + breaks.sum())
    order, rank = np.arange(len(words)), np.empty(len(words), np.int64)
    places, step = order.copy(), 0
    while len(places):
        members = order[places]
        if step:
            keys = rank[members] * len(words) + rank[members + step]
        by_key = np.argsort(keys, kind="stable")
        members, keys = members[by_key], keys[by_key]
        order[places] = members
        first = np.append(True, keys[1:] != keys[:-1])
        rank[members] = places[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        places = places[~(first & np.append(first[1:], True))]
        step = step * 2 or 1
    return order


class PhraseIndex:
    """Finds phrases in ``words``, whose numbers lie below ``n_words`` and whose last is a break."""

    def __init__(self, words: np.ndarray, n_words: int, sample: int = 8):
        order = sort_suffixes(words)
        before = words[order - 1]
        self.size = len(words)
        self.before = WaveletMatrix(before, (n_words - 1).bit_length())
        counts = np.bincount(words, minlength=n_words)
        # Suffixes that start with a smaller number, and where each number's ranks start.
        self.starts = np.cumsum(counts) - counts
        self.origins = self.before.follow(np.arange(n_words), np.zeros(n_words, np.int64))
        # The suffix behind a break cannot step back, so its position is always kept.
        sampled = (order % sample == 0) | (before == 0)
        self.sampled, self.positions = BitRanks(sampled), order[sampled]

    def step_back(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Places among the suffixes that start one word, ``numbers``, earlier."""
        return self.starts[numbers] + self.before.follow(numbers, places) - self.origins[numbers]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of word numbers, filled up with 0 in front, the range of suffixes that start with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for numbers in phrases.T[::-1]:
            live = np.flatnonzero((numbers > 0) & (low < high))
            low[live] = self.step_back(numbers[live], low[live])
            high[live] = self.step_back(numbers[live], high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``places``."""
        positions, waiting, steps = np.empty_like(places), np.arange(len(places)), 0
        while len(waiting):
            known = self.sampled[places]
            positions[waiting[known]] = self.positions[self.sampled.ones(places[known])] + steps
            waiting, places = waiting[~known], places[~known]
            places = self.step_back(self.before.read(places), places)
            steps += 1
        return positions
