"""Token ids of whole texts through the tokenizers library, with words encoded once.

Byte-pair encoders never merge across the borders of words, so a text's ids are the ids of
its words in order. Every Python worker keeps the words it has seen: a word costs one call of
the library, its repeats one dictionary lookup. When they grow too many, those used most stay.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Plain words are runs of Latin letters that end before white space or punctuation at which
# every split pattern ends a word as well: not an apostrophe (contractions), not '<' (special
# tokens). Any other stretch is taken up to the next white space and left to the library.
UNIT = re.compile(
    rf" ?[{LETTERS}]+(?=[{SPACE}!\"#$%&()*+,./:;=>?@|-]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
# The same for vocabularies without white space.
UNSPACED_UNIT = re.compile(rf"[{LETTERS}]+(?=[{SPACE}!\"#$%&()*+,./:;=>?@|-]|\Z)|[^{SPACE}]+")
PLAIN = re.compile(f"[{LETTERS}]+")
# Lower case of the first 256 characters, none of which combines with others.
LOWER = "".join(map(chr, range(256))).lower().encode("latin-1")

# A worker keeps stretches of up to this length and drops those used least once they hold so
# many characters, or ids, together, which bounds what it keeps to some 60 MB.
MAX_KEPT_LENGTH = 64
MAX_KEPT_CHARACTERS = 2_000_000


def read_tokenizer(path: str | None, name: str) -> str:
    """Text of a tokenizer file; ``path`` is its folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Numbers the stretches of text it meets and keeps the ids of each in one flat array."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        spec = json.loads(tokenizer_json)
        steps = json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
        self.lowers = "Lowercase" in steps
        self.drops_space = "Removed" in steps
        self.letters = byte_letters()
        # Special tokens that hold white space must not be cut: then texts go to the library whole.
        self.specials = [token["content"].lower() for token in spec["added_tokens"]]
        spaced = any(re.search(f"[{SPACE}]", token) for token in self.specials)
        self.unit = re.compile("(?s).+") if spaced else UNSPACED_UNIT if self.drops_space else UNIT
        self.characters = 0
        self.ids = array("I")
        self.ends = array("q", [0])
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keeps the stretches used most, up to half of what a worker may keep."""
        units, numbers = np.array(list(self), object), np.fromiter(self.values(), np.int64, len(self))
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends)
        characters = np.fromiter(map(len, units), np.int64, len(units))
        lengths = np.diff(ends)[numbers]
        order = np.argsort(-self.uses[numbers], kind="stable")
        order = order[np.maximum(np.cumsum(characters[order]), np.cumsum(lengths[order])) <= MAX_KEPT_CHARACTERS // 2]
        numbers, lengths = numbers[order], lengths[order]
        stops = np.cumsum(lengths)
        places = np.repeat(ends[numbers] - stops + lengths, lengths) + np.arange(lengths.sum())
        self.clear()
        self.update(zip(units[order], range(len(order))))
        self.characters = int(characters[order].sum())
        self.ids = array("I", ids[places].tobytes())
        self.ends = array("q", np.append(0, stops).tobytes())
        # Earlier uses count half, so that words of other texts can take their place.
        self.uses = self.uses[numbers] // 2

    def lower(self, text: str) -> str:
        """``text`` in lower case where that leaves its ids as they are, so that a word is kept once."""
        try:
            lower = text.encode("latin-1").translate(LOWER).decode("latin-1")
        except UnicodeEncodeError:
            return text
        return text if any(token in lower for token in self.specials) else lower

    def __missing__(self, unit: str) -> int:
        word = unit[1:] if unit[0] == " " else unit
        if word.isascii() and word.isalpha() or PLAIN.fullmatch(word):
            symbols = word.lower() if self.lowers else word
            if not symbols.isascii():
                symbols = symbols.encode().decode("latin-1").translate(self.letters)
            if word is not unit and not self.drops_space:
                symbols = self.letters[32] + symbols
            self.ids.extend([token.id for token in self.model.tokenize(symbols)])
        else:
            self.ids.extend(self.tokenizer.encode(unit, add_special_tokens=False).ids)
        number = len(self.ends) - 1
        self.ends.append(len(self.ids))
        if len(unit) <= MAX_KEPT_LENGTH:
            self[unit] = number
            self.characters += len(unit)
        return number

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text (null: empty) followed by ``end_id``, and the end of each."""
        if max(self.characters, len(self.ids)) > MAX_KEPT_CHARACTERS:
            self.forget()
        units = [self.unit.findall(self.lower(text or "") if self.lowers else text or "") for text in texts]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(units)), np.int64, counts.sum())
        uses = np.bincount(numbers, minlength=len(self.ends) - 1)
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        # The end id stands as one more stretch behind the units of each text.
        numbers = np.insert(numbers, np.cumsum(counts), len(self.ends) - 1)
        ends = np.append(np.array(self.ends), len(self.ids) + 1)
        lengths = ends[numbers + 1] - ends[numbers]
        stops = np.cumsum(lengths)
        places = np.repeat(ends[numbers] - stops + lengths, lengths) + np.arange(lengths.sum())
        ids = np.append(np.array(self.ids, np.uint32), np.uint32(end_id))[places]
        return ids, stops[np.cumsum(counts + 1) - 1] if len(texts) else stops


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, which outlives single tasks."""
    kept = sys.modules.setdefault("omicsweave_worker_encoders", ModuleType("omicsweave_worker_encoders"))
    key = f"encoder_{hash(tokenizer_json)}"
    if not hasattr(kept, key):
        setattr(kept, key, WordEncoder(tokenizer_json))
    return getattr(kept, key)


def text_slices(texts: list[str | None], size: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` characters together, at least one row each."""
    start = held = 0
    for row, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield start, row + 1
            start, held = row + 1, 0
    if start < len(texts):
        yield start, len(texts)
