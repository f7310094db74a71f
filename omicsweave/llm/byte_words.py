"""Words of UTF-8 texts, taken from their bytes without decoding them."""

from __future__ import annotations

from string import ascii_lowercase, digits

import pyarrow as pa


def word_table(with_digits: bool) -> bytes:
    """Byte translation that lower-cases A-Z and blanks what stands in no word.

    Words hold letters, every character beyond ASCII and, if wanted, digits. A translated
    text falls into its words at blanks.
    """
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for letter in ascii_lowercase:
        table[ord(letter)] = table[ord(letter.upper())] = ord(letter)
    if with_digits:
        table[ord("0") : ord("9") + 1] = digits.encode()
    return bytes(table)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8; a missing text counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
