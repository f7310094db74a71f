"""Text cleaning expressions: missing-value tokens, strict number parsing, list cells."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that tabular exports use for a missing value (the default set of the
# pandas text readers, matched exactly and case-sensitively), plus the empty string.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number in plain or exponent form, with optional sign.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_missing(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the cell is null or exactly one of ``tokens``; the text unchanged otherwise."""
    c = _as_column(col)
    return F.when(~c.isin(*tokens), c)


def parse_decimal(col: Column | str) -> Column:
    """Read text as a double: plain or exponent decimals, surrounding blanks ignored.

    ``NaN`` reads as NaN; null, empty and any other text (``n/a``, ``inf``) read as null.
    Stays a native expression, so it runs inside whole-stage code generation.
    """
    trimmed = F.trim(_as_column(col))
    return (
        F.when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))
    )


def split_tokens(col: Column | str, sep: str = ";") -> Column:
    """Split a list cell into its tokens, kept exactly: empty and repeated tokens survive.

    A null cell gives a null array, which explodes to no rows.
    """
    return F.split(_as_column(col), re.escape(sep), -1)


def to_text(col: Column | str) -> Column:
    """Integers as decimal text, strings unchanged."""
    return _as_column(col).cast("string")
