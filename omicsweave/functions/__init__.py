"""Column expressions shared by the jobs."""

from omicsweave.functions.text import (
    MISSING_TOKENS,
    normalize_missing,
    parse_decimal,
    split_tokens,
    to_text,
)

__all__ = ["MISSING_TOKENS", "normalize_missing", "parse_decimal", "split_tokens", "to_text"]
