"""Delimited text exports with a preamble and a header line per file.

Instrument exports arrive as tab-separated text files whose first lines are a free-text
preamble, followed by a header line and the data rows. Files of one delivery may have
different header layouts. The reader keeps the whole job on Spark:

1. every line is read with its file, split offset and a row id that grows along the
   split, so the lines at the start of each file are known without reading files whole;
2. each file's header line is taken from its first split (the preamble must fit there);
   only the distinct header layouts, one short line each, reach the driver to be checked;
3. data lines are split on the separator and their fields looked up by header name, so
   files with different layouts are read in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import MISSING_TOKENS, normalize_missing


def delimited_fields(
    spark: SparkSession, path: str, sep: str = "\t", preamble_lines: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Data lines of every file under ``path`` as a map from header name to field text.

    Returns ``(data, headers)``. ``data`` has ``_file``, ``_header`` (the file's header
    line), ``_fields``, and ``_block`` and ``_row``, which order lines within a file (split
    offset, then position in the split). ``headers`` has one ``(_file, _header)`` row per
    file, null ``_header`` for a file without a header line.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    first = lines.where(F.col("_block") == 0).groupBy("_file").agg(F.min("_row").alias("_first"))
    placed = lines.join(first, "_file", "left").withColumn(
        "_line", F.when(F.col("_block") == 0, F.col("_row") - F.col("_first"))
    )
    headers = placed.where(F.col("_line") == preamble_lines).select("_file", F.col("value").alias("_header"))
    data = placed.where(F.col("_line").isNull() | (F.col("_line") > preamble_lines)).join(headers, "_file", "left")
    pattern = re.escape(sep)
    names = F.split("_header", pattern, -1)
    values = F.split("value", pattern, -1)
    padded = F.slice(F.concat(values, F.array_repeat(F.lit(None).cast("string"), F.size(names))), 1, F.size(names))
    data = data.select("_file", "_header", F.map_from_arrays(names, padded).alias("_fields"), "_block", "_row")
    return data, first.select("_file").join(headers, "_file", "left")


def header_layouts(headers: DataFrame, sep: str = "\t") -> list[tuple[str, list[str], str]]:
    """The distinct header lines: ``(header line, column names, an example file)``.

    Only one short line per layout reaches the driver. Raises when a file has no header
    line or a header repeats a name.
    """
    out = []
    for row in headers.groupBy("_header").agg(F.min("_file").alias("example")).collect():
        if row["_header"] is None:
            raise ValueError(f"{row['example']}: no header line after the preamble")
        names = row["_header"].split(sep)
        if len(set(names)) != len(names):
            raise ValueError(f"{row['example']}: header repeats a column name")
        out.append((row["_header"], names, row["example"]))
    return out


def field(name: str, missing_tokens: Sequence[str] | None = MISSING_TOKENS):
    """The text of header column ``name`` in ``_fields``; missing-value tokens read as null."""
    value = F.col("_fields")[name]
    return (normalize_missing(value, missing_tokens) if missing_tokens is not None else value).alias(name)


def read_delimited_exports(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = "\t",
    preamble_lines: int = 0,
    missing_tokens: Sequence[str] | None = MISSING_TOKENS,
) -> DataFrame:
    """Reads every file under ``path`` and returns ``columns`` (text) plus ``_file``.

    ``preamble_lines`` lines are skipped at the start of each file, the next line is its
    header. Fields holding one of ``missing_tokens`` (and empty fields) read as null.
    Raises before returning when a file has no header or its header lacks one of
    ``columns`` or repeats a name.
    """
    fields, headers = delimited_fields(spark, path, sep, preamble_lines)
    for _, names, example in header_layouts(headers, sep):
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{example}: header lacks required columns {missing}")
    return fields.select(*[field(c, missing_tokens) for c in columns], "_file")


def check_headers(headers: DataFrame, needed: Callable[[Column], Column], sep: str = "\t") -> None:
    """Fails on a file without a header, with a repeated one, or without a column that it needs.

    ``needed`` gives a file's required headers from the array of those it has. The test runs
    on Spark, whatever the number of files and layouts.
    """
    names = F.split("_header", re.escape(sep), -1)
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    checked = headers.select("_file", F.array_except(needed(names), names).alias("missing"), repeated.alias("repeated"))
    bad = checked.where("missing is null or repeated or size(missing) > 0").first()
    if bad:
        fault = "has no header line" if bad["missing"] is None else f"lacks {bad['missing']}" if bad["missing"] else "repeats a header"
        raise ValueError(f"{bad['_file']} {fault}")
