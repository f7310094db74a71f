"""Operators on small hand-built tables, including odd rows (nulls, blanks, repeats)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from omicsweave.functions.text import normalize_missing, parse_decimal, split_tokens
from omicsweave.operators.tabular import (
    discover_samples,
    first_row_per_key,
    lowest_per_key,
    ordered_position,
    rank_average,
    split_explode,
    unpivot_samples,
)


def test_split_explode_keeps_empty_and_repeated_tokens(spark):
    df = spark.createDataFrame([(1, "a;;b;"), (2, None), (3, " a;a"), (4, "")], "id long, s string")
    got = sorted(tuple(r) for r in split_explode(df, "s", "tok", pos_col="pos").collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (3, 0, " a"), (3, 1, "a"), (4, 0, "")]


def test_split_tokens_escapes_regex_separator(spark):
    df = spark.createDataFrame([("a|b.c",)], "s string")
    assert df.select(split_tokens("s", "|").alias("t")).first()["t"] == ["a", "b.c"]


def test_parse_decimal_accepts_plain_and_exponent_forms_only(spark):
    texts = ["1.5", " 2e3 ", "-.5", "1.", "+7", "NaN", " NaN ", "nan", "n/a", "", None, "inf", "1,5", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_decimal("t").alias("v")).collect()]
    want = [1.5, 2000.0, -0.5, 1.0, 7.0, "nan", "nan", None, None, None, None, None, None, None]
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == w


def test_normalize_missing_matches_whole_cells_case_sensitively(spark):
    texts = ["NA", "na", " NA", "null", "NULL", "Null", "", "x", None, "#N/A", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(normalize_missing("t").alias("v")).collect()]
    assert got == [None, "na", " NA", None, None, "Null", None, "x", None, None, None]


def test_first_row_per_key_takes_the_whole_first_row(spark):
    rows = [("M1", None, "18.0", 1), ("M1", "water", "99", 2), ("M2", "glucose", "n/a", 3), ("M1", "ice", "1", 0)]
    df = spark.createDataFrame(rows, "k string, name string, w string, line long")
    got = sorted(tuple(r) for r in first_row_per_key(df, ["k"], ["line"], ["name", "w"]).collect())
    assert got == [("M1", "ice", "1"), ("M2", "glucose", "n/a")]
    later = df.where(F.col("line") > 0)
    got = sorted(tuple(r) for r in first_row_per_key(later, ["k"], ["line"], ["name", "w"]).collect())
    assert got == [("M1", None, "18.0"), ("M2", "glucose", "n/a")]


def test_ordered_position_numbers_groups_across_buckets(spark):
    rng = random.Random(7)
    rows = [(g, rng.randrange(0, 500)) for g in ("a", "b", "c") for _ in range(60)]
    rows = list({r for r in rows})
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r["g"], r["o"]): r["pos"] for r in ordered_position(df, ["g"], ["o"], F.floor(F.col("o") / 37), "pos").collect()}
    for g in ("a", "b", "c"):
        ordered = sorted(o for gg, o in rows if gg == g)
        assert [got[(g, o)] for o in ordered] == list(range(len(ordered)))


def test_rank_average_shares_mean_ranks_of_ties(spark):
    rows = [("K1", 1), ("K2", 2), ("K9", 6), ("K1", 7), ("K2", 2), ("K2", 8), (None, 3)]
    df = spark.createDataFrame(rows, "key string, id long")
    got = sorted(tuple(r) for r in rank_average(df, "key", "id", "r", bucket_width=3).collect())
    assert got == [("K1", 1, 1.0), ("K1", 7, 2.0), ("K2", 2, 1.5), ("K2", 2, 1.5), ("K2", 8, 3.0), ("K9", 6, 1.0)]


def test_lowest_per_key_drops_or_keeps_tied_minimum(spark):
    rows = [("K1", 1), ("K2", 2), ("K9", 6), ("K1", 7), ("K2", 2), ("K2", 8), (None, 3), ("K3", None)]
    df = spark.createDataFrame(rows, "key string, id long")
    dropped = sorted(tuple(r) for r in lowest_per_key(df, "key", "id", ties="drop").collect())
    first = sorted(tuple(r) for r in lowest_per_key(df, "key", "id", ties="first").collect())
    assert dropped == [("K1", 1), ("K9", 6)]
    assert first == [("K1", 1), ("K2", 2), ("K9", 6)]


def test_discover_samples_requires_measure_columns():
    assert discover_samples(["peptides_a", "lfq_intensity_a", "lfq_intensity_x"], "peptides_", "lfq_intensity_") == ["a"]
    with pytest.raises(ValueError):
        discover_samples(["peptides_a", "peptides_b", "lfq_intensity_a"], "peptides_", "lfq_intensity_")
    assert discover_samples(["id", "peptides"], "peptides_", "lfq_intensity_") == []


def test_unpivot_samples_keeps_null_measures(spark):
    df = spark.createDataFrame([(1, 10.0, None)], "id long, lfq_intensity_a double, `lfq_intensity_b.1` double")
    got = sorted(
        (tuple(r) for r in unpivot_samples(df, ["id"], ["a", "b.1"], "lfq_intensity_", "v", "s").collect()),
        key=str,
    )
    assert got == [(1, "a", 10.0), (1, "b.1", None)]
