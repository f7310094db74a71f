"""Comparison of sources against SQL and on small rows; texts are made up for the tests."""

from __future__ import annotations

from importlib.resources import files

import pytest

from tests.conftest import assert_same_rows, duck_connection, table_dir
from omicsweave.llm import divergence
from omicsweave.llm.divergence import divergence_from_tables, source_divergence

SQL = files("omicsweave.llm").joinpath("source_divergence.sql").read_text()


@pytest.mark.parametrize("folder, terms, counted", [("sf0.01", 4096, 300_000), ("odd", 16, 500)])
def test_equals_sql(spark, monkeypatch, folder, terms, counted):
    """Once with one segment a language, once with many and with partial counts."""
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", terms)
    monkeypatch.setattr(divergence, "COUNTED_TERMS", counted)
    want = duck_connection(table_dir(folder)).execute(SQL).fetchall()
    assert_same_rows(divergence_from_tables(spark, table_dir(folder)), want, ["lang", "source", "part", "item", "value", "rank"])


def test_missing_values_and_sources_without_terms(spark):
    rows = [("x", "a", "One one, two!"), ("x", "b", None), ("x", None, "12 3"), (None, "c", "one"), (None, "d", "")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, source string, text string, n long, term long")
    got = source_divergence(docs, min_docs=1).collect()
    # x keeps two terms; a has shares of 7/13 and 6/13, the others 5/10 each.
    a = abs(1 + 7 * 10**9 // 13 - (1 + 5 * 10**8)) + abs(1 + 6 * 10**9 // 13 - (1 + 5 * 10**8))
    pairs = {(r["lang"], r["source"], r["item"]): (r["value"], r["rank"]) for r in got if r["part"] == "pair"}
    assert pairs[("x", "a", "b")] == (a, 2) and pairs[("x", "a", "")] == (a, 1) and pairs[("x", "b", "")] == (0, 2)
    # The only term of a language has the share 1 everywhere.
    assert pairs[("", "c", "d")] == pairs[("", "d", "c")] == (0, 1) and len(pairs) == 8
    assert [r["item"] for r in got if r["part"] == "term"] == []
    # Without kept terms every distance is 0.
    assert {r["value"] for r in source_divergence(docs, min_docs=9).collect()} == {0}
    assert source_divergence(docs.limit(0)).collect() == []


def test_counts_beyond_64_bits_of_precision():
    import numpy as np

    counts = np.array([10**12, 3])
    assert divergence.shares(counts, np.array([10**12 + 13, 10**12 + 13])).tolist() == [1 + 10**9 * (c + 5) // (10**12 + 13) for c in (10**12, 3)]
