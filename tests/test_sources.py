"""Readers and writers: lossless CSV, exports with preambles over several splits, SQLite scans."""

from __future__ import annotations

import os
import sqlite3
import tempfile

import pytest

from omicsweave.plans import annotations as ann
from omicsweave.plans import proteomics as pg
from omicsweave.sources.csv import ordered_files, read_csv_text, read_csv_typed, write_csv
from omicsweave.sources.delimited import read_delimited_exports
from omicsweave.sources.sqlite import read_sqlite_table

# Invented values with the awkward parts of real text: quotes, commas, markup, blanks, line breaks.
ODD_TEXT = [
    ("a", None),
    ("b", ""),
    ("c", '  x, "q" <b>&amp;</b> '),
    ("d", "line1\nline2"),
    ("e", "β-ü ΑΒΓ"),
    ("f", "\\"),
    ("g", '"'),
    ("h", " "),
]


def test_csv_round_trip_keeps_null_apart_from_empty(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(ODD_TEXT, "k string, v string").repartition(3)
    write_csv(df, f"{folder}/t")
    back = read_csv_text(spark, f"{folder}/t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_TEXT, key=str)


def test_csv_typed_read_restores_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    rows = [("x", 1.5, 3), ("y", float("nan"), None), ("z", 1e-300, -7)]
    df = spark.createDataFrame(rows, "k string, w double, n long")
    write_csv(df, f"{folder}/t")
    back = {r["k"]: r for r in read_csv_typed(spark, f"{folder}/t", df.schema).collect()}
    assert back["x"]["w"] == 1.5 and back["x"]["n"] == 3
    assert back["y"]["w"] != back["y"]["w"] and back["y"]["n"] is None
    assert back["z"]["w"] == 1e-300


def _write_export(path: str, header: list[str], rows: list[list[str]], preamble: int) -> None:
    with open(path, "w", encoding="utf-8") as out:
        for i in range(preamble):
            out.write(f"preamble line {i}\tvalue\n")
        out.write("\t".join(header) + "\n")
        for row in rows:
            out.write("\t".join(row) + "\n")


def test_exports_skip_each_files_preamble_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    header = ["alignment_id", "metabolite_name", "inchikey", "extra"]
    expected = []
    for f in range(3):
        rows = [[str(i), f"name {i}" if i % 7 else "NA", f"KEY{i:05d}" if i % 5 else "", "x"] for i in range(400)]
        order = header if f != 1 else ["extra", "inchikey", "alignment_id", "metabolite_name"]
        cols = [header.index(c) for c in order]
        _write_export(os.path.join(folder, f"file{f}.txt"), order, [[r[c] for c in cols] for r in rows], 4)
        expected += [
            (r[0], None if r[1] == "NA" else r[1], r[2] or None, f"file{f}.txt") for r in rows
        ]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_delimited_exports(spark, folder, ["alignment_id", "metabolite_name", "inchikey"], preamble_lines=4)
        rows = [(r[0], r[1], r[2], os.path.basename(r[3])) for r in got.collect()]
        assert got.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_exports_fail_on_missing_required_column(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    _write_export(os.path.join(folder, "bad.txt"), ["alignment_id", "metabolite_name"], [["1", "x"]], 4)
    with pytest.raises(ValueError, match="inchikey"):
        ann.read_alignment_exports(spark, folder)


def test_protein_group_files_use_each_files_own_samples(spark):
    folder = tempfile.mkdtemp(prefix="pg-files-")
    base = ["id", "protein_ids", "peptide_sequences"]
    _write_export(
        os.path.join(folder, "EXP-A.tsv"),
        [*base, "peptides_s1", "lfq_intensity_s1"],
        [["0", "P1;P2", "AAK;GGR", "1", "5"], ["1", "P3", "", "1", "0"]],
        0,
    )
    _write_export(
        os.path.join(folder, "EXP-B.tsv"),
        [*base, "peptides_s2", "peptides_s3", "lfq_intensity_s2", "lfq_intensity_s3"],
        [["0", "P9", "CCK;AAK", "1", "1", "", "2.5"]],
        0,
    )
    out = tempfile.mkdtemp(prefix="pg-export-")
    got = sorted(tuple(r) for r in pg.protein_group_export_from_files(spark, folder, out).collect())
    assert got == [
        ("EXP-A", "experiment_peptide", 2),
        ("EXP-A", "inference", 4),
        ("EXP-A", "peptide_nodes", 2),
        ("EXP-A", "quantification", 2),
        ("EXP-B", "experiment_peptide", 2),
        ("EXP-B", "inference", 2),
        ("EXP-B", "peptide_nodes", 2),
        ("EXP-B", "quantification", 2),
    ]
    nodes = pg.read_export_table(spark, out, "peptide_nodes")
    picked = nodes.where("experiment_id = 'EXP-A'").select("experiment_id", "peptide_id", "peptide_sequence")
    assert sorted(tuple(r) for r in picked.collect()) == [
        ("EXP-A", 0, "AAK"), ("EXP-A", 1, "GGR")
    ]


def test_sqlite_scan_pushes_exact_filter_and_reads_ranges(spark):
    folder = tempfile.mkdtemp(prefix="sqlite-")
    path = os.path.join(folder, "chebi.db")
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE structures (id INTEGER, compound_id INTEGER, structure TEXT, type TEXT)")
        rows = [(i, 100 + i % 7, f"KEY{i} " if i % 11 == 0 else f"KEY{i}", "InChIKey" if i % 3 else "inchikey") for i in range(1, 301)]
        con.executemany("INSERT INTO structures VALUES (?, ?, ?, ?)", rows)
        con.execute("INSERT INTO structures VALUES (301, 1, '', 'InChIKey')")
    df = read_sqlite_table(spark, path, "structures", partition_column="id", rows_per_partition=40)
    lookup = ann.structure_lookup(df)
    assert lookup.rdd.getNumPartitions() >= 8
    got = sorted(tuple(r) for r in lookup.collect())
    want = sorted([(c, s) for i, c, s, t in rows if t == "InChIKey"] + [(1, "")])
    assert got == want


def test_sqlite_scan_stacks_files_with_different_columns(spark):
    folder = tempfile.mkdtemp(prefix="sqlite-")
    with sqlite3.connect(os.path.join(folder, "positive.db")) as con:
        con.execute('CREATE TABLE compondPrimary ("ID" INTEGER, "InChIKey" TEXT, "Comment" TEXT)')
        con.executemany("INSERT INTO compondPrimary VALUES (?, ?, ?)", [(1, "K1", "c"), (2, "", None)])
    with sqlite3.connect(os.path.join(folder, "negative.db")) as con:
        con.execute('CREATE TABLE compondPrimary ("ID" INTEGER, "InChIKey" TEXT, "PrecursorMz" REAL)')
        con.executemany("INSERT INTO compondPrimary VALUES (?, ?, ?)", [(1, "K1", 180.5)])
    got = sorted(
        (r["ion_mode"], r["ID"], r["InChIKey"], r["Comment"], r["PrecursorMz"])
        for r in ann.library_compounds_from_files(spark, folder).collect()
    )
    assert got == [("Negative", 1, "K1", None, 180.5), ("Positive", 1, "K1", "c", None), ("Positive", 2, "", None, None)]


def test_batch_output_is_written_once(spark):
    from omicsweave.streaming.batch_output import write_batch_once

    path = f"{tempfile.mkdtemp(prefix='batches-')}/batch=000000000007"
    first = spark.createDataFrame([(1,), (2,)], "v long")
    assert write_batch_once(first, path)
    assert not write_batch_once(spark.createDataFrame([(3,)], "v long"), path)
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_csv_rows_carry_a_file_number_in_path_order(spark, tmp_path):
    """Rows sort in file order by numbers alone, also where a path holds blanks, signs and letters beyond ASCII."""
    folder = tmp_path / "délivery 1%2 +x"
    folder.mkdir()
    for name in ("b 2.csv", "a#1.csv", "ü.csv"):
        (folder / name).write_text("v\n" + "".join(f"{name}{i}\n" for i in range(3)), encoding="utf-8")
    rows = read_csv_text(spark, str(folder), with_order=True)
    assert dict(rows.dtypes) == {"v": "string", "_file": "int", "_block": "bigint", "_row": "bigint"}
    got = [row["v"] for row in rows.orderBy("_file", "_block", "_row").collect()]
    assert got == [f"{name}{i}" for name in ("a#1.csv", "b 2.csv", "ü.csv") for i in range(3)]
    assert {row["_file"] for row in rows.collect()} == {0, 1, 2}


def test_file_numbers_lead_back_to_paths(spark, tmp_path):
    """The listing that numbers files gives paths as Spark's file metadata does."""
    write_csv(spark.range(6).repartition(3), f"{tmp_path}/t")
    listed = ordered_files(read_csv_text(spark, f"{tmp_path}/t"))
    found = spark.read.text(f"{tmp_path}/t").select("_metadata.file_path").distinct().collect()
    assert list(listed.values()) == sorted(row["file_path"] for row in found)
