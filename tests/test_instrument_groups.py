"""Protein-group exports with headers of their own, and peptide ids across deliveries."""

from __future__ import annotations

import pytest

from omicsweave.plans.instrument_groups import export_instrument_groups, read_instrument_groups
from omicsweave.plans.peptide_store import merge_peptides
from omicsweave.session import work_dir
from omicsweave.sources.graph_store import GraphStore


def write(folder, **files):
    for name, lines in files.items():
        (folder / f"{name}.tsv").write_text("\n".join("\t".join(line) for line in lines) + "\n", encoding="utf-8")
    return str(folder)


def test_every_file_has_its_own_samples(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    head = ["Protein IDs", "Peptide sequences"]
    path = write(
        files,
        a=[[*head, "Peptides x.1", "LFQ intensity x.1", "Score"], ["P1;", "s1;s2", "3", "1.5", "9"], ["NA", "s2", "1", "2", "9"], ["P2;NA", "", "1", "0", "9"]],
        b=[["LFQ intensity y", "LFQ intensity z", "Peptides z", "Peptides y", *head], ["NaN", "7", "1", "1", "P1", " s1"]],
        c=[head, ["P9", "s9"]],
    )
    tables = export_instrument_groups(spark, path, str(tmp_path / "tables"))
    got = {name: sorted(map(tuple, table.collect()), key=str) for name, table in tables.items()}
    assert got["quantification"] == [("a", "", 1.5, "x.1"), ("a", "P1", 1.5, "x.1"), ("b", "P1", 7.0, "z"), ("b", "P1", None, "y")]
    assert got["peptide_nodes"] == [("a", 0, "s1"), ("a", 1, "s2"), ("b", 0, " s1"), ("c", 0, "s9")]
    assert got["experiment_peptide"] == [(" s1", "b"), ("s1", "a"), ("s2", "a"), ("s9", "c")]
    assert got["inference"] == [("a", "", "s1"), ("a", "", "s2"), ("a", "P1", "s1"), ("a", "P1", "s2"), ("b", "P1", " s1"), ("c", "P9", "s9")]


def test_many_layouts_need_no_more_jobs_than_one(spark, tmp_path):
    """The number of jobs that reading starts does not grow with the number of layouts."""
    tracker, counts = spark.sparkContext.statusTracker(), []
    for n in (1, 50):
        folder = tmp_path / str(n)
        folder.mkdir()
        path = write(folder, **{f"e{i}": [["Protein IDs", "Peptide sequences", f"Peptides s{i}", f"LFQ intensity s{i}"], ["P", "t", "1", str(i + 1)]] for i in range(n)})
        spark.sparkContext.setJobGroup(f"layouts-{n}", "")
        rows = read_instrument_groups(spark, path).collect()
        assert sorted(row["measures"][0]["lfq_intensity"] for row in rows) == list(range(1, n + 1))
        counts.append(len(tracker.getJobIdsForGroup(f"layouts-{n}")))
    spark.sparkContext.setJobGroup("", "")
    # Listing many files may take one job of its own.
    assert counts[1] <= counts[0] + 2


@pytest.mark.parametrize("header, fault", [(["Protein IDs", "Peptides s"], "Peptide sequences"), (["Protein IDs", "Peptide sequences", "Peptides s"], "LFQ intensity s")])
def test_missing_headers_fail(spark, tmp_path, header, fault):
    with pytest.raises(ValueError, match=fault):
        read_instrument_groups(spark, write(tmp_path, a=[["Protein IDs", "Peptide sequences"]], b=[header]))


def test_peptide_ids_stay_across_deliveries(spark):
    schema = "experiment_id string, id long, peptide_sequences string"
    first = spark.createDataFrame([("a", 4, "p;q"), ("a", 2, "r;p"), ("b", 1, None)], schema)
    second = spark.createDataFrame([("a", 1, "z;p;y;z"), ("a", 1, "z;p;y;z"), ("a", 9, "q;x;"), ("b", 3, "p")], schema)
    store = GraphStore(spark, work_dir(spark, "peptides"))
    merge_peptides(store, first)
    want = [("a", 0, "r"), ("a", 1, "p"), ("a", 2, "q"), ("a", 3, "z"), ("a", 4, "y"), ("a", 5, "x"), ("a", 6, ""), ("b", 0, "p")]
    for delivery in (second, first, second.repartition(3)):
        assert sorted(map(tuple, merge_peptides(store, delivery).collect())) == want
    assert len(store.deliveries()) == 2
