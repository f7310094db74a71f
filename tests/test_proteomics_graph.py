"""The stored graph of proteomics results: odd ids, shared edges, further and stopped deliveries."""

from __future__ import annotations

import pytest

from omicsweave.plans.proteomics_graph import EDGES, NODES, load_results, stored_edges
from omicsweave.session import work_dir
from omicsweave.sources.graph_store import GraphStore

GROUPS = "experiment_id string, id long, protein_ids string, peptide_sequences string, peptides_a int, lfq_intensity_a double, `peptides_b.1` int, `lfq_intensity_b.1` double"
# Experiments "x" and "x_a" are apart though their names overlap; accessions may be empty or repeated.
FIRST = [
    ("x", 7, "P1;P2;P1", "AAK", 1, 5.0, 1, 0.0),
    ("x", 3, "P1", "AAK;CCR", 1, None, 1, 2.5),
    ("x", 3, "P1", "AAK;CCR", 1, None, 1, 2.5),
    ("y", 1, "P1;", None, 1, 0.0, 1, 9.0),
    ("y", 2, None, "CCR", 1, 4.0, 1, 4.0),
]
SECOND = [("x", 1, "P1;p1", "DDK", 1, 8.0, 1, 0.0), ("z", 1, "P3", "AAK", 1, 1.0, 1, 0.0)]
LISTINGS = [("P1", "M1"), ("P1", "M1"), ("P2", "gone"), ("P3", "M1"), (None, "M1"), ("P9", "M1"), ("p1", None)]


@pytest.fixture(scope="module")
def tables(spark):
    listings = spark.createDataFrame(LISTINGS, "uniprot_id string, protein_id string")
    return spark.createDataFrame(FIRST, GROUPS), spark.createDataFrame(SECOND, GROUPS), listings, spark.createDataFrame([("M1",)], "proteinID string")


def edges(store):
    found = [tuple(row) for row in stored_edges(store).collect()]
    assert len(found) == len(set(found))
    return set(found)


FIRST_EDGES = {
    *[("MAXQUANT", *ends, None) for ends in [("x", "AAK"), ("x", "CCR"), ("y", "CCR")]],
    *[("INFERENCE", *ends, None) for ends in [("P1", "AAK"), ("P1", "CCR"), ("P2", "AAK")]],
    # Row 3 comes before row 7, also where it holds no intensity.
    ("QUANTIFICATION", "x_a", "P1", None), ("QUANTIFICATION", "x_a", "P2", 5.0), ("QUANTIFICATION", "x_b.1", "P1", 2.5),
    ("QUANTIFICATION", "y_b.1", "P1", 9.0), ("QUANTIFICATION", "y_b.1", "", 9.0),
    ("MATCHES_TO", "P1", "M1", None),
}


def test_edges_exist_once_and_deliveries_add_to_them(spark, tables):
    first, second, listings, proteins = tables
    store = GraphStore(spark, work_dir(spark, "test_results"))
    assert edges(load_results(store, first, listings, proteins)) == FIRST_EDGES
    load_results(store, first.repartition(5), listings, proteins)
    assert len(store.deliveries()) == 1
    more = {
        ("MAXQUANT", "x", "DDK", None), ("MAXQUANT", "z", "AAK", None), ("INFERENCE", "P1", "DDK", None), ("INFERENCE", "p1", "DDK", None),
        ("INFERENCE", "P3", "AAK", None), ("QUANTIFICATION", "x_a", "p1", 8.0), ("QUANTIFICATION", "z_a", "P3", 1.0), ("MATCHES_TO", "P3", "M1", None),
    }
    assert edges(load_results(store, second, listings, proteins, "second")) == FIRST_EDGES | more
    assert {row[0] for row in store.read("Sample").collect()} == {f"{e}_{s}" for e in "xyz" for s in ("a", "b.1")}
    assert sorted(row[0] for row in store.read("Accession").collect()) == ["", "P1", "P2", "P3", "p1"]


def test_stopped_load_ends_with_the_same_tables(spark, tables, monkeypatch):
    first, _, listings, proteins = tables
    store, written = GraphStore(spark, work_dir(spark, "test_results")), []
    add = GraphStore.add

    def stop_at_inference(self, table, entry, rows):
        written.append(table)
        if table == "INFERENCE":
            raise RuntimeError("stopped")
        add(self, table, entry, rows)

    with monkeypatch.context() as patch:
        patch.setattr(GraphStore, "add", stop_at_inference)
        with pytest.raises(RuntimeError, match="stopped"):
            load_results(store, first, listings, proteins, "one")
    assert written == [*NODES, *EDGES[:2]] and not store.has("Peptide")
    peptides = store.part("Peptide", store.new_entry("one"))
    assert edges(load_results(store, first, listings, proteins, "one")) == FIRST_EDGES
    assert store.parts("Peptide") == [peptides]


def test_empty_delivery(spark, tables):
    first, _, listings, proteins = tables
    store = GraphStore(spark, work_dir(spark, "test_results"))
    assert edges(load_results(store, first.limit(0), listings, proteins)) == set()
