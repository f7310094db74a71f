"""Insert-if-absent graph loads: first listing wins, dangling rows, null keys, reloads."""

from __future__ import annotations

import tempfile

import pytest

from omicsweave.plans import graph_load
from omicsweave.plans import reaction_graph as rg
from omicsweave.plans.graph_load import FileRows
from omicsweave.sources.graph_store import GraphStore


def _files(spark, metabolites, reactions, contains, pathways=(), proteins=(), includes=(), catalyzes=()):
    def rows(data, schema):
        return spark.createDataFrame(list(data), schema)

    return {
        "Metabolite": FileRows(
            rows(metabolites, "metabolite_id string, metabolite_name string, chemical_formula string, molecular_weight string, line_no long"),
            ("line_no",),
        ),
        "Reaction": FileRows(rows(reactions, "reaction_id string, reaction_name string, line_no long"), ("line_no",)),
        "Pathway": FileRows(rows(pathways, "pathway_id string, pathway_name string, line_no long"), ("line_no",)),
        "Protein": FileRows(rows(proteins, "protein_id string, product_name string, gene_name string, line_no long"), ("line_no",)),
        "CONTAINS": FileRows(rows(contains, "reaction_id string, metabolite_id string, role string, line_no long"), ("line_no",)),
        "INCLUDES": FileRows(rows(includes, "pathway_id string, reaction_id string, line_no long"), ("line_no",)),
        "CATALYZES": FileRows(rows(catalyzes, "protein_id string, reaction_id string, line_no long"), ("line_no",)),
    }


METABOLITES = [("M1", None, "H2O", "18.0", 1), ("M1", "water", "H2O", "99", 2), ("M2", "glucose", None, "n/a", 3)]
REACTIONS = [("R1", "<i>hydration</i>", 1)]
CONTAINS = [
    ("R1", "M1", "reactant", 1),
    ("R1", "M1", "product", 2),
    ("R1", "M2", "product", 3),
    ("R1", "M9", "product", 4),
    (None, "M1", "reactant", 5),
    ("R1 ", "M2", "product", 6),
    ("R1", "M2", "Product", 7),
]


def test_first_listing_sets_all_properties(spark):
    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)
    got = sorted(tuple(r) for r in rg.metabolite_nodes(files).collect())
    assert got == [("M1", None, "H2O", 18.0), ("M2", "glucose", None, None)]


def test_edges_only_between_existing_nodes_first_role_kept(spark):
    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)
    got = sorted(tuple(r) for r in rg.contains_edges(files).collect())
    assert got == [("R1", "M1", "reactant"), ("R1", "M2", "product")]
    dropped = sorted((r["line_no"], r["source_missing"], r["target_missing"]) for r in rg.dropped_edge_rows(files).collect())
    assert dropped == [(4, False, True), (5, True, False), (6, True, False)]


def test_role_conflicts_report_kept_role(spark):
    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)
    got = sorted(tuple(r) for r in rg.reaction_role_conflicts(files).collect())
    assert got == [("R1", "M1", 2, "reactant"), ("R1", "M2", 2, "product")]


def test_null_node_id_fails(spark):
    files = _files(spark, [*METABOLITES, (None, "x", None, None, 9)], REACTIONS, CONTAINS)
    with pytest.raises(Exception, match="node id is null"):
        rg.metabolite_nodes(files).collect()
    with pytest.raises(ValueError, match="nothing was written"):
        rg.build_reaction_graph(spark, files, tempfile.mkdtemp(prefix="graph-null-"))


def test_reload_changes_nothing_and_batches_merge_like_one_load(spark):
    root = tempfile.mkdtemp(prefix="graph-store-")
    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)
    counts = {r["output"]: r["row_count"] for r in rg.build_reaction_graph(spark, files, root).collect()}
    assert counts["Metabolite"] == 2 and counts["CONTAINS"] == 2 and counts["DROPPED"] == 3
    store = GraphStore(spark, root)
    before = {t: store.parts(t) for t in ("Metabolite", "Reaction", "CONTAINS", "DROPPED")}
    rg.build_reaction_graph(spark, files, root)
    assert {t: store.parts(t) for t in before} == before

    split_root = tempfile.mkdtemp(prefix="graph-store-")
    first = _files(spark, METABOLITES[:1], REACTIONS, CONTAINS[:2])
    second = _files(spark, METABOLITES[1:], REACTIONS, CONTAINS[2:])
    rg.merge_delivery(spark, split_root, first)
    merged = rg.merge_delivery(spark, split_root, second)
    tables = ("Metabolite", "Reaction", "Pathway", "Protein", "CONTAINS", "DROPPED")
    written = {t: merged.parts(t) for t in tables}
    rg.merge_delivery(spark, split_root, second)
    # The first delivery could now attach to nodes of the second, but is known to be done.
    rg.merge_delivery(spark, split_root, first)
    assert {t: merged.parts(t) for t in tables} == written
    one_shot = GraphStore(spark, root)
    for table in ("Metabolite", "Reaction", "CONTAINS"):
        assert sorted(map(tuple, merged.read(table).collect()), key=str) == sorted(
            map(tuple, one_shot.read(table).collect()), key=str
        )


def test_deliveries_add_only_their_own_rows(spark):
    root = tempfile.mkdtemp(prefix="graph-store-")
    rg.merge_delivery(spark, root, _files(spark, METABOLITES, REACTIONS, CONTAINS))
    # Line numbers start again; one metabolite is new and gets an edge, one row still has no metabolite.
    contains = [("R1", "M1", "product", 1), ("R1", "M3", "product", 2), ("R1", "M9", "product", 4)]
    second = _files(spark, [*METABOLITES, ("M3", "salt", None, None, 1)], REACTIONS, contains)
    store = rg.merge_delivery(spark, root, second)
    entry = store.deliveries()[1]
    added = {t: spark.read.parquet(store.part(t, entry)).count() for t in ("Metabolite", "Reaction", "CONTAINS", "DROPPED")}
    assert added == {"Metabolite": 1, "Reaction": 0, "CONTAINS": 1, "DROPPED": 1}
    assert store.read("DROPPED").count() == 4
    # The same rows in other partitions are the same delivery.
    again = {name: FileRows(source.rows.repartition(3), source.order_cols) for name, source in second.items()}
    rg.merge_delivery(spark, root, again)
    assert len(store.deliveries()) == 2


def test_stopped_delivery_is_resumed_or_started_anew(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="graph-store-")
    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(graph_load, "load_edges", stop)
        with pytest.raises(RuntimeError):
            rg.merge_delivery(spark, root, files, "one")
    store = GraphStore(spark, root)
    assert not store.has("Metabolite")
    entry = store.new_entry("one")
    nodes = store.part("Metabolite", entry)
    assert nodes and not store.part("CONTAINS", entry)
    rg.merge_delivery(spark, root, files, "one")
    assert store.parts("Metabolite") == [nodes] and store.read("CONTAINS").count() == 2

    with monkeypatch.context() as patched:
        patched.setattr(graph_load, "load_edges", stop)
        with pytest.raises(RuntimeError):
            rg.merge_delivery(spark, root, _files(spark, [("M5", "old", None, None, 1)], [], []), "two")
    rg.merge_delivery(spark, root, _files(spark, [("M5", "new", None, None, 1)], [], []), "three")
    rg.merge_delivery(spark, root, _files(spark, [("M5", "old", None, None, 1)], [], []), "two")
    assert [r["name"] for r in store.read("Metabolite").where("metaboliteID = 'M5'").collect()] == ["new"]
    with pytest.raises(ValueError, match="delivery id"):
        store.new_entry("a/b")


def test_paths_and_counts_on_a_small_graph(spark):
    files = _files(
        spark,
        METABOLITES,
        [*REACTIONS, ("R2", "r2", 2), ("R3", None, 3)],
        [*CONTAINS, ("R2", "M2", "reactant", 8)],
        pathways=[("P1", "glycolysis", 1), ("P2", "orphanage", 2)],
        includes=[("P1", "R1", 1), ("P1", "R2", 2), ("P1", "R1", 3), ("P2", "R9", 4), ("nan", "R2", 5)],
    )
    graph = rg.reaction_graph(files)
    assert sorted(map(tuple, rg.pathway_metabolites(graph).collect())) == [("P1", "M1", 1), ("P1", "M2", 2)]
    assert sorted(map(tuple, rg.pathway_reaction_metabolite_counts(graph).collect())) == [("P1", 2, 2)]
    assert sorted(map(tuple, rg.orphan_reactions(graph).collect())) == [("R3", 0)]
    hubs = [tuple(r) for r in rg.hub_metabolites_top(graph, top=1).collect()]
    assert hubs == [(1, "M2", "glucose", 2)]


def test_lookup_and_fixed_length_paths(spark):
    from omicsweave.operators.graph import Hop, edges_on_paths, lookup_nodes, match_path

    files = _files(
        spark,
        METABOLITES,
        [*REACTIONS, ("R2", "r2", 2)],
        [*CONTAINS, ("R2", "M2", "reactant", 8)],
        pathways=[("P1", "glycolysis", 1)],
        includes=[("P1", "R1", 1), ("P1", "R2", 2)],
    )
    graph = rg.reaction_graph(files)
    names = spark.createDataFrame([("glucose",), ("nothing",)], "name string")
    assert [r["metaboliteID"] for r in lookup_nodes(graph["Metabolite"], "name", names).collect()] == ["M2"]
    assert [r["reactionID"] for r in lookup_nodes(graph["Reaction"], "reactionID", ["R2"]).collect()] == ["R2"]
    start = graph["Pathway"].select(graph["Pathway"]["pathwayID"].alias("pathway_id"))
    paths = match_path(
        start,
        "pathway_id",
        [Hop(graph["INCLUDES"], "pathway_id", "reaction_id"), Hop(graph["CONTAINS"], "reaction_id", "metabolite_id")],
    )
    assert sorted(map(tuple, paths.collect())) == [("P1", "R1", "M1"), ("P1", "R1", "M2"), ("P1", "R2", "M2")]
    # Only edges on whole paths to the given end are left.
    hops = [Hop(graph["INCLUDES"], "pathway_id", "reaction_id"), Hop(graph["CONTAINS"], "reaction_id", "metabolite_id")]
    end = spark.createDataFrame([("M1",), ("M1",)], "id string")
    assert [df.count() for df in edges_on_paths(start, "pathway_id", hops, end)] == [1, 1]
    assert [tuple(r) for r in match_path(start, "pathway_id", hops, end).collect()] == [("P1", "R1", "M1")]


def test_union_tagged_fills_missing_columns(spark):
    from omicsweave.operators.tabular import union_tagged

    a = spark.createDataFrame([(1, "x")], "ID long, Name string")
    b = spark.createDataFrame([(1, 2.5)], "ID long, PrecursorMz double")
    got = sorted(map(tuple, union_tagged([(a, "Positive"), (b, "Negative")], "ion_mode").collect()), key=str)
    assert got == [(1, "x", "Positive", None), (1, None, "Negative", 2.5)]


def test_edge_identity_can_include_a_property(spark):
    from omicsweave.operators.graph import EdgeSpec
    from omicsweave.plans.graph_load import load_edges

    files = _files(spark, METABOLITES, REACTIONS, CONTAINS)
    by_role = EdgeSpec("CONTAINS", "CONTAINS", "Reaction", "reaction_id", "Metabolite", "metabolite_id", ("role",), ("role",))
    nodes = {"Reaction": rg.reaction_nodes(files), "Metabolite": rg.metabolite_nodes(files)}
    got = sorted(map(tuple, load_edges(by_role, files["CONTAINS"], nodes, rg.NODE_BY_LABEL).collect()), key=str)
    assert got == [("R1", "M1", "product"), ("R1", "M1", "reactant"), ("R1", "M2", "Product"), ("R1", "M2", "product")]
