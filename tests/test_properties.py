"""Properties of the graph loads on the regular tables: nothing dangles, partitioning does not matter."""

from __future__ import annotations

from omicsweave.plans import proteomics as pg
from omicsweave.plans import reaction_graph as rg
from omicsweave.plans.graph_load import FileRows
from omicsweave.sources.tables import read_table
from tests.conftest import table_dir


def test_no_edge_dangles(spark):
    graph = rg.reaction_graph(rg.read_reaction_files(spark, table_dir("sf0.01")))
    checks = [
        ("CONTAINS", "reaction_id", "Reaction", "reactionID"),
        ("CONTAINS", "metabolite_id", "Metabolite", "metaboliteID"),
        ("INCLUDES", "pathway_id", "Pathway", "pathwayID"),
        ("INCLUDES", "reaction_id", "Reaction", "reactionID"),
        ("CATALYZES", "protein_id", "Protein", "proteinID"),
        ("CATALYZES", "reaction_id", "Reaction", "reactionID"),
    ]
    for edge, col, label, key in checks:
        nodes = graph[label].select(graph[label][key].alias(col))
        assert graph[edge].join(nodes, col, "left_anti").isEmpty(), (edge, col)


def test_results_do_not_depend_on_input_partitioning(spark):
    folder = table_dir("sf0.01")
    files = rg.read_reaction_files(spark, folder)
    shuffled = {
        name: FileRows(files[name].rows.repartition(7), files[name].order_cols)
        for name in ("Metabolite", "Reaction", "CONTAINS")
    }
    assert sorted(map(tuple, rg.contains_edges(files).collect())) == sorted(
        map(tuple, rg.contains_edges(shuffled).collect())
    )
    groups = read_table(spark, folder, "protein_groups")
    assert sorted(map(tuple, pg.peptide_nodes(groups).collect())) == sorted(
        map(tuple, pg.peptide_nodes(groups.repartition(5), bucket_width=16).collect())
    )
