"""A hub metabolite in a third of all rows, with broadcasts off so shuffle joins must split it."""

from __future__ import annotations

import contextlib
import io
import random
from collections import defaultdict

import pytest

from omicsweave.plans import reaction_graph as rg
from omicsweave.plans.graph_load import FileRows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _tables(seed=3):
    rng = random.Random(seed)
    metabolites = [(f"M{i}", f"m{i}", None, str(i), i) for i in range(300)] + [("HUB", "water", "H2O", "18", 999)]
    reactions = [(f"R{i}", None, i) for i in range(2000)]
    pathways = [(f"P{i}", f"p{i}", i) for i in range(40)]
    contains, line = [], 0
    for r in range(2000):
        # Made-up rows: every reaction touches the hub, plus two random metabolites; some rows dangle or repeat.
        for m in ("HUB", f"M{rng.randrange(300)}", f"M{rng.randrange(320)}"):
            line += 1
            contains.append((f"R{r}", m, rng.choice(["reactant", "product", None]), line))
        if r % 97 == 0:
            line += 1
            contains.append((f"R{r}", "HUB", "Reactant", line))
    includes = [(f"P{rng.randrange(41)}", f"R{rng.randrange(2000)}", i) for i in range(3000)]
    return metabolites, reactions, pathways, contains, includes


def test_hub_metabolite_results_match_brute_force(skewed_session):
    spark = skewed_session
    metabolites, reactions, pathways, contains, includes = _tables()
    files = {
        "Metabolite": FileRows(spark.createDataFrame(metabolites, "metabolite_id string, metabolite_name string, chemical_formula string, molecular_weight string, line_no long"), ("line_no",)),
        "Reaction": FileRows(spark.createDataFrame(reactions, "reaction_id string, reaction_name string, line_no long"), ("line_no",)),
        "Pathway": FileRows(spark.createDataFrame(pathways, "pathway_id string, pathway_name string, line_no long"), ("line_no",)),
        "Protein": FileRows(spark.createDataFrame([], "protein_id string, product_name string, gene_name string, line_no long"), ("line_no",)),
        "CONTAINS": FileRows(spark.createDataFrame(contains, "reaction_id string, metabolite_id string, role string, line_no long").repartition(8), ("line_no",)),
        "INCLUDES": FileRows(spark.createDataFrame(includes, "pathway_id string, reaction_id string, line_no long").repartition(8), ("line_no",)),
        "CATALYZES": FileRows(spark.createDataFrame([], "protein_id string, reaction_id string, line_no long"), ("line_no",)),
    }
    graph = rg.reaction_graph(files)

    met_ids = {m[0] for m in metabolites}
    first = {}
    for r, m, role, line in sorted(contains, key=lambda t: t[3]):
        if m in met_ids and (r, m) not in first:
            first[(r, m)] = role
    got = {(r["reaction_id"], r["metabolite_id"]): r["role"] for r in graph["CONTAINS"].collect()}
    assert got == first

    pathway_ids = {p[0] for p in pathways}
    inc = {(p, r) for p, r, _ in includes if p in pathway_ids}
    by_reaction = defaultdict(set)
    for p, r in inc:
        by_reaction[r].add(p)
    want = defaultdict(lambda: [set(), set()])
    for r, m in first:
        want[m][0].add(r)
        want[m][1].update(by_reaction[r])
    counts = rg.metabolite_pathway_counts(graph)
    got = {r["metabolite_id"]: (r["n_reactions"], r["n_pathways"]) for r in counts.collect()}
    assert got == {m: (len(rs), len(ps)) for m, (rs, ps) in want.items()}
    assert got["HUB"][0] == 2000
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counts.explain()
    assert "skew=true" in out.getvalue()


def test_hub_metabolite_is_split_when_edges_come_from_files(skewed_session, tmp_path):
    spark = skewed_session
    # Made-up rows: half of all edges touch one metabolite.
    rng = random.Random(5)
    rows = [(f"R{i}", "HUB" if i % 2 else f"M{rng.randrange(300)}", "reactant", i) for i in range(40_000)]
    path = str(tmp_path / "edges")
    spark.createDataFrame(rows, "reaction_id string, metabolite_id string, role string, line_no long").repartition(8).write.parquet(path)
    metabolites = [("HUB", None, None, None, 0), *((f"M{i}", None, None, None, i + 1) for i in range(300))]
    reactions = [(f"R{i}", None, i) for i in range(40_000)]
    files = {
        "Metabolite": FileRows(spark.createDataFrame(metabolites, "metabolite_id string, metabolite_name string, chemical_formula string, molecular_weight string, line_no long"), ("line_no",)),
        "Reaction": FileRows(spark.createDataFrame(reactions, "reaction_id string, reaction_name string, line_no long"), ("line_no",)),
        "CONTAINS": FileRows(spark.read.parquet(path), ("line_no",)),
    }
    edges = rg.contains_edges(files)
    assert len(edges.collect()) == 40_000
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        edges.explain()
    assert "skew=true" in out.getvalue()
