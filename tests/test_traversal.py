"""Reachability and connected components against plain Python breadth-first search and union-find."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from omicsweave.operators.traversal import bipartite_reachability, connected_components
from omicsweave.plans import reaction_network as rn
from omicsweave.plans.reaction_graph_sql import CONTAINS_EDGES_SQL, METABOLITE_NODES_SQL
from tests.conftest import duck_connection, table_dir


def _bfs(edges, seeds, blocked):
    reactants, products = defaultdict(set), defaultdict(set)
    for reaction, metabolite, role in edges:
        if role == "reactant":
            reactants[metabolite].add(reaction)
        if role == "product":
            products[reaction].add(metabolite)
    dist = {s: 0 for s in seeds}
    frontier, step = list(seeds), 0
    while frontier:
        step += 1
        nxt = set()
        for m in frontier:
            for r in reactants[m]:
                nxt.update(p for p in products[r] if p not in dist and p not in blocked)
        for p in nxt:
            dist[p] = step
        frontier = list(nxt)
    return dist


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_on_a_small_graph(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "y"), ("q", "q"), ("d", "c"), ("z", "y"), ("e", "d")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    want = {v: c for v, (c, _) in _components(pairs).items()}
    assert got == want


def test_reachability_skips_blocked_vertices_but_expands_blocked_seeds(spark):
    inputs = spark.createDataFrame([("r1", "s"), ("r2", "w"), ("r3", "a")], "hyperedge string, vertex string")
    outputs = spark.createDataFrame([("r1", "w"), ("r1", "a"), ("r2", "b"), ("r3", "c")], "hyperedge string, vertex string")
    blocked = spark.createDataFrame([("w",), ("s",)], "vertex string")
    seeds = spark.createDataFrame([("s",)], "vertex string")
    got = {r["vertex"]: r["distance"] for r in bipartite_reachability(seeds, inputs, outputs, blocked).collect()}
    assert got == {"s": 0, "a": 1, "c": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_network_queries_match_brute_force(spark, folder):
    con = duck_connection(table_dir(folder))
    edges = con.sql(CONTAINS_EDGES_SQL).fetchall()
    nodes = {r[0] for r in con.sql(METABOLITE_NODES_SQL).fetchall()}
    counts = Counter(m for _, m, _ in edges)
    currency = {m for m, n in counts.items() if n * 100 >= len(edges)}
    seeds = [s for s in rn.EXAMPLE_SEEDS if s in nodes]
    want = _bfs(edges, seeds, currency)
    got = {r["metabolite_id"]: r["distance"] for r in rn.metabolite_reachability_from_tables(spark, table_dir(folder)).collect()}
    assert got == want
    want = _components([(r, m) for r, m, _ in edges if m not in currency])
    got = {
        r["node_id"]: (r["component_id"], r["component_size"])
        for r in rn.reaction_network_components_from_tables(spark, table_dir(folder)).collect()
    }
    assert got == want
