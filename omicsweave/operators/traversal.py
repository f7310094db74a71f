"""Iterative graph algorithms on edge DataFrames.

Both algorithms loop on the driver over a small number of rounds, each round a handful
of joins and partial aggregates over the whole edge table. Each round's result is
checkpointed to the shared checkpoint folder, so lineage stays short and a lost executor
only recomputes the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omicsweave.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and cuts its lineage."""
    return cut_lineage(df)


def bipartite_reachability(
    seeds: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    blocked: DataFrame,
    max_steps: int | None = None,
) -> DataFrame:
    """Fewest steps from ``seeds`` to every reachable vertex, stepping through hyperedges.

    ``inputs`` and ``outputs`` are ``(hyperedge, vertex)`` tables: a step goes from a vertex
    at distance k through any hyperedge that takes it as input to every output vertex of
    that hyperedge. ``blocked`` vertices are never reached (seeds stay). Returns
    ``(vertex, distance)``. Each round joins only the current frontier, takes distinct
    hyperedges before fanning out, and keeps visited vertices in a checkpointed table.
    """
    inputs = _cut(inputs.select("hyperedge", "vertex"))
    outputs = _cut(outputs.select("hyperedge", "vertex"))
    blocked_ids = _cut(blocked.select("vertex").distinct())
    frontier = _cut(seeds.select(F.col("vertex")).distinct())
    # Visited vertices: one checkpointed table per round, never rewritten.
    rounds = [frontier.select("vertex", F.lit(0).alias("distance"))]
    step = 0
    while max_steps is None or step < max_steps:
        visited = reduce(DataFrame.unionByName, rounds)
        edges = frontier.join(inputs, "vertex").select("hyperedge").distinct()
        reached = edges.join(outputs, "hyperedge").select("vertex").distinct()
        new = reached.join(blocked_ids, "vertex", "left_anti").join(visited.select("vertex"), "vertex", "left_anti")
        new = _cut(new)
        if new.isEmpty():
            break
        step += 1
        rounds.append(new.select("vertex", F.lit(step).alias("distance")))
        frontier = new
    return reduce(DataFrame.unionByName, rounds)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)`` pairs of vertex ids.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) rewrite the edge set until every vertex points at the
    smallest id of its component, which takes a logarithmic number of rounds rather than
    one round per hop of the graph's diameter. Edges are kept as ``(hi, lo)`` with
    ``hi >= lo``. A round starts by finding each vertex's smallest neighbour; when no vertex
    has two different ones these are the components, so no round is spent on confirming
    them. Returns ``(vertex, component)`` for every vertex of ``edges``, ``component``
    being the smallest vertex id of its component.
    """
    current = _cut(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    for _ in range(max_rounds):
        # A vertex with larger neighbours is its own neighbour as well; a loop is none.
        neighbour = F.when(F.col("hi") != F.col("lo"), F.col("lo"))
        ends = current.select(F.explode(F.array("hi", "lo")).alias("vertex"), "lo", neighbour.alias("other"))
        roots = _cut(ends.groupBy("vertex").agg(F.min("lo").alias("component"), F.max("other").alias("other")))
        if roots.where(F.col("component") != F.col("other")).isEmpty():
            return roots.select("vertex", "component")
        # Large star: every edge (hi, lo) is redirected to the smallest neighbour of lo.
        # Repeated pairs are harmless here: small star ends with a distinct.
        large = current.join(roots, F.col("lo") == F.col("vertex")).select("hi", F.col("component").alias("lo"))
        # Small star: a vertex and its smaller neighbours all attach to the smallest of them.
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        attached = large.join(smallest, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        current = _cut(attached.distinct())
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
