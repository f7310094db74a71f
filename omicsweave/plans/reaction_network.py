"""Network views of the reaction graph: reachability between metabolites and connected components.

Currency metabolites (water, ATP and the like) take part in a large share of all
reactions and would connect everything; both views leave them out. A metabolite is
currency when it takes part in at least 1% of all CONTAINS edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.operators.traversal import bipartite_reachability, connected_components
from omicsweave.plans import reaction_graph as rg
from omicsweave.session import cut_lineage

CURRENCY_SHARE_PERCENT = 1
# Seed metabolites of the registered example run of the reachability job.
EXAMPLE_SEEDS = ("CPQ-000000011", "CPQ-000000012")


def currency_metabolites(contains: DataFrame, share_percent: int = CURRENCY_SHARE_PERCENT) -> DataFrame:
    """Metabolites in at least ``share_percent`` percent of all contains edges (pairs).

    The total is one scalar aggregate; the comparison stays in exact integers.
    """
    total = contains.count()
    counts = contains.groupBy("metabolite_id").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") * F.lit(100) >= F.lit(total) * F.lit(share_percent)).select("metabolite_id")


def metabolite_reachability(graph: dict[str, DataFrame], seeds: Sequence[str]) -> DataFrame:
    """Fewest reaction steps from the seed metabolites to every reachable metabolite.

    A step goes from a metabolite that a reaction lists with role exactly ``reactant`` to
    each metabolite it lists with role exactly ``product``. Seeds that are not metabolite
    nodes are ignored; currency metabolites are never reached or expanded unless seeds.
    """
    spark = graph["CONTAINS"].sparkSession
    # Computed once and reused by the currency count and every round.
    contains = cut_lineage(graph["CONTAINS"].select("reaction_id", "metabolite_id", "role"))
    wanted = spark.createDataFrame([(s,) for s in seeds], "vertex string")
    seed_nodes = wanted.join(
        graph["Metabolite"].select(F.col("metaboliteID").alias("vertex")), "vertex", "left_semi"
    )
    edges = contains.select(F.col("reaction_id").alias("hyperedge"), F.col("metabolite_id").alias("vertex"), "role")
    inputs = edges.where(F.col("role") == "reactant").select("hyperedge", "vertex")
    outputs = edges.where(F.col("role") == "product").select("hyperedge", "vertex")
    blocked = currency_metabolites(contains).select(F.col("metabolite_id").alias("vertex"))
    reached = bipartite_reachability(seed_nodes, inputs, outputs, blocked)
    return reached.select(F.col("vertex").alias("metabolite_id"), F.col("distance").cast("int"))


def reaction_network_components(graph: dict[str, DataFrame]) -> DataFrame:
    """Connected components of the undirected reaction-metabolite network without currency.

    Vertices are the reaction and metabolite ids of the remaining contains edges;
    ``component_id`` is the smallest id (binary text order) in the component.
    """
    contains = cut_lineage(graph["CONTAINS"].select("reaction_id", "metabolite_id"))
    kept = contains.join(currency_metabolites(contains), "metabolite_id", "left_anti")
    labels = connected_components(kept.select(F.col("reaction_id").alias("a"), F.col("metabolite_id").alias("b")))
    sizes = labels.groupBy("component").agg(F.count("*").cast("long").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("node_id"), F.col("component").alias("component_id"), "component_size"
    )


def metabolite_reachability_from_tables(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = EXAMPLE_SEEDS
) -> DataFrame:
    files = rg.read_reaction_files(spark, data_dir, ["Metabolite", "Reaction", "CONTAINS"])
    nodes = {"Metabolite": rg.metabolite_nodes(files), "Reaction": rg.reaction_nodes(files)}
    graph = {**nodes, "CONTAINS": rg.contains_edges(files)}
    return metabolite_reachability(graph, seeds)


def reaction_network_components_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    files = rg.read_reaction_files(spark, data_dir, ["Metabolite", "Reaction", "CONTAINS"])
    return reaction_network_components({"CONTAINS": rg.contains_edges(files)})
