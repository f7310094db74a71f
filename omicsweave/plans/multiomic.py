"""Joins across the omics layers: metabolomics features and protein groups onto the reaction graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.operators.graph import Hop, edges_on_paths, lookup_nodes
from omicsweave.plans import reaction_graph as rg
from omicsweave.plans.annotations import confident_annotations
from omicsweave.plans.proteomics import quantification_edges, sample_names
from omicsweave.session import cut_lineage
from omicsweave.sources.tables import read_table


def annotation_metabolite_match(features: DataFrame, metabolites: DataFrame) -> DataFrame:
    """Confident features linked to metabolite nodes whose name equals the feature's name exactly.

    Case-sensitive and untrimmed; a null name never matches. A feature matching several
    nodes gives several rows.
    """
    names = metabolites.select("metaboliteID", F.col("name").alias("_name")).where(F.col("_name").isNotNull())
    joined = features.select("source_file", "alignment_id", "metabolite_name").join(
        names, F.col("metabolite_name") == F.col("_name")
    )
    return joined.select("source_file", "alignment_id", "metaboliteID")


def annotated_pathway_coverage(graph: dict[str, DataFrame], matches: DataFrame) -> DataFrame:
    """Per pathway: distinct metabolites reached through its reactions, and how many were detected."""
    members = rg.pathway_metabolites(graph).select("pathway_id", "metabolite_id")
    detected = matches.select(F.col("metaboliteID").alias("metabolite_id")).distinct().withColumn("_hit", F.lit(1))
    flagged = members.join(detected, "metabolite_id", "left")
    return flagged.groupBy("pathway_id").agg(
        F.count("*").cast("long").alias("n_metabolites"), F.count("_hit").cast("long").alias("n_detected")
    )


def names_to_look_up(features: DataFrame, groups: DataFrame) -> DataFrame:
    """Compound names of features, and protein names and lower-case genes of protein groups, each once."""
    tokens = [
        features.select(F.col("metabolite_name").alias("name")),
        groups.select(F.explode(F.split("protein_names", ";", -1)).alias("name")),
        groups.select(F.explode(F.split(F.lower("gene_names"), ";", -1)).alias("name")),
    ]
    return reduce(DataFrame.unionByName, tokens).where(F.col("name").isNotNull()).distinct()


def node_lookup_by_name(graph: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """Nodes whose name, product or gene equals one of ``names`` as exact text, one row per match."""
    indexed = (
        (rg.METABOLITE, "name"), (rg.REACTION, "name"), (rg.PATHWAY, "name"), (rg.PROTEIN, "product"), (rg.PROTEIN, "gene"),
    )
    found = [
        lookup_nodes(graph[spec.label], prop, names).select(
            F.col(prop).alias("name"), F.lit(spec.label).alias("label"), F.lit(prop).alias("property"), F.col(spec.key).alias("node_id")
        )
        for spec, prop in indexed
    ]
    return reduce(DataFrame.unionByName, found)


def sample_bits(samples: Sequence[str]) -> list[Column]:
    """Words ``samples_0``, ... of a bitmap with one bit for each of ``samples``, set for ``sample_name``."""
    words = [samples[i : i + 64] for i in range(0, len(samples), 64)]
    bits = [F.create_map(*[F.lit(x) for n, name in enumerate(word) for x in (name, n)])[F.col("sample_name")] for word in words]
    one = F.lit(1).cast("long")
    return [F.coalesce(F.call_function("shiftleft", one, bit), F.lit(0).cast("long")).alias(f"samples_{i}") for i, bit in enumerate(bits)]


def quantified_proteins(quantification: DataFrame, accessions: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Graph proteins with a non-zero intensity, once per experiment, with a bitmap of their ``samples``."""
    bits = sample_bits(samples)
    words = [f"samples_{i}" for i in range(len(bits))]
    merged = [F.bit_or(word).alias(word) for word in words]
    measured = quantification.select("experiment_id", "uniprot_id", *bits).groupBy("experiment_id", "uniprot_id").agg(F.count("*"), *merged)
    found = measured.join(accessions.select("uniprot_id", "protein_id"), "uniprot_id").groupBy("experiment_id", "protein_id")
    return found.agg(F.count("*"), *merged).select("experiment_id", "protein_id", *words)


def pathway_sample_quantification(graph: dict[str, DataFrame], quantified: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Per pathway and sample, how many of the pathway's proteins are quantified.

    The samples of an experiment are counted side by side and become rows only at the end.
    """
    members = rg.pathway_proteins(graph).select("pathway_id", "protein_id")
    totals = members.groupBy("pathway_id").agg(F.count("*").alias("n_proteins"))
    found = members.join(totals, "pathway_id").join(quantified, "protein_id")
    counts = [F.count_if(F.call_function("getbit", f"samples_{i // 64}", F.lit(i % 64)) == 1).alias(f"n_{i}") for i in range(len(samples))]
    wide = found.groupBy("pathway_id", "experiment_id").agg(F.max("n_proteins").alias("n_proteins"), *counts)
    per_sample = F.array(*[F.struct(F.lit(name).alias("sample_name"), F.col(f"n_{i}").alias("n_quantified")) for i, name in enumerate(samples)])
    rows = wide.select("pathway_id", "experiment_id", "n_proteins", F.inline(per_sample.cast("array<struct<sample_name:string,n_quantified:bigint>>")))
    return rows.where("n_quantified > 0").select("pathway_id", "experiment_id", "sample_name", "n_proteins", "n_quantified")


def reaction_omic_evidence(graph: dict[str, DataFrame], detected: DataFrame, quantified: DataFrame) -> DataFrame:
    """Reactions with a detected metabolite and a quantified protein, and how many of each they have.

    ``detected`` holds ids as ``metabolite_id``, ``quantified`` as ``protein_id``; repeats
    make no difference. Edges are counted, never the paths between metabolites and proteins.
    """
    contains = graph["CONTAINS"].select("reaction_id", "metabolite_id")
    catalyzes = graph["CATALYZES"].select("reaction_id", "protein_id")
    hops = [Hop(contains, "metabolite_id", "reaction_id"), Hop(catalyzes, "reaction_id", "protein_id")]
    of_detected, of_quantified = edges_on_paths(detected, "metabolite_id", hops, quantified)

    def counted(edges: DataFrame, name: str) -> DataFrame:
        return edges.groupBy("reaction_id").agg(F.count("*").alias(name))

    supported = counted(of_detected, "n_detected").join(counted(of_quantified, "n_quantified"), "reaction_id")
    found = supported.join(counted(contains, "n_metabolites"), "reaction_id").join(counted(catalyzes, "n_proteins"), "reaction_id")
    return found.select("reaction_id", "n_metabolites", "n_detected", "n_proteins", "n_quantified")


def currency_metabolites(contains: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids of metabolites in at least this ``share`` of all contains edges: water, protons and the like."""
    edges = contains.count()
    return contains.groupBy("metabolite_id").count().where(F.col("count") / edges >= share).select("metabolite_id")


def producible_metabolites(graph: dict[str, DataFrame], detected: DataFrame, quantified: DataFrame) -> DataFrame:
    """Metabolites that can be made from the ``detected`` ones, with the round in which they can.

    Round 0 holds the detected and the currency metabolites. A reaction with a quantified
    protein runs once all its reactants (at least one) are there, and yields its products in
    the next round. ``detected`` holds ids as ``metabolite_id``, ``quantified`` as
    ``protein_id``; other roles than reactant and product do not count.

    A reaction keeps the number of reactants it still waits for, so a round looks only at
    the reactions of metabolites that the round before made available.
    """
    running = graph["CATALYZES"].join(quantified.select("protein_id"), "protein_id", "left_semi").select("reaction_id")
    edges = cut_lineage(graph["CONTAINS"].select("reaction_id", "metabolite_id", "role"))
    parts = edges.join(running, "reaction_id", "left_semi")
    reactants = cut_lineage(parts.where("role = 'reactant'").drop("role"))
    products = cut_lineage(parts.where("role = 'product'").drop("role"))
    waiting = reactants.groupBy("reaction_id").agg(F.count("*").alias("missing"))
    new = detected.select("metabolite_id").unionByName(currency_metabolites(edges)).where("metabolite_id IS NOT NULL").distinct()
    new = cut_lineage(new.withColumn("round", F.lit(0)))
    available, number = new, 0
    while not new.isEmpty():
        number += 1
        arrived = reactants.join(new, "metabolite_id", "left_semi").groupBy("reaction_id").agg(F.count("*").alias("arrived"))
        left = F.col("missing") - F.coalesce("arrived", F.lit(0))
        waiting = cut_lineage(waiting.where("missing > 0").join(arrived, "reaction_id", "left").select("reaction_id", left.alias("missing")))
        made = products.join(waiting.where("missing = 0"), "reaction_id", "left_semi").select("metabolite_id").distinct()
        new = cut_lineage(made.join(available, "metabolite_id", "left_anti").withColumn("round", F.lit(number)))
        available = available.unionByName(new)
    return available


def annotation_metabolite_match_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    files = rg.read_reaction_files(spark, data_dir, ["Metabolite"])
    features = confident_annotations(read_table(spark, data_dir, "ms_alignments"))
    return annotation_metabolite_match(features, rg.metabolite_nodes(files))


def annotated_pathway_coverage_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    files = rg.read_reaction_files(spark, data_dir)
    graph = rg.reaction_graph(files)
    features = confident_annotations(read_table(spark, data_dir, "ms_alignments"))
    matches = annotation_metabolite_match(features, graph["Metabolite"])
    return annotated_pathway_coverage(graph, matches)


def node_lookup_by_name_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = rg.reaction_graph(rg.read_reaction_files(spark, data_dir))
    features = confident_annotations(read_table(spark, data_dir, "ms_alignments"))
    return node_lookup_by_name(graph, names_to_look_up(features, read_table(spark, data_dir, "protein_groups")))


def pathway_sample_quantification_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = rg.reaction_graph(rg.read_reaction_files(spark, data_dir))
    groups = read_table(spark, data_dir, "protein_groups")
    samples = sample_names(groups)
    quantified = quantified_proteins(quantification_edges(groups, samples), read_table(spark, data_dir, "cyc_protein_accession"), samples)
    return pathway_sample_quantification(graph, quantified, samples)


def evidence_from_tables(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The reaction graph, its detected metabolites and its quantified proteins."""
    graph = rg.reaction_graph(rg.read_reaction_files(spark, data_dir))
    features = confident_annotations(read_table(spark, data_dir, "ms_alignments"))
    detected = annotation_metabolite_match(features, graph["Metabolite"]).select(F.col("metaboliteID").alias("metabolite_id"))
    measured = quantification_edges(read_table(spark, data_dir, "protein_groups")).select("uniprot_id")
    quantified = read_table(spark, data_dir, "cyc_protein_accession").join(measured, "uniprot_id", "left_semi").select("protein_id")
    return graph, detected, quantified


def reaction_omic_evidence_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reaction_omic_evidence(*evidence_from_tables(spark, data_dir))


def producible_metabolites_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return producible_metabolites(*evidence_from_tables(spark, data_dir))
