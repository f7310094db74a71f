"""Proteomics results as a graph, linked to the proteins of the reaction graph.

Experiments, samples, peptides and protein accessions become nodes. What several experiments
or protein groups state alike is one edge, so the graph grows with what was seen rather than
with how often. Everything is stored delivery by delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import split_tokens
from omicsweave.operators.tabular import first_row_per_key, split_explode, union_tagged, unpivot_samples
from omicsweave.plans import proteomics as pg
from omicsweave.plans import reaction_graph as rg
from omicsweave.plans.graph_load import FileRows, content_id
from omicsweave.plans.proteomics_sql import SAMPLES
from omicsweave.session import work_dir
from omicsweave.sources.graph_store import GraphStore
from omicsweave.sources.tables import read_table

# Node tables and their keys.
NODES = {"Experiment": pg.EXPERIMENT, "Sample": "sample_id", "Peptide": "peptide_sequence", "Accession": "uniprot_id"}
EDGES = ("MAXQUANT", "INFERENCE", "QUANTIFICATION", "MATCHES_TO")
ENDS = ["source_id", "target_id"]


def sample_id(sample: Column) -> Column:
    """Samples of different experiments share names, so the experiment is part of their id."""
    return F.concat(F.col(pg.EXPERIMENT), F.lit("_"), sample)


def result_nodes(groups: DataFrame) -> dict[str, DataFrame]:
    """Node tables of protein-group rows by label, one row per key."""
    samples = F.array(*[F.lit(s) for s in pg.sample_names(groups)]).cast("array<string>")
    experiments = groups.select(pg.EXPERIMENT).where(F.col(pg.EXPERIMENT).isNotNull()).distinct()
    return {
        "Experiment": experiments,
        "Sample": experiments.withColumn("sample", F.explode(samples)).select(sample_id(F.col("sample")).alias("sample_id")).distinct(),
        "Peptide": split_explode(groups, pg.PEPTIDES, "peptide_sequence", keep=[]).distinct(),
        "Accession": split_explode(groups, pg.PROTEINS, "uniprot_id", keep=[]).distinct(),
    }


def result_edges(groups: DataFrame) -> dict[str, DataFrame]:
    """Edge tables of protein-group rows by type, one row per source and target.

    An intensity comes from the row with the smallest id of those that state the edge.
    """
    listed = groups.select(
        F.array_distinct(split_tokens(pg.PROTEINS)).alias("proteins"), F.array_distinct(split_tokens(pg.PEPTIDES)).alias("peptides")
    )
    inferred = listed.select("peptides", F.explode("proteins").alias("source_id")).select("source_id", F.explode("peptides").alias("target_id"))
    seen = pg.experiment_peptide_edges(groups.where(F.col(pg.EXPERIMENT).isNotNull()))
    keys = [pg.EXPERIMENT, pg.ROW_ID, pg.PROTEINS]
    long = unpivot_samples(groups, keys, pg.sample_names(groups), pg.LFQ_PREFIX, "lfq_intensity", "sample")
    measured = long.where(~F.col("lfq_intensity").eqNullSafe(0) & F.col(pg.EXPERIMENT).isNotNull())
    measured = measured.withColumn("source_id", sample_id(F.col("sample")))
    measured = split_explode(measured, pg.PROTEINS, "target_id", keep=["source_id", pg.ROW_ID, pg.EXPERIMENT, "lfq_intensity"])
    return {
        "MAXQUANT": seen.select(F.col(pg.EXPERIMENT).alias("source_id"), F.col("peptide_sequence").alias("target_id")),
        "INFERENCE": inferred.distinct(),
        "QUANTIFICATION": first_row_per_key(measured, ENDS, [pg.ROW_ID, pg.EXPERIMENT], ["lfq_intensity"]),
    }


def protein_links(accessions: DataFrame, listings: DataFrame, proteins: DataFrame) -> DataFrame:
    """Edges from ``accessions`` to ``proteins`` (ids) that ``listings`` (``uniprot_id``, ``protein_id``) name together."""
    pairs = listings.select("uniprot_id", "protein_id").distinct()
    known = pairs.join(accessions, "uniprot_id", "left_semi").join(proteins.toDF("protein_id"), "protein_id", "left_semi")
    return known.select(F.col("uniprot_id").alias("source_id"), F.col("protein_id").alias("target_id"))


def load_results(
    store: GraphStore, groups: DataFrame, listings: DataFrame, proteins: DataFrame, delivery: str | None = None
) -> GraphStore:
    """Adds one delivery of protein-group rows to the stored graph: all node tables, then one table per edge type.

    Ids are exact text: an empty text is an id, null is none. Stored nodes and edges stay as
    they are. ``listings`` links the accessions of this and of earlier deliveries to
    ``proteins``, the protein nodes of the reaction graph. A finished ``delivery`` loaded again changes nothing, a stopped one is
    resumed; without an id, deliveries are told apart by their content.
    """
    samples = pg.check_columns(groups)
    groups = groups.select(pg.EXPERIMENT, pg.ROW_ID, pg.PROTEINS, pg.PEPTIDES, *[f"`{p}{s}`" for s in samples for p in (pg.MARKER_PREFIX, pg.LFQ_PREFIX)])
    listings, proteins = listings.select("uniprot_id", "protein_id"), proteins.select("proteinID")
    inputs = {"groups": groups, "listings": listings, "proteins": proteins}
    delivery = delivery or content_id({name: FileRows(rows, ()) for name, rows in inputs.items()})
    if store.has_delivery(delivery):
        return store
    entry = store.new_entry(delivery)
    for label, nodes in result_nodes(groups).items():
        store.add_new(label, entry, nodes, [NODES[label]])
    edges = result_edges(groups) | {"MATCHES_TO": protein_links(store.read("Accession", entry), listings, proteins)}
    for name in EDGES:
        store.add_new(name, entry, edges[name], ENDS)
    store.finish(entry)
    return store


def stored_edges(store: GraphStore) -> DataFrame:
    """All edges: ``edge_type, source_id, target_id, lfq_intensity`` (null for types without one)."""
    edges = union_tagged([(store.read(name), name) for name in EDGES], "edge_type")
    return edges.select("edge_type", *ENDS, "lfq_intensity")


def proteomics_graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all protein groups into a new graph and returns its edges."""
    store = GraphStore(spark, work_dir(spark, "proteomics_graph"))
    proteins = rg.protein_nodes(rg.read_reaction_files(spark, data_dir, ["Protein"]))
    listings = read_table(spark, data_dir, "cyc_protein_accession")
    return stored_edges(load_results(store, read_table(spark, data_dir, "protein_groups"), listings, proteins, "protein-groups"))


_MEASURED = " UNION ALL ".join(
    f"SELECT experiment_id || '_{s}' AS source_id, id, experiment_id, protein_ids, lfq_intensity_{s} AS lfq FROM protein_groups" for s in SAMPLES
)
PROTEOMICS_GRAPH_SQL = f"""
WITH listed AS (SELECT DISTINCT unnest(string_split(protein_ids, ';')) AS uniprot_id, peptide_sequences FROM protein_groups),
measured AS (
    SELECT source_id, unnest(string_split(protein_ids, ';')) AS target_id, id, experiment_id, lfq
    FROM ({_MEASURED}) WHERE lfq IS DISTINCT FROM 0
)
SELECT DISTINCT 'MAXQUANT' AS edge_type, experiment_id AS source_id, unnest(string_split(peptide_sequences, ';')) AS target_id,
    NULL::DOUBLE AS lfq_intensity FROM protein_groups WHERE experiment_id IS NOT NULL
UNION ALL SELECT DISTINCT 'INFERENCE', uniprot_id, unnest(string_split(peptide_sequences, ';')), NULL FROM listed
UNION ALL SELECT DISTINCT ON (source_id, target_id) 'QUANTIFICATION', source_id, target_id, lfq FROM (
    SELECT * FROM measured WHERE source_id IS NOT NULL ORDER BY id, experiment_id)
UNION ALL SELECT DISTINCT 'MATCHES_TO', uniprot_id, protein_id, NULL FROM cyc_protein_accession
WHERE uniprot_id IN (SELECT uniprot_id FROM listed) AND protein_id IN (SELECT protein_id FROM cyc_proteins)
"""
