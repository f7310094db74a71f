"""The reaction reference graph: metabolites, reactions, pathways and proteins.

Nodes are keyed by exact id text; the first listing (smallest ``line_no``) of an id sets
its properties. Edges ``Reaction -CONTAINS{role}-> Metabolite``, ``Pathway -INCLUDES->
Reaction`` and ``Protein -CATALYZES-> Reaction`` exist only between loaded nodes, one per
pair, the pair's first listing setting the role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.operators.graph import EdgeSpec, NodeSpec, node_keys
from omicsweave.plans.graph_load import (
    DROPPED,
    FileRows,
    LazyTables,
    dropped_rows,
    load_edges,
    load_graph,
    load_nodes,
    merge_into_store,
    table_counts,
)
from omicsweave.sources.csv import read_csv_typed, write_csv
from omicsweave.sources.graph_store import GraphStore
from omicsweave.sources.tables import read_table
from omicsweave.session import work_dir

METABOLITE = NodeSpec(
    "Metabolite",
    "metaboliteID",
    ("metabolite_id",),
    (("name", "metabolite_name"), ("chemical_formula", "chemical_formula"), ("molecular_weight", "molecular_weight")),
    numeric=("molecular_weight",),
)
REACTION = NodeSpec("Reaction", "reactionID", ("reaction_id",), (("name", "reaction_name"),))
PATHWAY = NodeSpec("Pathway", "pathwayID", ("pathway_id",), (("name", "pathway_name"),))
PROTEIN = NodeSpec("Protein", "proteinID", ("protein_id",), (("product", "product_name"), ("gene", "gene_name")))

CONTAINS = EdgeSpec("CONTAINS", "CONTAINS", "Reaction", "reaction_id", "Metabolite", "metabolite_id", ("role",))
INCLUDES = EdgeSpec("INCLUDES", "INCLUDES", "Pathway", "pathway_id", "Reaction", "reaction_id")
CATALYZES = EdgeSpec("CATALYZES", "CATALYZES", "Protein", "protein_id", "Reaction", "reaction_id")

NODE_SPECS = (METABOLITE, REACTION, PATHWAY, PROTEIN)
EDGE_SPECS = (CONTAINS, INCLUDES, CATALYZES)
NODE_BY_LABEL = {s.label: s for s in NODE_SPECS}

# Input table of each node label and edge type.
FILE_TABLES = {
    "Metabolite": "cyc_metabolites",
    "Reaction": "cyc_reactions",
    "Pathway": "cyc_pathways",
    "Protein": "cyc_proteins",
    "CONTAINS": "cyc_reaction_metabolite",
    "INCLUDES": "cyc_pathway_reaction",
    "CATALYZES": "cyc_protein_reaction",
}
LINE = "line_no"


def read_reaction_files(spark: SparkSession, data_dir: str, names=None) -> LazyTables:
    """The reaction graph files as text columns plus ``line_no`` (file order), read on first use."""
    wanted = names or FILE_TABLES.keys()
    return LazyTables(
        {name: (lambda name=name: FileRows(read_table(spark, data_dir, FILE_TABLES[name]), (LINE,))) for name in wanted}
    )


def reaction_graph(files: dict[str, FileRows]) -> dict[str, DataFrame]:
    """Lazily loaded node and edge tables of the reaction graph."""
    return load_graph(NODE_SPECS, EDGE_SPECS, files)


# ---------------------------------------------------------------------------- node and edge loads


def metabolite_nodes(files: dict[str, FileRows]) -> DataFrame:
    return load_nodes(METABOLITE, files["Metabolite"])


def reaction_nodes(files: dict[str, FileRows]) -> DataFrame:
    return load_nodes(REACTION, files["Reaction"])


def pathway_nodes(files: dict[str, FileRows]) -> DataFrame:
    return load_nodes(PATHWAY, files["Pathway"])


def protein_nodes(files: dict[str, FileRows]) -> DataFrame:
    return load_nodes(PROTEIN, files["Protein"])


def _edge_table(spec: EdgeSpec, files: dict[str, FileRows]) -> DataFrame:
    keys = {label: node_keys(NODE_BY_LABEL[label], files[label].rows) for label in (spec.src_label, spec.dst_label)}
    return load_edges(spec, files[spec.name], keys, NODE_BY_LABEL)


def contains_edges(files: dict[str, FileRows]) -> DataFrame:
    return _edge_table(CONTAINS, files)


def includes_edges(files: dict[str, FileRows]) -> DataFrame:
    return _edge_table(INCLUDES, files)


def catalyzes_edges(files: dict[str, FileRows]) -> DataFrame:
    return _edge_table(CATALYZES, files)


def dropped_edge_rows(files: dict[str, FileRows]) -> DataFrame:
    """Edge-file rows with a null or unknown endpoint, flagged per side."""
    nodes = {s.label: node_keys(s, files[s.label].rows) for s in NODE_SPECS}
    out = None
    for spec in EDGE_SPECS:
        part = dropped_rows(spec, files[spec.name], nodes, NODE_BY_LABEL, LINE)
        out = part if out is None else out.unionByName(part)
    return out


def node_key_repeats(files: dict[str, FileRows]) -> DataFrame:
    """Ids listed on several rows of a node file, with their number of distinct property sets.

    Two partial aggregates: rows per (id, property tuple), then per id; nulls group together.
    """
    out = None
    for spec in NODE_SPECS:
        rows = files[spec.label].rows
        key = spec.key_sources[0]
        others = [c for c in rows.columns if c not in (key, LINE)]
        variants = rows.groupBy(key, *others).agg(F.count("*").alias("n"))
        per_key = variants.groupBy(key).agg(
            F.sum("n").cast("long").alias("n_rows"), F.count("*").cast("long").alias("n_variants")
        )
        part = per_key.where(F.col("n_rows") >= 2).select(
            F.lit(spec.label).alias("label"), F.col(key).alias("node_id"), "n_rows", "n_variants"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------- graph build


def build_reaction_graph(
    spark: SparkSession, files: dict[str, FileRows], store_root: str, delivery: str | None = None
) -> DataFrame:
    """Writes (or merges into) the stored reaction graph and reports ``(output, row_count)``.

    Null node ids fail the job before any table is written; node tables are written
    before edge tables; rows creating no edge are kept in ``DROPPED``. Running it again on
    the same files writes nothing. Giving each ``delivery`` an id saves reading them for that.
    """
    store = GraphStore(spark, store_root)
    merge_into_store(store, NODE_SPECS, EDGE_SPECS, files, line_col=LINE, delivery=delivery)
    names = [s.label for s in NODE_SPECS] + [s.name for s in EDGE_SPECS] + [DROPPED]
    return table_counts(store, names)


def merge_delivery(
    spark: SparkSession, store_root: str, files: dict[str, FileRows], delivery: str | None = None
) -> GraphStore:
    """Merges one delivery of reaction graph files into the store at ``store_root``.

    All four node files are merged first; then the edge files present in ``files``.
    Existing nodes and edges keep their properties, new ids and pairs take their first
    listing in this delivery, and rows dropped in earlier deliveries are not retried.
    Merging the same delivery again writes nothing, whatever was merged in between.
    """
    store = GraphStore(spark, store_root)
    edge_specs = [s for s in EDGE_SPECS if s.name in files]
    merge_into_store(store, NODE_SPECS, edge_specs, files, line_col=LINE, delivery=delivery)
    return store


def export_graph_csv(graph, folder: str) -> dict[str, str]:
    """Writes every node and edge table as a headered CSV folder for graph import.

    Quotes are doubled, blanks kept, and null is written apart from the empty string, so
    reading a folder back with :func:`~omicsweave.sources.csv.read_csv_typed` gives the same
    rows. Returns the folder of each table.
    """
    paths = {}
    for name, table in graph.items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        write_csv(table, paths[name])
    return paths


# ---------------------------------------------------------------------------- graph queries


def pathway_metabolites(graph: dict[str, DataFrame]) -> DataFrame:
    """Each (pathway, metabolite) joined by pathway -INCLUDES-> reaction -CONTAINS-> metabolite,
    with the number of linking reactions.

    Edges are unique pairs, so every (pathway, reaction, metabolite) path is unique and a
    plain count is the number of distinct reactions.
    """
    paths = graph["INCLUDES"].join(graph["CONTAINS"].select("reaction_id", "metabolite_id"), "reaction_id")
    return paths.groupBy("pathway_id", "metabolite_id").agg(F.count("*").cast("long").alias("n_reactions"))


def pathway_reaction_metabolite_counts(graph: dict[str, DataFrame]) -> DataFrame:
    """Per pathway: distinct reactions that reach a metabolite, and distinct metabolites reached."""
    reacting = graph["CONTAINS"].select("reaction_id").distinct()
    reactions = (
        graph["INCLUDES"]
        .join(reacting, "reaction_id", "left_semi")
        .groupBy("pathway_id")
        .agg(F.count("*").cast("long").alias("n_reactions"))
    )
    metabolites = pathway_metabolites(graph).groupBy("pathway_id").agg(F.count("*").cast("long").alias("n_metabolites"))
    return reactions.join(metabolites, "pathway_id")


def metabolite_pathway_counts(graph: dict[str, DataFrame]) -> DataFrame:
    """Per metabolite with a contains edge: its reactions, and the pathways including any of them."""
    contains = graph["CONTAINS"].select("reaction_id", "metabolite_id")
    reactions = contains.groupBy("metabolite_id").agg(F.count("*").cast("long").alias("n_reactions"))
    pathways = (
        contains.join(graph["INCLUDES"], "reaction_id")
        .select("metabolite_id", "pathway_id")
        .distinct()
        .groupBy("metabolite_id")
        .agg(F.count("*").cast("long").alias("n_pathways"))
    )
    return reactions.join(pathways, "metabolite_id", "left").select(
        "metabolite_id", "n_reactions", F.coalesce("n_pathways", F.lit(0)).cast("long").alias("n_pathways")
    )


def pathway_proteins(graph: dict[str, DataFrame]) -> DataFrame:
    """Proteins catalyzing reactions of each pathway, with the number of shared reactions."""
    paths = graph["INCLUDES"].join(graph["CATALYZES"], "reaction_id")
    return paths.groupBy("pathway_id", "protein_id").agg(F.count("*").cast("long").alias("n_reactions"))


def hub_metabolites_top(graph: dict[str, DataFrame], top: int = 20) -> DataFrame:
    """The ``top`` metabolites in the most reactions (ties by id), ranked 1..top, with names.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``top`` rows
    per partition move; the rank window runs over those ``top`` rows only.
    """
    counts = graph["CONTAINS"].groupBy("metabolite_id").agg(F.count("*").cast("long").alias("n_reactions"))
    best = counts.orderBy(F.col("n_reactions").desc(), F.col("metabolite_id").asc()).limit(top)
    names = graph["Metabolite"].select(F.col("metaboliteID").alias("metabolite_id"), "name")
    named = best.join(names, "metabolite_id", "left")
    from pyspark.sql import Window

    order = Window.orderBy(F.col("n_reactions").desc(), F.col("metabolite_id").asc())
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"), "metabolite_id", "name", "n_reactions"
    )


def orphan_reactions(graph: dict[str, DataFrame]) -> DataFrame:
    """Reaction nodes that no pathway includes, with their number of contains edges."""
    reactions = graph["Reaction"].select(F.col("reactionID").alias("reaction_id"))
    orphans = reactions.join(graph["INCLUDES"].select("reaction_id"), "reaction_id", "left_anti")
    counts = graph["CONTAINS"].groupBy("reaction_id").agg(F.count("*").alias("n"))
    return orphans.join(counts, "reaction_id", "left").select(
        "reaction_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_metabolites")
    )


def reaction_role_conflicts(files: dict[str, FileRows]) -> DataFrame:
    """Counted (reaction, metabolite) pairs listed with two or more distinct roles, and the kept role."""
    from omicsweave.operators.graph import counted_edge_rows

    reactions = node_keys(REACTION, files["Reaction"].rows)
    metabolites = node_keys(METABOLITE, files["Metabolite"].rows)
    counted = counted_edge_rows(
        files["CONTAINS"].rows.select("reaction_id", "metabolite_id", "role", LINE),
        "reaction_id",
        "metabolite_id",
        reactions,
        "reactionID",
        metabolites,
        "metaboliteID",
    )
    per_role = counted.groupBy("reaction_id", "metabolite_id", "role").agg(F.min(LINE).alias("first_line"))
    pairs = per_role.groupBy("reaction_id", "metabolite_id").agg(
        F.count("role").cast("long").alias("n_roles"),
        F.min(F.struct(F.col("first_line").alias("l"), F.col("role").alias("r"))).alias("first"),
    )
    return pairs.where(F.col("n_roles") >= 2).select(
        "reaction_id", "metabolite_id", "n_roles", F.col("first.r").alias("kept_role")
    )


# ---------------------------------------------------------------------------- table readers


def _files(spark: SparkSession, data_dir: str) -> dict[str, FileRows]:
    return read_reaction_files(spark, data_dir)


def metabolite_nodes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return metabolite_nodes(_files(spark, data_dir))


def reaction_nodes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reaction_nodes(_files(spark, data_dir))


def pathway_nodes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathway_nodes(_files(spark, data_dir))


def protein_nodes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_nodes(_files(spark, data_dir))


def contains_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return contains_edges(_files(spark, data_dir))


def includes_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return includes_edges(_files(spark, data_dir))


def catalyzes_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalyzes_edges(_files(spark, data_dir))


def dropped_edge_rows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropped_edge_rows(_files(spark, data_dir))


def node_key_repeats_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_key_repeats(_files(spark, data_dir))


def reaction_graph_build_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reaction_graph(spark, _files(spark, data_dir), work_dir(spark, "reaction_graph"))


def _graph(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return reaction_graph(_files(spark, data_dir))


def pathway_reaction_metabolite_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathway_reaction_metabolite_counts(_graph(spark, data_dir))


def pathway_metabolites_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathway_metabolites(_graph(spark, data_dir))


def metabolite_pathway_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return metabolite_pathway_counts(_graph(spark, data_dir))


def pathway_proteins_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathway_proteins(_graph(spark, data_dir))


def hub_metabolites_top_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_metabolites_top(_graph(spark, data_dir))


def orphan_reactions_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_reactions(_graph(spark, data_dir))


def reaction_role_conflicts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reaction_role_conflicts(_files(spark, data_dir))


def graph_csv_export_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports all seven tables as CSV and returns the CONTAINS edges as read back."""
    graph = reaction_graph(_files(spark, data_dir))
    paths = export_graph_csv(graph, work_dir(spark, "graph_csv_export"))
    return read_csv_typed(spark, paths["CONTAINS"], graph["CONTAINS"].schema)
