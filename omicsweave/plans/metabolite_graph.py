"""The metabolite reference graph: nine node labels and seven relationship types.

::

    Pathway -CONTAINS_METABOLITE{pathwaySource}-> Metabolite <-MATCHES_TO- Reference_Feature
    Metabolite -HAS_CLASS-> Class          Metabolite -HAS_ONTOLOGY-> Ontology
    Metabolite -HAS_SYNONYM{source}-> Synonym
    Metabolite -HAS_PROPERTIES{chem_data_source}-> Chem_Props
    Sample -MATCHES_TO-> Experiment

Every file is read as headered CSV with all columns text, in file order. The class file
may spell its key header ``meatbolite_class_id``; the key is stored as
``metabolite_class_id``. Masses of chemical properties are parsed as numbers; every other
property stays text. The two ``MATCHES_TO`` types are kept apart by their endpoint labels.
Tables live in their own namespace (``mg_*``) so they never collide with the reaction graph.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.operators.graph import EdgeSpec, NodeSpec
from omicsweave.plans.graph_load import DROPPED, FileRows, load_edges, load_nodes, merge_into_store, table_counts
from omicsweave.sources.csv import ORDER_COLS, ordered_files, read_csv_text
from omicsweave.sources.graph_store import GraphStore


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


METABOLITE = NodeSpec("Metabolite", "ramp_id", ("ramp_id",))
SYNONYM = NodeSpec("Synonym", "analyte_synonym_id", ("analyte_synonym_id",), _same("synonym"))
CHEM_PROPS = NodeSpec(
    "Chem_Props",
    "chem_source_id",
    ("chem_source_id",),
    _same("inchi", "inchi_key", "inchi_key_prefix", "iso_smiles", "mw", "monoisotop_mass", "common_name", "mol_formula"),
    numeric=("mw", "monoisotop_mass"),
)
CLASS = NodeSpec(
    "Class",
    "metabolite_class_id",
    ("metabolite_class_id", "meatbolite_class_id"),
    _same("class_source_id", "class_level_name", "class_name", "source"),
)
PATHWAY = NodeSpec("Pathway", "pathwayRampId", ("pathwayRampId",), _same("sourceId", "type", "pathwayCategory", "pathwayName"))
ONTOLOGY = NodeSpec("Ontology", "rampOntologyId", ("rampOntologyId",), _same("commonName", "HMDBOntologyType", "metCount"))
FEATURE = NodeSpec(
    "Reference_Feature",
    "reference_feature_id",
    ("reference_feature_id",),
    _same("name", "formula", "precursor_mz", "inchikey", "retention_time"),
)
SAMPLE = NodeSpec("Sample", "sample_id", ("sample_id",), _same("filename", "condition", "replicate", "ion_mode"))
EXPERIMENT = NodeSpec("Experiment", "experiment_id", ("experiment_id",), _same("experiment_desc", "mass_spec", "chromatography"))

HAS_CLASS = EdgeSpec("HAS_CLASS", "HAS_CLASS", "Metabolite", "ramp_id", "Class", "metabolite_class_id")
CONTAINS_METABOLITE = EdgeSpec(
    "CONTAINS_METABOLITE", "CONTAINS_METABOLITE", "Pathway", "pathwayRampId", "Metabolite", "ramp_id", ("pathwaySource",)
)
HAS_ONTOLOGY = EdgeSpec("HAS_ONTOLOGY", "HAS_ONTOLOGY", "Metabolite", "ramp_id", "Ontology", "rampOntologyId")
HAS_SYNONYM = EdgeSpec("HAS_SYNONYM", "HAS_SYNONYM", "Metabolite", "ramp_id", "Synonym", "analyte_synonym_id", ("source",))
HAS_PROPERTIES = EdgeSpec(
    "HAS_PROPERTIES", "HAS_PROPERTIES", "Metabolite", "ramp_id", "Chem_Props", "chem_source_id", ("chem_data_source",)
)
FEATURE_MATCHES = EdgeSpec("FEATURE_MATCHES_TO", "MATCHES_TO", "Reference_Feature", "reference_feature_id", "Metabolite", "ramp_id")
SAMPLE_EXPERIMENT = EdgeSpec("SAMPLE_MATCHES_TO", "MATCHES_TO", "Sample", "sample_id", "Experiment", "experiment_id")

NODE_SPECS = (METABOLITE, SYNONYM, CHEM_PROPS, CLASS, PATHWAY, ONTOLOGY, FEATURE, SAMPLE, EXPERIMENT)
EDGE_SPECS = (HAS_CLASS, CONTAINS_METABOLITE, HAS_ONTOLOGY, HAS_SYNONYM, HAS_PROPERTIES, FEATURE_MATCHES, SAMPLE_EXPERIMENT)
NODE_BY_LABEL = {s.label: s for s in NODE_SPECS}

# File of each node label and edge spec inside a delivery folder.
FILE_NAMES = {
    "Metabolite": "metabolites.csv",
    "Synonym": "synonyms.csv",
    "Chem_Props": "chem_props.csv",
    "Class": "metabolite_class.csv",
    "Pathway": "pathways.csv",
    "Ontology": "ontology.csv",
    "Reference_Feature": "features.csv",
    "Sample": "samples.csv",
    "Experiment": "experiments.csv",
    "HAS_CLASS": "has_class.csv",
    "CONTAINS_METABOLITE": "contains_metabolite.csv",
    "HAS_ONTOLOGY": "has_ontology.csv",
    "HAS_SYNONYM": "has_synonym.csv",
    "HAS_PROPERTIES": "has_properties.csv",
    "FEATURE_MATCHES_TO": "matches_to.csv",
    "SAMPLE_MATCHES_TO": "part_of.csv",
}

# Stored table name of each node label and edge spec.
TABLE_NAMES = {
    "Metabolite": "mg_metabolite_nodes",
    "Synonym": "mg_synonym_nodes",
    "Chem_Props": "mg_chem_props_nodes",
    "Class": "mg_class_nodes",
    "Pathway": "mg_pathway_nodes",
    "Ontology": "mg_ontology_nodes",
    "Reference_Feature": "mg_feature_nodes",
    "Sample": "mg_sample_nodes",
    "Experiment": "mg_experiment_nodes",
    "HAS_CLASS": "mg_has_class_edges",
    "CONTAINS_METABOLITE": "mg_contains_metabolite_edges",
    "HAS_ONTOLOGY": "mg_has_ontology_edges",
    "HAS_SYNONYM": "mg_has_synonym_edges",
    "HAS_PROPERTIES": "mg_has_properties_edges",
    "FEATURE_MATCHES_TO": "mg_feature_matches_edges",
    "SAMPLE_MATCHES_TO": "mg_sample_experiment_edges",
}


def read_metabolite_files(spark: SparkSession, folder: str) -> dict[str, FileRows]:
    """Reads one delivery folder: each file as text columns plus its file-order columns."""
    return {
        name: FileRows(read_csv_text(spark, f"{folder.rstrip('/')}/{file}", with_order=True), ORDER_COLS)
        for name, file in FILE_NAMES.items()
    }


def node_table(label: str, source: FileRows) -> DataFrame:
    """One node table of the graph from its file rows (first listing per key wins)."""
    return load_nodes(NODE_BY_LABEL[label], source)


def edge_table(name: str, source: FileRows, nodes: Mapping[str, DataFrame]) -> DataFrame:
    """One edge table: rows whose endpoints are keys of ``nodes``, one per pair, first listing wins."""
    return load_edges(next(s for s in EDGE_SPECS if s.name == name), source, nodes, NODE_BY_LABEL)


class _NamedStore(GraphStore):
    """Store whose tables are addressed by label or edge name but saved under ``mg_*`` names."""

    def folder(self, table: str) -> str:
        return TABLE_NAMES.get(table, table)


def build_metabolite_graph(
    spark: SparkSession, folder: str, store_root: str, delivery: str | None = None
) -> DataFrame:
    """Loads (or merges) one delivery folder into the stored metabolite graph.

    Fails before writing when a node id is null; writes node tables before edge tables;
    keeps rows that created no edge in ``DROPPED``; a second run on the same files writes
    nothing (an id for the ``delivery`` saves reading them for that). Reports ``(output, row_count)`` per stored table.
    """
    files = read_metabolite_files(spark, folder)
    store = _NamedStore(spark, store_root)
    line_col = "_line"
    with_line = {
        name: FileRows(src.rows.withColumn(line_col, F.struct(*ORDER_COLS)), src.order_cols) if name not in NODE_BY_LABEL else src
        for name, src in files.items()
    }
    line_keys = {spec.name: partial(_line_key, list(ordered_files(files[spec.name].rows).values())) for spec in EDGE_SPECS}
    merge_into_store(store, NODE_SPECS, EDGE_SPECS, with_line, line_col=line_col, delivery=delivery, line_keys=line_keys)
    names = [s.label for s in NODE_SPECS] + [s.name for s in EDGE_SPECS] + [DROPPED]
    counts = table_counts(store, names)
    mapping = F.create_map(*[F.lit(x) for kv in TABLE_NAMES.items() for x in kv])
    return counts.select(F.coalesce(mapping[F.col("output")], F.col("output")).alias("output"), "row_count")


def _line_key(paths: Sequence[str], line: Column) -> Column:
    """A row key for dropped-row bookkeeping: file path and position inside it."""
    path = F.element_at(F.array(*[F.lit(p) for p in paths]), line["_file"] + 1)
    return F.concat_ws(":", path, line["_block"].cast("string"), line["_row"].cast("string"))
