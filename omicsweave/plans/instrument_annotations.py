"""Alignment exports under the instrument's own headers, loaded as features linked to compounds.

The exports hold neither their name nor their ion mode, so the caller describes the files in
a table. Compound ids come from a delivered lookup file. A load adds features, their links to
compounds and the list of confident features without one to a graph store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import normalize_missing
from omicsweave.operators.tabular import dedupe_copies
from omicsweave.plans.annotations import EXPORT_PREAMBLE_LINES, is_confident
from omicsweave.plans.graph_load import FileRows, content_id
from omicsweave.sources.csv import read_csv_text
from omicsweave.sources.delimited import check_headers, delimited_fields, field
from omicsweave.sources.graph_store import GraphStore

# The instrument's header of each column, and columns that are not text.
HEADERS = {
    "alignment_id": "Alignment ID",
    "average_rt_min": "Average Rt(min)",
    "average_mz": "Average Mz",
    "metabolite_name": "Metabolite name",
    "adduct_type": "Adduct type",
    "post_curation_result": "Post curation result",
    "formula": "Formula",
    "inchikey": "INCHIKEY",
}
TYPES = {"alignment_id": "long", "average_rt_min": "double", "average_mz": "double"}
KEY = ["source_file", "alignment_id"]


def read_instrument_alignments(spark: SparkSession, path: str, described: DataFrame, preamble_lines: int = EXPORT_PREAMBLE_LINES) -> DataFrame:
    """Features of all exports under ``path``, missing-value tokens read as null.

    ``described`` gives each file's ``source_file`` and ``ion_mode`` under its name ``file``.
    Fails on a file that it leaves out and on one without a required header.
    """
    fields, headers = delimited_fields(spark, path, preamble_lines=preamble_lines)
    check_headers(headers, lambda names: F.array(*map(F.lit, HEADERS.values())))
    file = F.regexp_extract("_file", r"[^/]+$", 0)
    unknown = headers.join(described, file == F.col("file"), "left_anti").first()
    if unknown:
        raise ValueError(f"{unknown['_file']} has no source file and ion mode")
    columns = [field(header).try_cast(TYPES.get(name, "string")).alias(name) for name, header in HEADERS.items()]
    return fields.join(described, file == F.col("file")).select("source_file", "ion_mode", *columns)


def read_compound_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A delivered CSV file of ``chebi_id`` and ``InChIKey``, missing-value tokens read as null."""
    text = read_csv_text(spark, path)
    missing = {"chebi_id", "InChIKey"} - set(text.columns)
    if missing:
        raise ValueError(f"{path} lacks {sorted(missing)}")
    return text.select(normalize_missing("chebi_id").cast("long").alias("chebi_id"), normalize_missing("InChIKey").alias("InChIKey"))


def load_annotations(store: GraphStore, features: DataFrame, lookup: DataFrame, delivery: str | None = None) -> DataFrame:
    """Adds the confident features to the store and returns all links from features to compounds.

    Tables: ``Feature``; ``HAS_COMPOUND``, one row per feature and compound id whose key
    equals the feature's as exact text; ``UNMAPPED``, the features without one. Repeated rows
    add nothing. A finished ``delivery`` loaded again changes no table, a stopped one is
    resumed; without an id, deliveries are told apart by their content.
    """
    delivery = delivery or content_id({"features": FileRows(features, ()), "lookup": FileRows(lookup, ())})
    if not store.has_delivery(delivery):
        entry = store.new_entry(delivery)
        confident = dedupe_copies(features.where(is_confident(F.col("metabolite_name"), F.col("inchikey"))), KEY)
        compounds = lookup.where("chebi_id is not null").select("chebi_id", F.col("InChIKey").alias("key")).distinct()
        same = F.col("inchikey") == F.col("key")
        links = confident.join(compounds, same).select(*KEY, "ion_mode", "inchikey", "chebi_id")
        store.add_new("Feature", entry, confident, KEY)
        store.add_new("HAS_COMPOUND", entry, links, [*KEY, "chebi_id"])
        store.add_new("UNMAPPED", entry, confident.join(compounds, same, "left_anti").select(*KEY, "inchikey"), KEY)
        store.finish(entry)
    return store.read("HAS_COMPOUND")
