"""Metabolomics annotations, compound-id crosswalks and spectral-library lookups.

``ms_alignments`` holds alignment features of both ion modes; rows with equal
``source_file`` and ``alignment_id`` are re-deliveries of one feature. Text cells holding
a missing-value token (``NA``, ``null``, the empty string, ...) read as null.
``compound_structures`` gives the InChIKey-to-compound-id lookup; ``library_spectra``
holds the positive and negative spectral-library records.

Every join here is an equi-join on an exact key. Adaptive execution broadcasts the
lookup side when it measures small at run time and otherwise splits partitions of a hot
key (one InChIKey may carry a large share of the features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import normalize_missing
from omicsweave.operators.tabular import dedupe_copies, lowest_per_key, rank_average
from omicsweave.session import work_dir
from omicsweave.sources.delimited import read_delimited_exports
from omicsweave.sources.sqlite import read_sqlite_table
from omicsweave.sources.tables import read_table

FEATURE_KEY = ("source_file", "alignment_id")
TEXT_COLUMNS = ("metabolite_name", "adduct_type", "post_curation_result", "formula", "inchikey")
FEATURE_COLUMNS = (
    "source_file",
    "alignment_id",
    "ion_mode",
    "average_rt_min",
    "average_mz",
    "metabolite_name",
    "adduct_type",
    "post_curation_result",
    "formula",
    "inchikey",
)
ANNOTATION_COLUMNS = (
    "source_file",
    "alignment_id",
    "average_rt_min",
    "average_mz",
    "metabolite_name",
    "adduct_type",
    "post_curation_result",
    "formula",
    "inchikey",
)
NO_MS2_MARK = "w/o MS2"
# Spectral-library files and the ion mode of their records.
LIBRARY_MODES = {"positive.db": "Positive", "negative.db": "Negative"}
LIBRARY_COLUMNS = ("ID", "Name", "InChIKey", "Formula", "PrecursorMz", "Adduct", "RetentionTime", "Comment")
# Library InChIKey values that mark records without a usable structure (exact text).
LIBRARY_SENTINELS = ("", "Internal Standard")
STRUCTURE_KEY_TYPE = "InChIKey"


# ---------------------------------------------------------------------------- features


def is_confident(name: F.Column, inchikey: F.Column) -> F.Column:
    """A structure key and an MS2-based name (no ``w/o MS2`` mark, case-sensitive)."""
    return inchikey.isNotNull() & name.isNotNull() & ~name.contains(NO_MS2_MARK)


def clean_features(alignments: DataFrame, extra=()) -> DataFrame:
    """Alignment rows with missing-value tokens read as null, pruned to the feature columns."""
    cols = []
    for c in (*FEATURE_COLUMNS, *extra):
        cols.append(normalize_missing(c).alias(c) if c in TEXT_COLUMNS else F.col(c))
    return alignments.select(*cols)


def confident_annotations(alignments: DataFrame, extra=()) -> DataFrame:
    """Confident features, one row per ``(source_file, alignment_id)``.

    The filter runs before the dedupe so only confident rows are shuffled; copies are
    identical, so either copy may stay.
    """
    cleaned = clean_features(alignments, extra)
    kept = cleaned.where(is_confident(F.col("metabolite_name"), F.col("inchikey")))
    return dedupe_copies(kept, FEATURE_KEY)


# Columns read from alignment export files and their types.
EXPORT_TYPES = {
    "source_file": "string",
    "alignment_id": "long",
    "ion_mode": "string",
    "average_rt_min": "double",
    "average_mz": "double",
    "metabolite_name": "string",
    "adduct_type": "string",
    "post_curation_result": "string",
    "formula": "string",
    "inchikey": "string",
}
EXPORT_PREAMBLE_LINES = 4


def read_alignment_exports(spark: SparkSession, path: str, preamble_lines: int = EXPORT_PREAMBLE_LINES) -> DataFrame:
    """Alignment export files (tab-separated, preamble, header) as typed feature columns.

    Fails when a file's header lacks a required column; missing-value tokens and empty
    fields read as null.
    """
    text = read_delimited_exports(spark, path, list(EXPORT_TYPES), sep="\t", preamble_lines=preamble_lines)
    return text.select(
        *[(F.col(c) if t == "string" else F.col(c).try_cast(t)).alias(c) for c, t in EXPORT_TYPES.items()]
    )


def confident_annotations_from_exports(spark: SparkSession, path: str) -> DataFrame:
    """Confident features of the alignment export files under ``path``."""
    return confident_annotations(read_alignment_exports(spark, path))


# ---------------------------------------------------------------------------- lookups


def structure_lookup(structures: DataFrame) -> DataFrame:
    """``(chebi_id, InChIKey)`` for structure rows typed exactly ``InChIKey``; no deduplication."""
    return structures.where(F.col("type") == STRUCTURE_KEY_TYPE).select(
        F.col("compound_id").cast("long").alias("chebi_id"), F.col("structure").alias("InChIKey")
    )


def publish_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a Parquet table for later jobs and returns the table as read back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def combined_annotations(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Confident features left-joined to the compound-id lookup by exact InChIKey.

    A feature gets one row per matching lookup row, or one row with null
    ``matched_inchikey`` and ``chebi_id`` when nothing matches.
    """
    right = lookup.select(F.col("InChIKey").alias("matched_inchikey"), "chebi_id")
    joined = features.join(right, F.col("inchikey") == F.col("matched_inchikey"), "left")
    return joined.select(*ANNOTATION_COLUMNS, "matched_inchikey", F.col("chebi_id").cast("long"))


def _with_hit(features: DataFrame, keys: DataFrame, feature_col: str) -> DataFrame:
    """Features with ``_hit`` true when ``feature_col`` equals one of ``keys`` (distinct first)."""
    marked = keys.select(F.col(keys.columns[0]).alias("_key")).distinct().withColumn("_hit", F.lit(True))
    joined = features.join(marked, F.col(feature_col) == F.col("_key"), "left")
    return joined.withColumn("_hit", F.coalesce("_hit", F.lit(False))).drop("_key")


def unmapped_annotation_report(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per alignment file: confident features and those whose InChIKey matches no lookup key."""
    flagged = _with_hit(features, lookup.select("InChIKey"), "inchikey")
    return flagged.groupBy("source_file").agg(
        F.count("*").cast("long").alias("n_confident"),
        F.sum(F.when(~F.col("_hit"), 1).otherwise(0)).cast("long").alias("n_unmapped"),
    )


def write_combined_annotations(spark: SparkSession, features: DataFrame, lookup: DataFrame, path: str) -> DataFrame:
    """Writes the combined annotations and, beside them, how many features found no compound.

    ``path`` gets the tables ``annotations`` and ``unmapped`` (see
    :func:`unmapped_annotation_report`). Returns the annotations as read back.
    """
    publish_table(spark, unmapped_annotation_report(features, lookup), f"{path}/unmapped")
    return publish_table(spark, combined_annotations(features, lookup), f"{path}/annotations")


def inchikey_multi_chebi(structures: DataFrame) -> DataFrame:
    """InChIKeys (non-empty) that map to two or more distinct compound ids."""
    keys = structure_lookup(structures).where(F.col("InChIKey") != "")
    pairs = keys.select("InChIKey", "chebi_id").distinct()
    counts = pairs.groupBy("InChIKey").agg(F.count("*").cast("long").alias("n_chebi_ids"))
    return counts.where(F.col("n_chebi_ids") >= 2)


def compound_batch_counts(alignments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per compound id: distinct batches and distinct features confidently annotated with it."""
    features = confident_annotations(alignments, extra=("batch_id",))
    matched = features.join(
        lookup.select(F.col("InChIKey").alias("inchikey"), "chebi_id").where(F.col("chebi_id").isNotNull()),
        "inchikey",
    )
    batches = (
        matched.select("chebi_id", "batch_id").distinct().groupBy("chebi_id").agg(F.count("*").alias("n_batches"))
    )
    feats = (
        matched.select("chebi_id", *FEATURE_KEY).distinct().groupBy("chebi_id").agg(F.count("*").alias("n_features"))
    )
    return batches.join(feats, "chebi_id").select(
        F.col("chebi_id").cast("long"), F.col("n_batches").cast("long"), F.col("n_features").cast("long")
    )


# ---------------------------------------------------------------------------- spectral libraries


def library_compounds(spectra: DataFrame) -> DataFrame:
    """Records of the positive and negative libraries stacked, tagged with their ion mode."""
    mode = None
    for db, tag in LIBRARY_MODES.items():
        mode = F.when(F.col("source_db") == db, F.lit(tag)) if mode is None else mode.when(F.col("source_db") == db, F.lit(tag))
    tagged = spectra.select(*LIBRARY_COLUMNS, mode.alias("ion_mode"))
    return tagged.where(F.col("ion_mode").isNotNull())


LIBRARY_TABLE = "compondPrimary"


def library_compounds_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Scans the compound table of every library database file under ``path`` in parallel.

    Rows are tagged with the ion mode of their file (``positive.db``, ``negative.db``);
    columns a file lacks are null in its rows.
    """
    scanned = read_sqlite_table(spark, path, LIBRARY_TABLE)
    tagged = scanned.withColumnRenamed("source_file", "source_db")
    for c in LIBRARY_COLUMNS:
        if c not in tagged.columns:
            tagged = tagged.withColumn(c, F.lit(None))
    typed = tagged.select(
        F.col("ID").cast("long"),
        F.col("Name").cast("string"),
        F.col("InChIKey").cast("string"),
        F.col("Formula").cast("string"),
        F.col("PrecursorMz").cast("double"),
        F.col("Adduct").cast("string"),
        F.col("RetentionTime").cast("double"),
        F.col("Comment").cast("string"),
        "source_db",
    )
    return library_compounds(typed)


STRUCTURES_TABLE = "structures"


def structure_lookup_from_database(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Reads the InChIKey rows of a relational ``structures`` table and publishes the lookup.

    The type filter runs inside the database with a case-sensitive comparison; ranges of
    ``id`` are read in parallel.
    """
    structures = read_sqlite_table(spark, path, STRUCTURES_TABLE, partition_column="id")
    return publish_table(spark, structure_lookup(structures), out_path)


def valid_library_rows(compounds: DataFrame) -> DataFrame:
    """Records whose InChIKey is present and not a sentinel (exact text, no trimming)."""
    key = F.col("InChIKey")
    return compounds.where(key.isNotNull() & ~key.isin(*LIBRARY_SENTINELS))


def library_id_rank(spectra: DataFrame) -> DataFrame:
    """Average-tie rank of each valid record's ID among records sharing its InChIKey."""
    valid = valid_library_rows(spectra.where(F.col("source_db").isin(*LIBRARY_MODES)))
    ranked = rank_average(valid.select("source_db", "ID", "InChIKey"), "InChIKey", "ID", "id_rank")
    return ranked.select("source_db", "ID", "InChIKey", "id_rank")


def library_crosswalk(compounds: DataFrame, lookup: DataFrame, ties: str = "drop") -> DataFrame:
    """``(InChIKey, chebi_id)`` for library keys kept by their lowest ID, joined to the lookup.

    ``ties='drop'`` keeps a key only when its lowest ID is unique across both libraries
    (its average rank is exactly 1); ``ties='first'`` keeps every valid key.
    """
    kept = lowest_per_key(valid_library_rows(compounds), "InChIKey", "ID", ties=ties).select("InChIKey")
    return kept.join(lookup.select("InChIKey", "chebi_id"), "InChIKey").select("InChIKey", F.col("chebi_id").cast("long"))


def annotation_library_support(features: DataFrame, compounds: DataFrame) -> DataFrame:
    """Per alignment file: confident features, and those whose InChIKey a library also holds."""
    keys = valid_library_rows(compounds).select("InChIKey")
    flagged = _with_hit(features, keys, "inchikey")
    return flagged.groupBy("source_file").agg(
        F.count("*").cast("long").alias("n_confident"),
        F.sum(F.when(F.col("_hit"), 1).otherwise(0)).cast("long").alias("n_in_library"),
    )


# ---------------------------------------------------------------------------- table readers


def _alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ms_alignments")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure_lookup(read_table(spark, data_dir, "compound_structures"))


def _spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "library_spectra")


def structure_lookup_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the crosswalk as a Parquet table and returns it as read back."""
    return publish_table(spark, _lookup(spark, data_dir), work_dir(spark, "structure_lookup"))


def confident_annotations_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return confident_annotations(_alignments(spark, data_dir))


def combined_annotations_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the combined annotation table and its report; returns the table as read back."""
    features = confident_annotations(_alignments(spark, data_dir))
    return write_combined_annotations(spark, features, _lookup(spark, data_dir), work_dir(spark, "combined_annotations"))


def unmapped_annotation_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_annotation_report(confident_annotations(_alignments(spark, data_dir)), _lookup(spark, data_dir))


def library_compounds_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_compounds(_spectra(spark, data_dir))


def library_crosswalk_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the library crosswalk table and returns it as read back."""
    crosswalk = library_crosswalk(library_compounds(_spectra(spark, data_dir)), _lookup(spark, data_dir), ties="drop")
    return publish_table(spark, crosswalk, work_dir(spark, "library_crosswalk"))


def library_crosswalk_first_tie_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_crosswalk(library_compounds(_spectra(spark, data_dir)), _lookup(spark, data_dir), ties="first")


def library_id_rank_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_id_rank(_spectra(spark, data_dir))


def inchikey_multi_chebi_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return inchikey_multi_chebi(read_table(spark, data_dir, "compound_structures"))


def compound_batch_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return compound_batch_counts(_alignments(spark, data_dir), _lookup(spark, data_dir))


def annotation_library_support_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotation_library_support(
        confident_annotations(_alignments(spark, data_dir)), library_compounds(_spectra(spark, data_dir))
    )
