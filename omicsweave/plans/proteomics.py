"""Protein-group exports: peptide nodes and experiment, inference and quantification edges.

Input is one wide row per protein group (``protein_groups``): ``;``-separated protein
accessions and peptide sequences, and per sample a ``peptides_<sample>`` count and an
``lfq_intensity_<sample>`` label-free intensity. Rows with equal ``experiment_id`` and
``id`` are re-deliveries of one source row.

Design notes for large exports:

- Only the needed columns are read; the wide descriptive columns never leave the scan.
- Results defined by distinct values (peptide nodes, counts of distinct tokens) do not
  need the re-delivery dedupe: copies give identical tokens. Multiset outputs (inference,
  quantification) drop copies first, with one ``distinct`` over the pruned columns.
- Inference and quantification are narrow after that dedupe: explodes and one ``Expand``.
- Dense peptide ids are numbered inside fixed-width id buckets, so an experiment holding a
  large share of all rows is never sorted in one task.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import split_tokens
from omicsweave.operators.tabular import (
    dedupe_copies,
    discover_samples,
    ordered_position,
    split_explode,
    unpivot_samples,
)
from omicsweave.session import cut_lineage, work_dir
from omicsweave.sources.delimited import delimited_fields, field, header_layouts
from omicsweave.sources.tables import read_table

EXPERIMENT = "experiment_id"
ROW_ID = "id"
PROTEINS = "protein_ids"
PEPTIDES = "peptide_sequences"
MARKER_PREFIX = "peptides_"
LFQ_PREFIX = "lfq_intensity_"
# Source rows per bucket when numbering peptides; bounds the rows one window task sorts.
ID_BUCKET_WIDTH = 8192

OUTPUTS = ("peptide_nodes", "experiment_peptide", "inference", "quantification")
# Schemas of the written tables; reading with them keeps experiment ids text.
EXPORT_SCHEMAS = {
    "peptide_nodes": "experiment_id string, peptide_id long, peptide_sequence string",
    "experiment_peptide": "peptide_sequence string, experiment_id string",
    "inference": "experiment_id string, uniprot_id string, peptide_sequence string",
    "quantification": "experiment_id string, uniprot_id string, lfq_intensity double, sample_name string",
}


def sample_names(groups: DataFrame) -> list[str]:
    """Samples from the header: suffixes after ``peptides_``, each needing its LFQ column."""
    return discover_samples(groups.columns, MARKER_PREFIX, LFQ_PREFIX)


def check_columns(groups: DataFrame, samples: list[str] | None = None) -> list[str]:
    """Checks required columns and sample headers before any row is read; returns samples.

    With ``samples`` given, checks that each has its LFQ column instead of reading the
    sample list from the header.
    """
    required = [EXPERIMENT, ROW_ID, PROTEINS, PEPTIDES]
    if samples is not None:
        required += [LFQ_PREFIX + s for s in samples]
    missing = [c for c in required if c not in groups.columns]
    if missing:
        raise ValueError(f"protein groups lack required columns: {', '.join(missing)}")
    return sample_names(groups) if samples is None else list(samples)


def source_rows(groups: DataFrame, columns) -> DataFrame:
    """One row per ``(experiment_id, id)`` with only ``columns`` carried."""
    keep = [EXPERIMENT, ROW_ID, *[c for c in columns if c not in (EXPERIMENT, ROW_ID)]]
    return dedupe_copies(groups.select(*keep), [EXPERIMENT, ROW_ID])


def peptide_tokens(groups: DataFrame, order_cols=(ROW_ID,)) -> DataFrame:
    """``(experiment_id, order columns..., pos, peptide_sequence)`` for every token."""
    keep = [EXPERIMENT, *[c for c in order_cols if c != EXPERIMENT]]
    return split_explode(groups, PEPTIDES, "peptide_sequence", pos_col="pos", keep=keep)


def peptide_nodes(
    groups: DataFrame,
    order_cols=(ROW_ID,),
    bucket: Column | None = None,
    bucket_width: int = ID_BUCKET_WIDTH,
) -> DataFrame:
    """Distinct sequences per experiment, numbered 0..n-1 by first appearance.

    Appearance order is ``order_cols`` (default the source id), then position in the cell.
    ``bucket`` must not decrease along that order; it defaults to the source id divided by
    ``bucket_width``, so one window task never holds more than a bucket of source rows.
    """
    return number_peptides(peptide_tokens(groups, order_cols), order_cols, bucket, bucket_width)


def number_peptides(
    tokens: DataFrame, order_cols=(ROW_ID,), bucket: Column | None = None, bucket_width: int = ID_BUCKET_WIDTH
) -> DataFrame:
    """:func:`peptide_nodes` of listed ``tokens``, whose copies make no difference."""
    firsts_struct = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)], F.col("pos").alias("p")
    )
    firsts = (
        tokens.groupBy(EXPERIMENT, "peptide_sequence")
        .agg(F.min(firsts_struct).alias("f"))
        .select(
            EXPERIMENT,
            "peptide_sequence",
            *[F.col(f"f.o{i}").alias(f"_o{i}") for i in range(len(order_cols))],
            F.col("f.p").alias("_p"),
        )
    )
    order = [f"_o{i}" for i in range(len(order_cols))] + ["_p"]
    if bucket is None:
        bucket = F.floor(F.col("_o0") / F.lit(bucket_width))
    numbered = ordered_position(firsts, [EXPERIMENT], order, bucket, "peptide_id")
    return numbered.select(EXPERIMENT, "peptide_id", "peptide_sequence")


def experiment_peptide_edges(groups: DataFrame) -> DataFrame:
    """Each distinct peptide sequence once per experiment that observed it."""
    return peptide_tokens(groups, ()).select("peptide_sequence", EXPERIMENT).distinct()


def inference_edges(groups: DataFrame) -> DataFrame:
    """Every protein token paired with every peptide token of the same source row (a multiset)."""
    rows = source_rows(groups, [PROTEINS, PEPTIDES])
    proteins = split_explode(rows, PROTEINS, "uniprot_id", keep=[EXPERIMENT, PEPTIDES])
    return split_explode(proteins, PEPTIDES, "peptide_sequence", keep=[EXPERIMENT, "uniprot_id"])


def quantification_edges(groups: DataFrame, samples: list[str] | None = None) -> DataFrame:
    """One row per protein token and sample whose intensity is not 0 (null and NaN pass).

    ``samples`` defaults to those found in the header of ``groups``.
    """
    samples = sample_names(groups) if samples is None else samples
    rows = source_rows(groups, [PROTEINS, *[LFQ_PREFIX + s for s in samples]])
    long = unpivot_samples(rows, [EXPERIMENT, PROTEINS], samples, LFQ_PREFIX, "lfq_intensity", "sample_name")
    measured = long.where(~F.col("lfq_intensity").eqNullSafe(0))
    exploded = split_explode(measured, PROTEINS, "uniprot_id", keep=[EXPERIMENT, "lfq_intensity", "sample_name"])
    return exploded.select(EXPERIMENT, "uniprot_id", "lfq_intensity", "sample_name")


def _distinct_pairs(groups: DataFrame) -> DataFrame:
    """Distinct ``(experiment_id, uniprot_id, peptide_sequence)`` co-listed in one row."""
    rows = groups.select(
        EXPERIMENT,
        F.array_distinct(split_tokens(PROTEINS)).alias("_prots"),
        F.array_distinct(split_tokens(PEPTIDES)).alias("_peps"),
    )
    prots = rows.select(EXPERIMENT, "_peps", F.explode("_prots").alias("uniprot_id"))
    pairs = prots.select(EXPERIMENT, "uniprot_id", F.explode("_peps").alias("peptide_sequence"))
    return pairs.distinct()


def protein_peptide_counts(groups: DataFrame) -> DataFrame:
    """Per experiment and protein token: source rows listing it and distinct peptides supporting it."""
    listed = (
        split_explode(groups, PROTEINS, "uniprot_id", keep=[EXPERIMENT, ROW_ID])
        .select(EXPERIMENT, "uniprot_id", ROW_ID)
        .distinct()
        .groupBy(EXPERIMENT, "uniprot_id")
        .agg(F.count("*").cast("long").alias("n_groups"))
    )
    peptides = _distinct_pairs(groups).groupBy(EXPERIMENT, "uniprot_id").agg(F.count("*").alias("_n"))
    return listed.join(peptides, [EXPERIMENT, "uniprot_id"], "left").select(
        EXPERIMENT, "uniprot_id", "n_groups", F.coalesce("_n", F.lit(0)).cast("long").alias("n_peptides")
    )


def shared_peptides(groups: DataFrame) -> DataFrame:
    """Peptides paired with two or more distinct protein tokens within an experiment."""
    counts = _distinct_pairs(groups).groupBy(EXPERIMENT, "peptide_sequence").agg(
        F.count("*").cast("long").alias("n_proteins")
    )
    return counts.where(F.col("n_proteins") >= 2)


def protein_sample_intensity(groups: DataFrame) -> DataFrame:
    """Per experiment, sample and protein: quantification edges and their largest intensity.

    ``max`` ignores nulls and ranks NaN above every number.
    """
    return (
        quantification_edges(groups)
        .groupBy(EXPERIMENT, "sample_name", "uniprot_id")
        .agg(F.count("*").cast("long").alias("n_edges"), F.max("lfq_intensity").alias("max_intensity"))
    )


def experiment_summary(groups: DataFrame) -> DataFrame:
    """Per experiment: source rows, distinct proteins, distinct peptides, quantification edges.

    Each figure is its own partial aggregate; the per-experiment results are tiny and joined.
    """
    base = groups.select(EXPERIMENT, ROW_ID).distinct().groupBy(EXPERIMENT).agg(F.count("*").alias("n_groups"))
    proteins = (
        split_explode(groups, PROTEINS, "uniprot_id", keep=[EXPERIMENT])
        .distinct()
        .groupBy(EXPERIMENT)
        .agg(F.count("*").alias("n_proteins"))
    )
    peptides = experiment_peptide_edges(groups).groupBy(EXPERIMENT).agg(F.count("*").alias("n_peptides"))
    quant = quantification_edges(groups).groupBy(EXPERIMENT).agg(F.count("*").alias("n_quant_edges"))
    out = base.join(proteins, EXPERIMENT, "left").join(peptides, EXPERIMENT, "left").join(quant, EXPERIMENT, "left")
    return out.select(
        EXPERIMENT,
        F.col("n_groups").cast("long"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_proteins", "n_peptides", "n_quant_edges")],
    )


def approx_distinct_peptides(groups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct peptide tokens per experiment (relative std. dev. ``rsd``)."""
    return (
        peptide_tokens(groups, ())
        .groupBy(EXPERIMENT)
        .agg(F.approx_count_distinct("peptide_sequence", rsd).cast("double").alias("approx_peptides"))
    )


def peptide_experiment_counts(groups: DataFrame) -> DataFrame:
    """For each peptide sequence, the number of experiments that observed it."""
    return (
        experiment_peptide_edges(groups)
        .groupBy("peptide_sequence")
        .agg(F.count("*").cast("long").alias("n_experiments"))
    )


def protein_group_checks(groups: DataFrame) -> DataFrame:
    """Validation report per experiment before graph export.

    One aggregate collapses copies (counting them), a second summarises each experiment.
    """
    empty = F.when(F.col(PEPTIDES).isNull(), F.lit(0)).otherwise(
        F.size(F.filter(split_tokens(PEPTIDES), lambda t: t == F.lit("")))
    )
    per_row = groups.groupBy(EXPERIMENT, ROW_ID).agg(
        F.count("*").alias("copies"),
        F.first(F.col(PROTEINS).isNull()).alias("no_prot"),
        F.first(F.col(PEPTIDES).isNull()).alias("no_pep"),
        F.first(empty).alias("empty"),
        F.first(F.col("reverse") == "+").alias("decoy"),
        F.first(F.col("potential_contaminant") == "+").alias("contaminant"),
    )

    def n_true(c):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("long")

    out = per_row.groupBy(EXPERIMENT).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_source_rows"),
        n_true("no_prot").alias("n_no_proteins"),
        n_true("no_pep").alias("n_no_peptides"),
        F.sum("empty").cast("long").alias("n_empty_tokens"),
        n_true("decoy").alias("n_decoy"),
        n_true("contaminant").alias("n_contaminant"),
    )
    return out.select(
        EXPERIMENT,
        "n_rows",
        "n_source_rows",
        (F.col("n_rows") - F.col("n_source_rows")).alias("n_repeats"),
        "n_no_proteins",
        "n_no_peptides",
        "n_empty_tokens",
        "n_decoy",
        "n_contaminant",
    )


def approx_intensity_quantiles(groups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive, non-NaN LFQ intensities per sample.

    ``percentile_approx`` keeps a bounded summary per sample (rank error about n/accuracy).
    """
    samples = sample_names(groups)
    rows = source_rows(groups, [LFQ_PREFIX + s for s in samples])
    long = unpivot_samples(rows, [EXPERIMENT], samples, LFQ_PREFIX, "v", "sample_name")
    valid = long.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.col("v") > 0))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return valid.groupBy("sample_name").agg(q.alias("q")).select(
        "sample_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


# ---------------------------------------------------------------------------- export job


def protein_group_export(
    spark: SparkSession,
    groups: DataFrame,
    out_root: str,
    samples: list[str] | None = None,
    order_cols=(ROW_ID,),
    bucket: Column | None = None,
) -> DataFrame:
    """Writes the four graph-import tables per experiment and reports rows written.

    Output is append-only: each run writes its rows under a new run id and then records,
    in a small manifest, which run holds each experiment's current tables. Readers
    (:func:`read_export_table`) keep only that run, so a rerun or restart replaces an
    experiment's outputs instead of duplicating them, an interrupted run stays invisible,
    and nothing written earlier is deleted. Columns and sample headers are checked before
    any row is read; the pruned, deduplicated source rows are checkpointed once and feed
    all four tables. ``order_cols`` and ``bucket`` set the appearance order used to
    number peptides (see :func:`peptide_nodes`).
    """
    experiments = write_export_tables(spark, groups, out_root, samples, order_cols, bucket)
    return export_counts(experiments, read_export_tables(spark, out_root))


RUN = "run"
MANIFEST = "_runs"


def new_run_id() -> str:
    """A run id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_export_tables(
    spark: SparkSession,
    groups: DataFrame,
    out_root: str,
    samples: list[str] | None = None,
    order_cols=(ROW_ID,),
    bucket: Column | None = None,
) -> DataFrame:
    """Writes the four tables of the experiments in ``groups`` under a new run id.

    The manifest entries for those experiments are appended last, which makes the run
    current. Returns the experiment ids written.
    """
    samples = check_columns(groups, samples)
    needed = [PROTEINS, PEPTIDES, *[LFQ_PREFIX + s for s in samples], *[c for c in order_cols if c != ROW_ID]]
    rows = cut_lineage(source_rows(groups, needed))
    run = new_run_id()
    tables = {
        "peptide_nodes": peptide_nodes(rows, order_cols, bucket),
        "experiment_peptide": experiment_peptide_edges(rows),
        "inference": inference_edges(rows),
        "quantification": quantification_edges(rows, samples),
    }
    for name, df in tables.items():
        # Rows of an experiment share files, but a large experiment is split over several tasks.
        (
            df.withColumn(RUN, F.lit(run))
            .hint("rebalance", EXPERIMENT)
            .write.mode("append")
            .partitionBy(EXPERIMENT, RUN)
            .parquet(f"{out_root}/{name}")
        )
    experiments = rows.select(EXPERIMENT).distinct()
    experiments.withColumn(RUN, F.lit(run)).write.mode("append").parquet(f"{out_root}/{MANIFEST}")
    return experiments


def current_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """The run holding each experiment's current tables: the latest one in the manifest."""
    manifest = spark.read.schema(f"{EXPERIMENT} string, {RUN} string").parquet(f"{out_root}/{MANIFEST}")
    return manifest.groupBy(EXPERIMENT).agg(F.max(RUN).alias(RUN))


def read_export_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One export table with only each experiment's current run, in its written columns."""
    rows = spark.read.schema(f"{EXPORT_SCHEMAS[name]}, {RUN} string").parquet(f"{out_root}/{name}")
    current = rows.join(current_runs(spark, out_root), [EXPERIMENT, RUN], "left_semi")
    return current.select(*[c.strip().split(" ")[0] for c in EXPORT_SCHEMAS[name].split(",")])


def read_export_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """All export tables by name. Call this once after all writes, since a later plan may
    reuse the first listing of a folder."""
    return {name: read_export_table(spark, out_root, name) for name in OUTPUTS}


def export_counts(experiments: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(experiment_id, output, row_count)`` over the export ``tables``, 0 where one has no rows.

    ``experiments`` holds the experiment ids to report.
    """
    experiments = experiments.select(EXPERIMENT).distinct()
    grid = experiments.select(EXPERIMENT, F.explode(F.array(*[F.lit(o) for o in OUTPUTS])).alias("output"))
    counts = None
    for name in OUTPUTS:
        part = (
            tables[name]
            .groupBy(EXPERIMENT)
            .agg(F.count("*").alias("row_count"))
            .select(EXPERIMENT, F.lit(name).alias("output"), "row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return grid.join(counts, [EXPERIMENT, "output"], "left").select(
        EXPERIMENT, "output", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


# ---------------------------------------------------------------------------- export files

# Types of the protein-group columns read from export files; others stay text.
FILE_TYPES = {ROW_ID: "long", "number_of_proteins": "int", "peptides": "int", "score": "double", "q_value": "double"}


def read_protein_group_files(spark: SparkSession, path: str) -> list[tuple[DataFrame, list[str]]]:
    """Protein-group export files (tab-separated, header first), one experiment per file.

    The experiment id is the file name without its extension. Each header layout is read
    on its own, with the samples its own header names; returns ``(rows, samples)`` per
    layout. Rows carry ``_block`` and ``_row``, which give file order. Empty fields are null.
    Fails on a file missing a required column or an LFQ column for one of its samples.
    """
    fields, headers = delimited_fields(spark, path, "\t", 0)
    experiment = F.regexp_extract(F.col("_file"), r"([^/]+?)(\.[^./]*)?$", 1).alias(EXPERIMENT)
    out = []
    for header, names, example in header_layouts(headers):
        missing = [c for c in (ROW_ID, PROTEINS, PEPTIDES) if c not in names]
        if missing:
            raise ValueError(f"{example}: header lacks required columns {missing}")
        try:
            samples = discover_samples(names, MARKER_PREFIX, LFQ_PREFIX)
        except ValueError as err:
            raise ValueError(f"{example}: {err}") from err

        def typed(name):
            value = field(name, ("",))
            if name in FILE_TYPES:
                return value.try_cast(FILE_TYPES[name]).alias(name)
            if name.startswith(LFQ_PREFIX):
                return value.try_cast("double").alias(name)
            if name.startswith(MARKER_PREFIX):
                return value.try_cast("int").alias(name)
            return value

        rows = fields.where(F.col("_header") == header).select(
            experiment, *[typed(n) for n in names if n != EXPERIMENT], "_block", "_row"
        )
        out.append((rows, samples))
    return out


def protein_group_export_from_files(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Runs the export job on export files, numbering peptides in file order.

    Each header layout is written on its own; rows written are counted once at the end.
    """
    experiments = None
    for rows, samples in read_protein_group_files(spark, path):
        written = cut_lineage(
            write_export_tables(
                spark, rows, out_root, samples=samples, order_cols=("_block", "_row"), bucket=F.col("_o0")
            )
        )
        experiments = written if experiments is None else experiments.unionByName(written)
    if experiments is None:
        raise ValueError(f"no protein-group export files under {path}")
    return export_counts(experiments, read_export_tables(spark, out_root))


# ---------------------------------------------------------------------------- table readers


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_groups")


def peptide_nodes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return peptide_nodes(_groups(spark, data_dir))


def experiment_peptide_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_peptide_edges(_groups(spark, data_dir))


def inference_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference_edges(_groups(spark, data_dir))


def quantification_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantification_edges(_groups(spark, data_dir))


def protein_peptide_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_peptide_counts(_groups(spark, data_dir))


def shared_peptides_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_peptides(_groups(spark, data_dir))


def protein_sample_intensity_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_sample_intensity(_groups(spark, data_dir))


def experiment_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_summary(_groups(spark, data_dir))


def approx_distinct_peptides_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_peptides(_groups(spark, data_dir))


def peptide_experiment_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return peptide_experiment_counts(_groups(spark, data_dir))


def protein_group_checks_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_group_checks(_groups(spark, data_dir))


def approx_intensity_quantiles_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_intensity_quantiles(_groups(spark, data_dir))


def protein_group_export_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_group_export(spark, _groups(spark, data_dir), work_dir(spark, "protein_group_export"))
