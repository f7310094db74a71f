"""Protein-group exports under the instrument's own headers, turned into CSV tables for graph import.

Every file names its own samples in its header, so no two files need the same columns. A
row carries its samples as a list, read through its own file's header: one pass reads any
number of layouts, and the tables follow from the rows whatever their samples are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.functions.text import normalize_missing
from omicsweave.operators.tabular import split_explode
from omicsweave.plans.proteomics import (
    EXPERIMENT,
    EXPORT_SCHEMAS,
    PEPTIDES,
    PROTEINS,
    ROW_ID,
    experiment_peptide_edges,
    inference_edges,
    peptide_nodes,
)
from omicsweave.session import cut_lineage
from omicsweave.sources.csv import read_csv_text, write_csv
from omicsweave.sources.delimited import check_headers, delimited_fields, field

# Headers of the two list columns, and what stands before a sample's name in its two headers.
HEADERS = {PROTEINS: "Protein IDs", PEPTIDES: "Peptide sequences"}
SAMPLE_PREFIX, INTENSITY_PREFIX = "Peptides ", "LFQ intensity "


def samples_of(names: Column) -> Column:
    """Samples named by the headers ``names``."""
    marked = F.filter(names, lambda name: name.startswith(SAMPLE_PREFIX))
    return F.transform(marked, lambda name: F.substring(name, len(SAMPLE_PREFIX) + 1, 1 << 30))


def needed_headers(names: Column) -> Column:
    """The two list columns and an intensity for each sample."""
    return F.concat(F.array(*map(F.lit, HEADERS.values())), F.transform(samples_of(names), lambda s: F.concat(F.lit(INTENSITY_PREFIX), s)))


def read_instrument_groups(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all tab-separated exports under ``path``; a file's name is its experiment's id.

    Besides the two list columns a row has ``measures``, an intensity per sample of its file,
    and ``_block`` and ``id``, which give file order. Missing-value tokens read as null.
    """
    fields, headers = delimited_fields(spark, path)
    check_headers(headers, needed_headers)

    def measure(sample: Column) -> Column:
        intensity = normalize_missing(F.col("_fields")[F.concat(F.lit(INTENSITY_PREFIX), sample)]).try_cast("double")
        return F.struct(sample.alias("sample_name"), intensity.alias("lfq_intensity"))

    return fields.select(
        F.regexp_extract("_file", r"([^/]+?)(\.[^./]*)?$", 1).alias(EXPERIMENT),
        F.col("_row").alias(ROW_ID),
        "_block",
        *[field(header).alias(name) for name, header in HEADERS.items()],
        F.transform(samples_of(F.map_keys("_fields")), measure).alias("measures"),
    )


def instrument_group_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The four tables for graph import; an intensity of 0 gives no edge, a missing one does."""
    measured = rows.select(EXPERIMENT, PROTEINS, F.inline("measures")).where(~F.col("lfq_intensity").eqNullSafe(0))
    quantified = split_explode(measured, PROTEINS, "uniprot_id", keep=[EXPERIMENT, "lfq_intensity", "sample_name"])
    return {
        "peptide_nodes": peptide_nodes(rows, ("_block", ROW_ID), F.col("_o0")),
        "experiment_peptide": experiment_peptide_edges(rows),
        "inference": inference_edges(rows),
        "quantification": quantified.select(EXPERIMENT, "uniprot_id", "lfq_intensity", "sample_name"),
    }


def export_instrument_groups(spark: SparkSession, path: str, folder: str) -> dict[str, DataFrame]:
    """Writes the four tables of all exports under ``path`` as headered CSV and returns them as read back."""
    rows = cut_lineage(read_instrument_groups(spark, path))
    out = {}
    for name, table in instrument_group_tables(rows).items():
        write_csv(table, f"{folder}/{name}")
        text = read_csv_text(spark, f"{folder}/{name}")
        types = [column.rsplit(" ", 1) for column in EXPORT_SCHEMAS[name].split(", ")]
        out[name] = text.select(*[F.col(column).cast(kind).alias(column) for column, kind in types])
    return out
