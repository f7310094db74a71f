"""Maintaining the protein-group export tables while export rows are delivered.

Rows arrive in any order and may be delivered again. The stream remembers the ids of the
rows it has seen, so each row passes once, and appends what that row contributes to the
tables: a batch costs as much as it holds, whatever is stored.

A peptide's id is its place in ascending order of source rows, which a late row can shift
for all that follow. What is stored is therefore where each row lists a peptide; ids are
given when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from omicsweave.functions.text import split_tokens
from omicsweave.plans import proteomics as pg

# What a source row can contribute: itself, a listed peptide, an inference and a quantification edge.
ENTRY = "output string, peptide_sequence string, pos int, sample_name string, lfq_intensity double"
STORED = f"{pg.EXPERIMENT} string, {pg.ROW_ID} long, uniprot_id string, {ENTRY}"


def _entry(output: str, **values: Column) -> Column:
    fields = [field.split() for field in ENTRY.split(", ")]
    values["output"] = F.lit(output)
    return F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def row_entries(rows: DataFrame, samples: list[str]) -> DataFrame:
    """All that source rows contribute to the tables, in the columns of ``STORED``.

    Narrow: each row is taken apart by protein first, then by peptide and sample.
    """
    peptides = F.coalesce(split_tokens(pg.PEPTIDES), F.array().cast("array<string>"))
    listed = F.transform(peptides, lambda peptide, pos: _entry("peptide", peptide_sequence=peptide, pos=pos))
    inferred = F.transform(peptides, lambda peptide: _entry("inference", peptide_sequence=peptide))
    measures = [(F.lit(s), F.col(f"`{pg.LFQ_PREFIX}{s}`").cast("double")) for s in samples]
    measured = [_entry("quantification", sample_name=name, lfq_intensity=value) for name, value in measures]
    quantified = F.filter(F.array(*measured), lambda entry: ~entry["lfq_intensity"].eqNullSafe(0)) if samples else F.array()
    # A null stands for the row itself, before its proteins.
    proteins = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(split_tokens(pg.PROTEINS), F.array().cast("array<string>")))
    by_protein = rows.withColumn("uniprot_id", F.explode(proteins))
    own = F.concat(F.array(_entry("source_row")), listed)
    entries = F.when(F.col("uniprot_id").isNull(), own).otherwise(F.concat(inferred, quantified))
    return by_protein.select(pg.EXPERIMENT, pg.ROW_ID, "uniprot_id", F.inline(entries))


def start_export_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams protein-group rows from ``source``; the tables live under ``root``.

    The ids of seen rows are kept as streaming state in ``checkpoint``.
    """
    samples = pg.discover_samples(schema.fieldNames(), pg.MARKER_PREFIX, pg.LFQ_PREFIX)
    needed = [pg.EXPERIMENT, pg.ROW_ID, pg.PROTEINS, pg.PEPTIDES, *[f"`{pg.LFQ_PREFIX}{s}`" for s in samples]]
    rows = spark.readStream.schema(schema).parquet(source).select(*needed).dropDuplicates([pg.EXPERIMENT, pg.ROW_ID])
    writer = row_entries(rows, samples).writeStream.partitionBy("output").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.format("parquet").start(root)


def read_stream_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four export tables as of now, by name."""
    stored = spark.read.schema(STORED).parquet(root)
    peptides = stored.where("output = 'peptide'")
    return {
        "peptide_nodes": pg.number_peptides(peptides),
        "experiment_peptide": peptides.select("peptide_sequence", pg.EXPERIMENT).distinct(),
        "inference": stored.where("output = 'inference'").select(pg.EXPERIMENT, "uniprot_id", "peptide_sequence"),
        "quantification": stored.where("output = 'quantification'").select(pg.EXPERIMENT, "uniprot_id", "lfq_intensity", "sample_name"),
    }


def read_export_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(experiment_id, output, row_count)`` over the maintained tables."""
    rows = spark.read.schema(STORED).parquet(root).where("output = 'source_row'")
    return pg.export_counts(rows, read_stream_tables(spark, root))
