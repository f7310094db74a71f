"""Incremental annotation jobs on Structured Streaming.

Alignment exports arrive as files (rows of the ``ms_alignments`` layout) in a folder.
Each job is a restartable streaming query: progress and operator state live in its
checkpoint folder, so a stopped job resumes where it left off without losing or
repeating rows. Run with ``trigger(availableNow=True)`` to process what has arrived and
stop, or with a processing-time trigger to keep running.

A feature counts once however often it is delivered and however late: each micro-batch is
compared with the stored features of its own source files, so no state expires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from omicsweave.plans.annotations import ANNOTATION_COLUMNS, combined_annotations, confident_annotations
from omicsweave.streaming.batch_output import earlier_batches, write_batch_once

FEATURE_KEY = ("source_file", "alignment_id")

def _stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(
    rows: DataFrame, sink: str, checkpoint: str, extra: tuple[str, ...], finish: Callable[[DataFrame], DataFrame], available_now: bool
) -> StreamingQuery:
    """Writes what ``finish`` makes of the confident features that no earlier batch has stored."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        features = confident_annotations(batch, extra=extra)
        schema = StructType([features.schema[name] for name in FEATURE_KEY])
        files = features.select("source_file").distinct()
        known = earlier_batches(batch.sparkSession, sink, schema, batch_id).join(files, "source_file", "left_semi")
        new = features.join(known.distinct(), list(FEATURE_KEY), "left_anti")
        write_batch_once(finish(new), f"{sink}/batch={batch_id:012d}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_annotation_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookup: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Adds combined annotations (confident features left-joined to compound ids) to ``sink``.

    :func:`read_annotations` reads them.
    """

    def annotate(features: DataFrame) -> DataFrame:
        return combined_annotations(features, lookup).select(*ANNOTATION_COLUMNS, "matched_inchikey", "chebi_id")

    return _start(_stream(spark, source, schema, max_files), sink, checkpoint, (), annotate, available_now)


def read_annotations(spark: SparkSession, sink: str) -> DataFrame:
    """All annotations written so far."""
    return spark.read.parquet(sink).drop("batch")


def start_daily_counts_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stores each confident feature once with its acquisition day; :func:`read_daily_counts` counts them."""

    def dated(features: DataFrame) -> DataFrame:
        return features.select(*FEATURE_KEY, "ion_mode", F.to_date("acquired_at").alias("acquired_day"))

    return _start(_stream(spark, source, schema, max_files), sink, checkpoint, ("acquired_at",), dated, available_now)


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Confident features per acquisition day and ion mode, late exports included."""
    counts = spark.read.parquet(sink).groupBy("acquired_day", "ion_mode").agg(F.count("*").alias("n_features"))
    return counts.select("acquired_day", "ion_mode", "n_features")
