"""Upserting reaction-metabolite edge rows into the CONTAINS table as they arrive.

Node tables are loaded first and stay fixed. Each micro-batch resolves its rows against
the node ids, keeps per pair the row with the smallest ``line_no``, and writes those
candidates, and the rows with a missing endpoint, into folders named by batch id
(written once, so replays never duplicate). The edge table is
the per-pair minimum over all batches: a row arriving late with a smaller ``line_no``
replaces the role of its pair, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from omicsweave.operators.graph import counted_edge_rows, dangling_edge_rows
from omicsweave.operators.tabular import first_row_per_key
from omicsweave.session import cut_lineage
from omicsweave.streaming.batch_output import write_batch_once

PAIR = ["reaction_id", "metabolite_id"]


def start_contains_merge_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    reactions: DataFrame,
    metabolites: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams ``reaction_id, metabolite_id, role, line_no`` rows into the edge log at ``sink``."""
    reaction_ids = cut_lineage(reactions.select("reactionID").distinct())
    metabolite_ids = cut_lineage(metabolites.select("metaboliteID").distinct())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*PAIR, "role", "line_no")
        counted = counted_edge_rows(rows, *PAIR, reaction_ids, "reactionID", metabolite_ids, "metaboliteID")
        first = first_row_per_key(counted, PAIR, ["line_no"], ["line_no", "role"])
        write_batch_once(first, f"{sink}/edges/batch={batch_id:012d}")
        dropped = dangling_edge_rows(rows, *PAIR, reaction_ids, "reactionID", metabolite_ids, "metaboliteID")
        write_batch_once(dropped, f"{sink}/dropped/batch={batch_id:012d}")

    stream = spark.readStream.schema(schema).parquet(source)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_contains_edges(spark: SparkSession, sink: str) -> DataFrame:
    """The edge table: one row per pair, role of the pair's smallest ``line_no`` seen so far."""
    candidates = spark.read.parquet(f"{sink}/edges")
    return first_row_per_key(candidates, PAIR, ["line_no"], ["role"])


def read_dropped_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Rows that created no edge, with ``source_missing`` and ``target_missing``."""
    return spark.read.parquet(f"{sink}/dropped").drop("batch")
