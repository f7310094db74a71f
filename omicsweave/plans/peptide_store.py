"""Peptide nodes kept across deliveries with ids that never change.

A delivery adds the sequences that its experiments have not stored yet and continues each
experiment's numbering, in the order in which they first appear in the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omicsweave.operators.tabular import ordered_position
from omicsweave.plans.graph_load import FileRows, content_id
from omicsweave.plans.proteomics import EXPERIMENT, PEPTIDES, ROW_ID, peptide_nodes
from omicsweave.sources.graph_store import GraphStore

TABLE = "Peptide"
# Peptides numbered together by one task.
ID_BUCKET = 1 << 16


def new_peptides(nodes: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``nodes`` of a delivery that are not ``stored``, numbered after each experiment's largest id."""
    added = nodes.join(stored.select(EXPERIMENT, "peptide_sequence"), [EXPERIMENT, "peptide_sequence"], "left_anti")
    placed = ordered_position(added, [EXPERIMENT], ["peptide_id"], F.floor(F.col("peptide_id") / ID_BUCKET), "place")
    following = stored.groupBy(EXPERIMENT).agg((F.max("peptide_id") + 1).alias("next_id"))
    return placed.join(following, EXPERIMENT, "left").select(
        EXPERIMENT, (F.coalesce("next_id", F.lit(0)) + F.col("place")).cast("long").alias("peptide_id"), "peptide_sequence"
    )


def merge_peptides(store: GraphStore, groups: DataFrame, delivery: str | None = None) -> DataFrame:
    """Merges one delivery of protein-group rows into the stored peptide nodes and returns them all.

    Stored ids stay; each experiment's ids run from 0 without gaps. A finished ``delivery``
    merged again changes nothing, a stopped one is resumed; without an id, deliveries are
    told apart by their content. The order of the rows makes no difference.
    """
    rows = groups.select(EXPERIMENT, ROW_ID, PEPTIDES)
    delivery = delivery or content_id({TABLE: FileRows(rows, ())})
    if not store.has_delivery(delivery):
        entry = store.new_entry(delivery)
        nodes = peptide_nodes(rows)
        store.add(TABLE, entry, new_peptides(nodes, store.read(TABLE)) if store.has(TABLE) else nodes)
        store.finish(entry)
    return store.read(TABLE)
