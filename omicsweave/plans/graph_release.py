"""Bringing a stored graph up to a new full release of its files, with a report of what changed.

A release states the whole graph, other than a delivery, which only adds to it: what it lacks
is withdrawn, and its properties replace the stored ones. Each release is stored beside the
earlier ones, so readers see one or the other and never a mixture.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omicsweave.operators.graph import EdgeSpec, NodeSpec
from omicsweave.plans.graph_load import FileRows, check_node_keys, content_id, load_edges, load_nodes
from omicsweave.sources.graph_store import GraphStore

CHANGES = "CHANGES"


def read_release(store: GraphStore, table: str) -> DataFrame:
    """``table`` as the latest finished release states it."""
    return store.spark.read.parquet(store.part(table, store.deliveries()[-1]))


def table_changes(name: str, key: Sequence[str], before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``element, source_id, target_id, change`` for each row that was ``added``, ``removed`` or ``changed``.

    Rows are paired by ``key``, one or two columns; a node has the empty text as ``target_id``.
    Missing values equal each other, and so do NaN.
    """
    ids = [F.col(key[0]).alias("source_id"), (F.col(key[1]) if len(key) > 1 else F.lit("")).alias("target_id")]
    props = F.struct(F.lit(name).alias("element"), *[c for c in after.columns if c not in key])
    new = after.select(*ids, props.alias("new"))
    old = (after.limit(0) if before is None else before).select(*ids, props.alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    paired = old.join(new, ["source_id", "target_id"], "full").withColumn("change", change)
    return paired.where("change IS NOT NULL").select(F.lit(name).alias("element"), "source_id", "target_id", "change")


def apply_release(
    store: GraphStore,
    node_specs: Sequence[NodeSpec],
    edge_specs: Sequence[EdgeSpec],
    files: Mapping[str, FileRows],
    release: str | None = None,
) -> DataFrame:
    """Makes the stored graph equal to a fresh load of ``files`` and returns what that changed.

    Node tables are written before edge tables, and the release becomes current once all are
    complete. The current release applied again changes nothing and returns its changes once
    more; a stopped one is resumed; an earlier one can be applied anew to go back to it.
    Without an id, releases are told apart by their content. The store holds releases only.
    """
    release = release or content_id(files)
    done = store.deliveries()
    if done and done[-1].partition("-")[2] == release:
        return read_release(store, CHANGES)
    check_node_keys(node_specs, files)
    entry = store.new_entry(release)
    by_label = {s.label: s for s in node_specs}
    nodes: dict[str, DataFrame] = {}
    changes = []

    def write(name: str, key: Sequence[str], rows: DataFrame) -> DataFrame:
        store.add(name, entry, rows)
        written = store.spark.read.parquet(store.part(name, entry))
        changes.append(table_changes(name, key, read_release(store, name) if done else None, written))
        return written

    for spec in node_specs:
        nodes[spec.label] = write(spec.label, [spec.key], load_nodes(spec, files[spec.label]))
    for spec in edge_specs:
        write(spec.name, [spec.src_col, spec.dst_col], load_edges(spec, files[spec.name], nodes, by_label))
    store.add(CHANGES, entry, reduce(DataFrame.unionByName, changes))
    store.finish(entry)
    return read_release(store, CHANGES)
