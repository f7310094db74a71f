"""Loading a property graph from node and edge files, driven by declarative specs.

Shared by the reaction graph and the metabolite graph. A load takes one DataFrame per
file (all columns text, plus the columns that give file order) and produces one node
table per label and one edge table per relationship spec. A build writes them through a
:class:`~omicsweave.sources.graph_store.GraphStore`: node tables first, then edge tables
resolved against the stored nodes, then the rows that created no edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omicsweave.operators.graph import (
    EdgeSpec,
    NodeSpec,
    dangling_edge_rows,
    merge_edges,
    merge_nodes,
    node_keys,
    node_rows,
)
from omicsweave.sources.graph_store import GraphStore

DROPPED = "DROPPED"


@dataclass(frozen=True)
class FileRows:
    """Rows of one input file and the columns that give its file order."""

    rows: DataFrame
    order_cols: tuple[str, ...]


class LazyTables(Mapping):
    """Named DataFrames built on first access and kept.

    A query that touches two tables of a graph then only reads and plans those two.
    """

    def __init__(self, builders: Mapping[str, Callable[[], object]]):
        self._builders = dict(builders)
        self._built: dict[str, object] = {}

    def __getitem__(self, name: str):
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def load_nodes(spec: NodeSpec, source: FileRows, existing: DataFrame | None = None) -> DataFrame:
    prepared = node_rows(spec, source.rows, source.order_cols)
    props = [name for name, _ in spec.props]
    return merge_nodes(prepared, spec.key, props, source.order_cols, existing=existing, label=spec.label)


def load_edges(
    spec: EdgeSpec,
    source: FileRows,
    nodes: Mapping[str, DataFrame],
    node_specs: Mapping[str, NodeSpec],
    existing: DataFrame | None = None,
) -> DataFrame:
    rows = source.rows.select(*spec.columns, *[c for c in source.order_cols if c not in spec.columns])
    return merge_edges(
        rows,
        spec.src_col,
        spec.dst_col,
        list(spec.props),
        source.order_cols,
        nodes[spec.src_label],
        node_specs[spec.src_label].key,
        nodes[spec.dst_label],
        node_specs[spec.dst_label].key,
        existing=existing,
        extra_key=spec.extra_key,
    )


def dropped_rows(
    spec: EdgeSpec,
    source: FileRows,
    nodes: Mapping[str, DataFrame],
    node_specs: Mapping[str, NodeSpec],
    line_col: str,
    line_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Rows of one edge file that create no edge: ``edge_type, line_no, source_id, target_id``
    and the two missing flags.

    ``line_key`` makes ``line_no`` from ``line_col`` for these rows only, so that all others
    are joined with a short value.
    """
    rows = source.rows.select(spec.src_col, spec.dst_col, line_col)
    flagged = dangling_edge_rows(
        rows,
        spec.src_col,
        spec.dst_col,
        nodes[spec.src_label],
        node_specs[spec.src_label].key,
        nodes[spec.dst_label],
        node_specs[spec.dst_label].key,
    )
    line = F.col(line_col) if line_key is None else line_key(F.col(line_col))
    return flagged.select(
        F.lit(spec.name).alias("edge_type"),
        line.alias("line_no"),
        F.col(spec.src_col).alias("source_id"),
        F.col(spec.dst_col).alias("target_id"),
        "source_missing",
        "target_missing",
    )


def load_graph(
    node_specs: Sequence[NodeSpec],
    edge_specs: Sequence[EdgeSpec],
    files: Mapping[str, FileRows],
) -> Mapping[str, DataFrame]:
    """Lazily loaded graph: node tables by label, edge tables by edge spec name.

    Edges are resolved against the node files' key columns directly.
    """
    by_label = {s.label: s for s in node_specs}
    keys = LazyTables({s.label: (lambda s=s: node_keys(s, files[s.label].rows)) for s in node_specs})
    builders: dict[str, Callable[[], DataFrame]] = {
        s.label: (lambda s=s: load_nodes(s, files[s.label])) for s in node_specs
    }
    for spec in edge_specs:
        builders[spec.name] = lambda spec=spec: load_edges(spec, files[spec.name], keys, by_label)
    return LazyTables(builders)


def check_node_keys(node_specs: Sequence[NodeSpec], files: Mapping[str, FileRows]) -> None:
    """Fails before anything is written when any node file holds a null key.

    One pass over the key columns of all node files; the null test reaches the scan.
    """
    probes = []
    for spec in node_specs:
        rows = files[spec.label].rows
        key_src = next(k for k in spec.key_sources if k in rows.columns)
        probes.append(rows.where(F.col(key_src).isNull()).select(F.lit(spec.label).alias("label")))
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    bad = union.limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0]['label']}: a node id is null; nothing was written")


def content_id(files: Mapping[str, FileRows]) -> str:
    """An id for a delivery without a name: a key of all its rows, in whatever order they come.

    The columns that only give file order do not count, so the same files read by other tasks
    have the same id.
    """
    sums = None
    for name in sorted(files):
        rows, order_cols = files[name].rows, files[name].order_cols
        content = [F.col(f"`{c}`") for c in sorted(rows.columns) if c not in order_cols and not c.startswith("_")]
        key = F.xxhash64(F.lit(name), *[F.coalesce(c.cast("string"), F.lit("\0")) for c in content]).cast("decimal(20,0)")
        of_file = rows.agg(F.lit(name).alias("name"), F.count("*").alias("n"), F.sum(key).alias("key"))
        sums = of_file if sums is None else sums.unionByName(of_file)
    found = sorted(tuple(map(str, row)) for row in sums.collect())
    return hashlib.sha256(repr(found).encode()).hexdigest()[:24]


def merge_into_store(
    store: GraphStore,
    node_specs: Sequence[NodeSpec],
    edge_specs: Sequence[EdgeSpec],
    files: Mapping[str, FileRows],
    line_col: str | None = None,
    delivery: str | None = None,
    line_keys: Mapping[str, Callable[[Column], Column]] | None = None,
) -> None:
    """Insert-if-absent merge of one delivery of files into the stored graph.

    Node tables are merged first; edges are then resolved against all stored nodes, so rows
    of this delivery may attach to nodes of earlier ones. Only new nodes and edges are
    written. With ``line_col``, rows that create no edge are kept in the ``DROPPED`` table
    with their ``delivery``; later deliveries do not retry them.

    A finished ``delivery`` merged again changes nothing, a stopped one is resumed. Without
    an id, deliveries are told apart by their content, which reads the files once more.
    """
    delivery = delivery or content_id(files)
    if store.has_delivery(delivery):
        return
    check_node_keys(node_specs, files)
    entry = store.new_entry(delivery)
    by_label = {s.label: s for s in node_specs}

    for spec in node_specs:
        store.add_new(spec.label, entry, load_nodes(spec, files[spec.label]), [spec.key])
    nodes = {s.label: store.read(s.label, entry) for s in node_specs}
    dropped = None
    for spec in edge_specs:
        store.add_new(spec.name, entry, load_edges(spec, files[spec.name], nodes, by_label), spec.identity)
        if line_col is not None:
            part = dropped_rows(spec, files[spec.name], nodes, by_label, line_col, (line_keys or {}).get(spec.name))
            dropped = part if dropped is None else dropped.unionByName(part)
    if dropped is not None:
        store.add(DROPPED, entry, dropped.withColumn("delivery", F.lit(delivery)))
    store.finish(entry)


def table_counts(store: GraphStore, names: Sequence[str]) -> DataFrame:
    """``(output, row_count)`` for the stored tables."""
    parts = [
        store.read(name).groupBy().count().select(F.lit(name).alias("output"), F.col("count").cast("long").alias("row_count"))
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
