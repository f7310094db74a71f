"""Property-graph operators over node and edge DataFrames.

A node table holds one row per key; an edge table one row per ``(src, dst)`` pair of a
typed relationship. Loads are insert-if-absent: the first listing of a key (in a stated
order) sets all properties, later listings and reloads change nothing. Edges are created
only between existing nodes; rows with a null or unknown endpoint create nothing and can
be inspected with :func:`dangling_edge_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omicsweave.functions.text import parse_decimal
from omicsweave.operators.tabular import first_row_per_key


@dataclass(frozen=True)
class NodeSpec:
    """How one node label is loaded from a file of text columns.

    ``key`` is the stored key name and ``key_sources`` the accepted file headers for it (the
    first present one is used). ``props`` maps stored property names to file columns;
    ``numeric`` lists stored properties parsed as numbers.
    """

    label: str
    key: str
    key_sources: tuple[str, ...]
    props: tuple[tuple[str, str], ...] = ()
    numeric: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *[name for name, _ in self.props]]


@dataclass(frozen=True)
class EdgeSpec:
    """How one relationship type is loaded: endpoint columns of the file and their labels.

    An edge is identified by its endpoints; ``extra_key`` names properties that are part
    of the identity too (for example a role, to keep both the reactant and the product
    edge of a metabolite on both sides of a reaction). Other ``props`` come from the
    first listing.
    """

    name: str
    rel_type: str
    src_label: str
    src_col: str
    dst_label: str
    dst_col: str
    props: tuple[str, ...] = ()
    extra_key: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.src_col, self.dst_col, *self.extra_key, *[p for p in self.props if p not in self.extra_key]]

    @property
    def identity(self) -> list[str]:
        return [self.src_col, self.dst_col, *self.extra_key]


def _key_source(spec: NodeSpec, columns: Sequence[str]) -> str:
    for name in spec.key_sources:
        if name in columns:
            return name
    raise ValueError(f"{spec.label}: none of the key headers {list(spec.key_sources)} is present")


def node_rows(spec: NodeSpec, rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Maps file columns to stored names; keeps the order columns for first-listing merges."""
    key_src = _key_source(spec, rows.columns)
    cols = [F.col(key_src).alias(spec.key)]
    for name, source in spec.props:
        value = F.col(source) if source in rows.columns else F.lit(None).cast("string")
        if name in spec.numeric:
            value = parse_decimal(value)
        cols.append(value.alias(name))
    return rows.select(*cols, *[F.col(c) for c in order_cols if c not in (key_src,)])


def node_keys(spec: NodeSpec, rows: DataFrame, on_null_key: str = "error") -> DataFrame:
    """The key column of a node file under its stored name, one row per listing.

    Enough for resolving edge endpoints: a semi-join needs no distinct keys, so the
    first-listing aggregate of the full node load is not computed for it.
    """
    keys = rows.select(F.col(_key_source(spec, rows.columns)).alias(spec.key))
    if on_null_key == "error":
        return fail_on_null_key(keys, spec.key, spec.label)
    return keys.where(F.col(spec.key).isNotNull())


def fail_on_null_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Makes evaluation fail when a key is null, instead of creating a node without identity."""
    return df.withColumn(
        key,
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"{label}: a node id is null"))).otherwise(F.col(key)),
    )


def merge_nodes(
    rows: DataFrame,
    key: str,
    props: Sequence[str],
    order_cols: Sequence[str],
    existing: DataFrame | None = None,
    on_null_key: str = "error",
    label: str = "node",
) -> DataFrame:
    """Insert-if-absent load of node rows keyed by ``key``.

    The first row per key in ``order_cols`` order sets every property, nulls included.
    With ``existing``, keys already present keep their properties and only new keys are
    added. ``on_null_key='error'`` fails the job on a null key, ``'drop'`` skips such rows.
    """
    if on_null_key == "error":
        rows = fail_on_null_key(rows, key, label)
    elif on_null_key == "drop":
        rows = rows.where(F.col(key).isNotNull())
    else:
        raise ValueError("on_null_key must be 'error' or 'drop'")
    first = first_row_per_key(rows, [key], order_cols, props)
    if existing is None:
        return first
    new = first.join(existing.select(key), key, "left_anti")
    return existing.select(key, *props).unionByName(new)


def node_ids(nodes: DataFrame, key: str, alias: str) -> DataFrame:
    return nodes.select(F.col(key).alias(alias)).distinct()


def counted_edge_rows(
    rows: DataFrame,
    src_col: str,
    dst_col: str,
    src_nodes: DataFrame,
    src_key: str,
    dst_nodes: DataFrame,
    dst_key: str,
) -> DataFrame:
    """Edge rows whose endpoints are both existing node keys (exact text; nulls never match).

    Two semi-joins against the node keys. Adaptive execution broadcasts a node side that
    measures small at run time and splits skewed partitions of a hub endpoint otherwise; for
    this the join on the target, where hubs stand, must not be the last shuffle.
    """
    with_dst = rows.join(dst_nodes.select(F.col(dst_key).alias(dst_col)), dst_col, "left_semi")
    return with_dst.join(src_nodes.select(F.col(src_key).alias(src_col)), src_col, "left_semi")


def merge_edges(
    rows: DataFrame,
    src_col: str,
    dst_col: str,
    props: Sequence[str],
    order_cols: Sequence[str],
    src_nodes: DataFrame,
    src_key: str,
    dst_nodes: DataFrame,
    dst_key: str,
    existing: DataFrame | None = None,
    extra_key: Sequence[str] = (),
) -> DataFrame:
    """Insert-if-absent load of edges keyed by ``(src_col, dst_col, *extra_key)``.

    Other properties are not part of the identity: the edge's first counted row in
    ``order_cols`` order sets them. With ``existing``, present edges are kept unchanged.
    All rows of an edge share its endpoints, so they are reduced to one before these are
    looked up.
    """
    identity = [src_col, dst_col, *extra_key]
    others = [p for p in props if p not in extra_key]
    first = first_row_per_key(rows, identity, order_cols, others) if others else rows.select(*identity).distinct()
    edges = counted_edge_rows(first, src_col, dst_col, src_nodes, src_key, dst_nodes, dst_key).select(*identity, *others)
    if existing is None:
        return edges
    new = edges.join(existing.select(*identity), identity, "left_anti")
    return existing.select(*identity, *others).unionByName(new)


def dangling_edge_rows(
    rows: DataFrame,
    src_col: str,
    dst_col: str,
    src_nodes: DataFrame,
    src_key: str,
    dst_nodes: DataFrame,
    dst_key: str,
) -> DataFrame:
    """Edge rows that create no edge, flagged with ``source_missing`` and ``target_missing``.

    An endpoint is missing when null or not equal to a key of its node table.
    """
    src_ids = node_ids(src_nodes, src_key, "_src_id").withColumn("_src_found", F.lit(True))
    dst_ids = node_ids(dst_nodes, dst_key, "_dst_id").withColumn("_dst_found", F.lit(True))
    flagged = (
        rows.join(src_ids, F.col(src_col) == F.col("_src_id"), "left")
        .join(dst_ids, F.col(dst_col) == F.col("_dst_id"), "left")
        .withColumn("source_missing", F.col("_src_found").isNull())
        .withColumn("target_missing", F.col("_dst_found").isNull())
    )
    return flagged.where(F.col("source_missing") | F.col("target_missing")).drop(
        "_src_id", "_src_found", "_dst_id", "_dst_found"
    )


def lookup_nodes(nodes: DataFrame, prop: str, values: DataFrame | Sequence[str]) -> DataFrame:
    """Nodes whose ``prop`` equals one of ``values``: a literal list or a one-column table."""
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[0]).alias(prop)).distinct()
        return nodes.join(wanted, prop, "left_semi")
    return nodes.where(F.col(prop).isin(list(values)))


@dataclass(frozen=True)
class Hop:
    """One step of a path: follow ``edges`` from column ``from_col`` to ``to_col``."""

    edges: DataFrame
    from_col: str
    to_col: str


def edges_on_paths(start: DataFrame, start_col: str, hops: Sequence[Hop], end: DataFrame | None = None) -> list[DataFrame]:
    """Per hop, its edges that lie on a whole path from an id of ``start`` to one of ``end``.

    Semi-joins only, from the start to the end and back, so no path is listed: a hub costs
    as much as it has edges, however many paths run through it. ``end`` holds ids under the
    last hop's ``to_col``; without it every end will do.
    """
    reached, found = start.select(start_col), []
    for hop in hops:
        edges = hop.edges.join(reached.toDF(hop.from_col), hop.from_col, "left_semi")
        found.append(edges)
        reached = edges.select(hop.to_col)
    for i in reversed(range(len(hops))):
        if end is not None:
            found[i] = found[i].join(end.toDF(hops[i].to_col), hops[i].to_col, "left_semi")
        end = found[i].select(hops[i].from_col)
    return found


def match_path(start: DataFrame, start_col: str, hops: Sequence[Hop], end: DataFrame | None = None) -> DataFrame:
    """Fixed-length typed traversal: one inner join per hop over the edges that lie on whole paths.

    ``start`` holds the start ids in ``start_col``; the result has the start column plus
    the ``to_col`` of every hop, one row per path.
    """
    out = start.select(start_col)
    current = start_col
    columns = [start_col]
    for hop, edges in zip(hops, edges_on_paths(start, start_col, hops, end)):
        out = out.join(edges.select(F.col(hop.from_col).alias(current), F.col(hop.to_col)), current, "inner")
        current = hop.to_col
        columns.append(current)
    return out.select(*columns)
