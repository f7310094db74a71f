"""Reshaping, ordering and ranking operators over plain DataFrames.

Every operator is a composition of native Spark expressions, so it stays inside
whole-stage code generation and scales with partitions. Operators that need an order
inside a group (first occurrence, dense ids, average ranks) never sort a whole group
in one task: they aggregate per key with map-side combining, or split the order into
fixed-width buckets whose counts are summed in a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omicsweave.functions.text import split_tokens


def split_explode(
    df: DataFrame,
    col: str,
    out_col: str,
    sep: str = ";",
    pos_col: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per token of a ``sep``-separated list cell, with its position.

    Tokens are kept exactly (no trimming; empty and repeated tokens survive); a null cell
    gives no rows. ``keep`` selects the carried columns (all others are dropped first so
    the explode moves as little data as possible).
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != col]
    pos = pos_col or "_pos"
    exploded = df.select(*carried, F.posexplode(split_tokens(col, sep)).alias(pos, out_col))
    return exploded if pos_col else exploded.drop(pos)


def discover_samples(columns: Sequence[str], marker_prefix: str, value_prefix: str) -> list[str]:
    """Sample names are the header suffixes after ``marker_prefix``.

    Each sample must have a ``value_prefix + sample`` column; value columns without a
    marker partner are ignored. Raises before any row is read when a partner is missing.
    """
    present = set(columns)
    samples = [c[len(marker_prefix):] for c in columns if c.startswith(marker_prefix)]
    missing = [s for s in samples if value_prefix + s not in present]
    if missing:
        raise ValueError(f"missing measure columns for samples: {', '.join(value_prefix + s for s in missing)}")
    lowered = [s.lower() for s in samples]
    if len(set(lowered)) != len(lowered):
        raise ValueError("sample names differ only in case, which Spark cannot tell apart")
    return samples


def unpivot_samples(
    df: DataFrame,
    ids: Sequence[str],
    samples: Sequence[str],
    value_prefix: str,
    value_col: str,
    name_col: str,
) -> DataFrame:
    """Melt one measure column per sample into ``(ids..., name_col, value_col)`` rows.

    A single ``Expand``; null measures are kept as rows.
    """
    if not samples:
        return df.select(*ids, F.lit(None).cast("string").alias(name_col), F.lit(None).cast("double").alias(value_col)).limit(0)
    # Internal names keep header text (dots, spaces) out of column resolution.
    safe = [f"_s{i}" for i in range(len(samples))]
    wide = df.select(*ids, *[F.col(f"`{value_prefix}{s}`").cast("double").alias(n) for s, n in zip(samples, safe)])
    long = wide.unpivot(list(ids), safe, "_sample", value_col)
    names = F.create_map(*[F.lit(x) for pair in zip(safe, samples) for x in pair])
    return long.select(*ids, names[F.col("_sample")].alias(name_col), value_col)


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """The whole row (``value_cols``) of each key's first row in ``order_cols`` order.

    A later row never fills a null of the first one. Implemented as ``min`` over a struct
    led by the order columns: an aggregate with map-side partial results (sort-based,
    since the buffer holds text), so a key holding a large share of the rows still
    reduces to one row per map task. Null order values sort first.
    """
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(value_cols)]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(value_cols)])


def ordered_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    out_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Adds ``out_col``: the summed ``weight`` (default 1) of rows before each row in its group.

    With weight 1 and rows unique in ``order_cols`` this numbers each group 0..n-1 in order.
    ``bucket`` must never decrease along ``order_cols`` (for example an id divided by a
    fixed width). Rows are numbered inside ``(group, bucket)`` windows, and bucket totals
    are turned into offsets over the small per-bucket table, so no task has to hold a
    whole group however large it is.
    """
    w_col = weight if weight is not None else F.lit(1)
    staged = df.withColumn("_bucket", bucket).withColumn("_w", w_col)
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    totals = staged.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_total"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_w", "_local", "_offset"
    )


def rank_average(
    df: DataFrame,
    key: str,
    order_col: str,
    out_col: str,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Ascending rank of ``order_col`` among rows sharing ``key``; ties share their mean rank.

    Rows with a null key or order value get no rank and are dropped. Counts per
    ``(key, value)`` come from a partial aggregate; positions from :func:`ordered_position`
    over those counts, so a key holding many rows is never sorted row by row in one task.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    peers = valid.groupBy(key, order_col).agg(F.count("*").alias("_peers"))
    positioned = ordered_position(
        peers,
        [key],
        [order_col],
        F.floor(F.col(order_col) / F.lit(bucket_width)),
        "_before",
        weight=F.col("_peers"),
    )
    ranks = positioned.select(key, order_col, (F.col("_before") + (F.col("_peers") + 1) / 2.0).alias(out_col))
    return valid.join(ranks, [key, order_col], "inner")


def lowest_per_key(df: DataFrame, key: str, order_col: str, ties: str = "drop") -> DataFrame:
    """Keys with their lowest ``order_col`` value: ``(key, order_col)``.

    ``ties='drop'`` keeps a key only when that lowest value occurs once (its average rank
    is exactly 1); ``ties='first'`` keeps every key. Null keys and values are ignored.
    Pure partial aggregates: no window, no sort of a whole key.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    if ties == "first":
        return valid.groupBy(key).agg(F.min(order_col).alias(order_col))
    if ties != "drop":
        raise ValueError("ties must be 'drop' or 'first'")
    peers = valid.groupBy(key, order_col).agg(F.count("*").alias("n"))
    lowest = peers.groupBy(key).agg(F.min(F.struct(F.col(order_col).alias("v"), F.col("n").alias("n"))).alias("m"))
    return lowest.where(F.col("m.n") == 1).select(key, F.col("m.v").alias(order_col))


def union_tagged(frames: Sequence[tuple[DataFrame, str]], tag_col: str) -> DataFrame:
    """Tags each frame with a constant and stacks them by column name.

    Columns missing from a frame are null in its rows; nothing is deduplicated.
    """
    tagged = [df.withColumn(tag_col, F.lit(tag)) for df, tag in frames]
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies.

    Because copies agree on every column, ``distinct`` over the (already pruned) columns
    removes them: a hash aggregate with map-side combining and no aggregate buffers,
    where a per-key ``first`` would force sort-based aggregation of the wide rows.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"dedupe keys {missing} are not among the columns")
    return df.distinct()
