"""Packing of tokenised documents into sequences of fixed length by linear grouping.

Only the histogram of piece lengths is packed, which has at most one entry per length up to
the sequence length, however many documents there are:

1. long lengths are sorted and cut into groups of equal cardinality, each rounded up to its
   longest length, which leaves few sizes;
2. the best mix of configurations of these sizes (what one sequence holds) is found by
   linear programming with column generation;
3. the rounded sizes are substituted by the actual lengths of their group;
4. what is left, short lengths above all, goes to the fullest sequence with room for it.
   Sequences that step 3 left too empty are dissolved for this.

The result is a plan of runs: so many sequences that hold the same lengths in the same
order. Pieces then take their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize
from omicsweave.llm.token_ids import read_tokenizer, text_slices, worker_encoder
from omicsweave.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

# A run: number of sequences, lengths that each of them holds.
Run = tuple[int, tuple[int, ...]]


def document_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenises texts, ends each with ``end_id`` and cuts those longer than ``capacity`` ids.

    Only the last piece of a document may be shorter than ``capacity`` then. ``task`` and
    ``task_rank`` number the pieces of equal length that one task wrote.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id")
            for a, b in text_slices(texts):
                ids, ends = encoder.encode(texts[a:b], end_id)
                sizes = np.diff(ends, prepend=0)
                n_pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(b - a), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                begin = (ends - sizes)[doc] + start
                checks = [zlib.crc32(ids[i : i + n].astype("<u4").tobytes()) for i, n in zip(begin, length)]
                # Rank among the pieces of equal length: places in a stable sort by length.
                order = np.argsort(length, kind="stable")
                values, first, counts = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(first, counts) + seen[length[order]]
                seen[values] += counts
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": doc_ids.slice(a, b - a).take(pa.array(doc)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": start,
                        "length": length,
                        "ids_crc32": pa.array(checks, pa.int64()),
                        "task": pa.array(np.full(len(doc), task), pa.int32()),
                        "task_rank": rank,
                    }
                )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(cut, PIECES)


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size stands in the most valuable sequence."""
    best = np.zeros(capacity + 1)
    steps = []
    for _ in range(capacity // int(sizes.min())):
        new, choice = best.copy(), np.full(capacity + 1, -1)
        for i in np.flatnonzero(values > 0):
            with_size = best[: capacity + 1 - sizes[i]] + values[i]
            better = with_size > new[sizes[i] :] + 1e-12
            new[sizes[i] :][better] = with_size[better]
            choice[sizes[i] :][better] = i
        if (choice < 0).all():
            break
        best = new
        steps.append(choice)
    counts, room = np.zeros(len(sizes)), capacity
    for choice in reversed(steps):
        if choice[room] >= 0:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return counts


def mix_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, max_steps: int = 2000) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of sequences per configuration, rounded down from the linear optimum."""
    basis = np.diag(capacity // sizes).astype(float)
    amounts = demand / np.diag(basis)
    for _ in range(max_steps):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_configuration(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        leaves = int(np.argmin(ratios))
        amounts = np.maximum(amounts - ratios[leaves] * change, 0)
        amounts[leaves] = ratios[leaves]
        basis[:, leaves] = column
    return [(int(n + 1e-6), basis[:, i].astype(int)) for i, n in enumerate(amounts) if n + 1e-6 >= 1]


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 60, short: float = 1 / 8) -> list[Run]:
    """Packs ``{length: number of pieces}`` into runs of sequences of at most ``capacity``."""
    left = {length: n for length, n in sorted(histogram.items(), reverse=True) if n > 0}
    runs: list[Run] = [(left.pop(capacity), (capacity,))] if capacity in left else []
    long = {length: n for length, n in left.items() if length > capacity * short}
    if long:
        # Groups of equal cardinality, longest first; a common length may fill several of them.
        share = -(-sum(long.values()) // groups)
        members: dict[int, list[list[int]]] = {}
        size, room = 0, 0
        for length, n in long.items():
            while n:
                if not room:
                    size, room = length, share
                    members.setdefault(size, [])
                took = min(n, room)
                members[size].append([length, took])
                n, room = n - took, room - took
        sizes = np.array(list(members))
        demand = np.array([sum(n for _, n in found) for found in members.values()])
        for times, counts in mix_configurations(sizes, demand, capacity):
            slots = [(members[sizes[i]], int(counts[i])) for i in np.flatnonzero(counts)]
            while times and all(found for found, _ in slots):
                same = min(times, *(found[0][1] // n for found, n in slots))
                held = []
                for found, n in slots:
                    for _ in range(1 if same else n):
                        if not found:
                            break
                        taken = same * n if same else 1
                        held += [found[0][0]] * (n if same else 1)
                        left[found[0][0]] -= taken
                        found[0][1] -= taken
                        if not found[0][1]:
                            found.pop(0)
                runs.append((same or 1, tuple(held)))
                times -= same or 1
    # Sequences that the actual lengths leave emptier than a limit are dissolved and their
    # pieces fitted again with the short ones; the limit that needs fewest sequences wins.
    plans = [refit(runs, left, capacity, limit) for limit in (0, 0.97, 0.98, 0.99, 0.995, 0.999)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def refit(runs: list[Run], left: dict[int, int], capacity: int, limit: float) -> list[Run]:
    """Keeps sequences filled to ``limit`` and best-fits all other lengths around them."""
    kept, rest = [], defaultdict(int, left)
    for times, held in runs:
        if sum(held) >= capacity * limit:
            kept.append((times, held))
        else:
            for length in held:
                rest[length] += times
    return fill_rooms(kept, rest, capacity)


def fill_rooms(runs: list[Run], left: dict[int, int], capacity: int) -> list[Run]:
    """Puts the lengths ``left``, longest first, where least room remains, else in new sequences."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for times, held in runs:
        by_room[capacity - sum(held)].append((times, held))
    rooms = sorted(by_room)

    def put(room: int, times: int, held: tuple[int, ...]) -> None:
        if times:
            if not by_room[room]:
                bisect.insort(rooms, room)
            by_room[room].append((times, held))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            place = bisect.bisect_left(rooms, length)
            if place < len(rooms):
                room = rooms[place]
                times, held = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(place)
            else:
                room, times, held = capacity, -(-n // (capacity // length)), ()
            each = room // length
            full = min(times, n // each)
            put(room - each * length, full, held + (length,) * each)
            n -= full * each
            times -= full
            if times and 0 < n < each:
                put(room - n * length, 1, held + (length,) * n)
                n, times = 0, times - 1
            if held:
                put(room, times, held)
    return [run for found in by_room.values() for run in found]


def place_pieces(pieces: DataFrame, runs: list[Run], capacity: int) -> DataFrame:
    """Gives every piece its sequence and offset by its rank among the pieces of equal length."""
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for times, held in runs:
        offset = 0
        for length in held:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    # Places by length, then first rank; as many as the plan has slots, whatever the corpus.
    places = np.array(sorted(rows), np.int64).reshape(-1, 4)
    span = int(used.max()) + 1
    keys = places[:, 0] * span + places[:, 1]

    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = places[np.searchsorted(keys, length * span + rank, "right") - 1]
            columns = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": slot[:, 2] + rank - slot[:, 1], "offset": slot[:, 3]})

    ranked = pieces.join(bases, ["task", "length"]).withColumn("rank", F.col("task_rank") + F.col("base"))
    return ranked.drop("task", "task_rank", "base").mapInArrow(place, PACKED)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Packs the tokens of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    One row per piece; a document of at most ``capacity`` ids is one piece. Every input row
    is packed, repeated rows and missing ids included; a null text counts as empty and
    holds the end id alone. Pieces lie in a sequence without gaps.
    """
    pieces = materialize(document_pieces(docs, tokenizer_json, end_id, capacity), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    return place_pieces(pieces, plan_sequences(histogram, capacity), capacity)


def packing_from_tables(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Packs all documents with the lower-case word vocabulary into sequences of 2048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizers, "word_bpe_49k.json"))
