"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of five-word shingles. Equal sets are one class and only one document
of each class is compared. MinHash signatures, cut into bands, propose pairs: two sets with
the threshold's similarity share a band almost surely. For a proposed pair the signatures
are compared batch by batch; after each batch the pair goes as soon as the posterior chance
that its similarity reaches the threshold is below a chosen miss probability. This happens
inside the join that proposes the pairs. Those that survive are confirmed on their full sets.

A large group of near copies is not compared pair by pair. Each of its members first meets
one pivot of its buckets, which connects most of the group. Only members of a bucket that
are still unconnected are then paired with each other, and those that share a bucket with a
large component are compared with its members in blocks that return one link each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize
from omicsweave.operators.traversal import connected_components
from omicsweave.sources.tables import read_table

WORDS_PER_SHINGLE = 5
# Similarity 0.75 as a fraction of whole numbers, so that the limit itself is exact.
THRESHOLD = (75, 100)
BANDS, ROWS_PER_BAND = 56, 6
# One bit of each hash is kept, in numbers of 64 bits: the batches in which they are compared.
BATCHES = BANDS * ROWS_PER_BAND // 64
# Chance at which a pair is given up after a batch.
MISS = 1e-6
# Rounds in which documents meet one pivot each before open pairs are listed.
PIVOT_ROUNDS = 2
# Members from which a component counts as large, and documents per block of a comparison.
LARGE, BLOCK_ROWS = 64, 500
# Slots of the bitmap that marks documents with candidates; 8 MB whatever their number.
MARKS = 1 << 26

SIGNATURES = "doc_id long, n_shingles long, set_high long, set_low long, signature array<long>, bands array<long>"
MAX_KEPT_WORDS = 100_000


class WordHashes(dict):
    """64-bit hash of each word met, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words
    is one shingle, one without words none.
    """
    words = (text or b"").lower().split()
    if len(hashes) > MAX_KEPT_WORDS:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(WORDS_PER_SHINGLE, len(values))
    if not n:
        return values
    joined = np.full(len(values) - n + 1, n, np.uint64)
    for i in range(n):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + values[i : len(values) - n + 1 + i]
    return np.unique(mix(joined))


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit key of the set, signature and band keys of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        random = np.random.default_rng(5)
        n_hashes = BANDS * ROWS_PER_BAND
        factors = (random.integers(0, 1 << 31, n_hashes, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        offsets = random.integers(0, 1 << 32, n_hashes, np.uint32)[:, None]
        powers = random.integers(0, 1 << 63, ROWS_PER_BAND, np.uint64) | np.uint64(1)
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, len(texts), 1000):
                rows = []
                for text in texts.slice(start, 1000):
                    shingles = shingle_set(text.as_py(), hashes)
                    lowest = np.full(n_hashes, 0xFFFFFFFF, np.uint32)
                    small = (shingles >> np.uint64(32)).astype(np.uint32)
                    for part in range(0, len(small), 2048):
                        lowest = np.minimum(lowest, (small[part : part + 2048] * factors ^ offsets).min(axis=1))
                    keys = mix((lowest.reshape(BANDS, -1).astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64) + band)
                    high = mix(shingles + np.uint64(1)).sum(dtype=np.uint64)
                    sums = np.array([high, shingles.sum(dtype=np.uint64)], np.uint64).view(np.int64)
                    bits = np.packbits((lowest[: BATCHES * 64] >> np.uint32(9)) & np.uint32(1)).view(np.int64)
                    rows.append((len(shingles), *sums.tolist(), bits, keys.view(np.int64)[: BANDS if len(shingles) else 0]))
                n, high, low, signature, keys = zip(*rows)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(start, 1000),
                        "n_shingles": pa.array(n, pa.int64()),
                        "set_high": pa.array(high, pa.int64()),
                        "set_low": pa.array(low, pa.int64()),
                        "signature": pa.array(signature, pa.list_(pa.int64())),
                        "bands": pa.array(keys, pa.list_(pa.int64())),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


def most_differences() -> list[int]:
    """How many bits may differ after each batch for a pair to stay.

    Bits of sets with similarity s agree with chance p = (1 + s) / 2. With a uniform prior of
    p above one half, the posterior chance that p is at least t after m of n agreements is the
    ratio of the chances of at most m successes in n + 1 trials with chance t and one half.
    """

    def at_most(m: int, n: int, p: float) -> float:
        return math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(m + 1))

    limit = (1 + THRESHOLD[0] / THRESHOLD[1]) / 2
    out = []
    for n in range(64, BATCHES * 64 + 1, 64):
        m = n
        while m > n // 2 and at_most(m - 1, n + 1, limit) / at_most(m - 1, n + 1, 0.5) >= MISS:
            m -= 1
        out.append(n - m)
    return out


def may_be_similar(left: str, right: str) -> Column:
    """Whether two documents' set sizes and signatures leave a chance of reaching the threshold."""
    sizes = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    possible = THRESHOLD[1] * F.least(*sizes) >= THRESHOLD[0] * F.greatest(*sizes)
    differences = F.lit(0)
    for batch, most in enumerate(most_differences()):
        different = F.col(f"{left}.signature")[batch].bitwiseXOR(F.col(f"{right}.signature")[batch])
        differences = differences + F.bit_count(different)
        possible = possible & (differences <= most)
    return possible


def marked_sets(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ``doc_id`` is in ``marked``, and of a few more.

    The ids travel as a bitmap of fixed size, so texts need not be shuffled.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MARKS)) + 1

    parts = marked.groupBy(F.bitmap_bucket_number(slot("doc_id")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("doc_id"))).alias("bits")
    )
    parts = {row["part"]: bytes(row["bits"]) for row in parts.collect()}
    part_bytes = 4096
    bitmap = b"".join(parts.get(i + 1, bytes(part_bytes)) for i in range(MARKS // (part_bytes * 8)))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hashes = np.frombuffer(shared.value, np.uint8), WordHashes()
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            chosen = np.flatnonzero(bits[slots >> 3] >> (slots & 7) & 1)
            for start in range(0, len(chosen), 1000):
                rows = batch.take(pa.array(chosen[start : start + 1000]))
                sets = [shingle_set(text.as_py(), hashes).tobytes() for text in rows.column("text")]
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    with_slot = docs.where("doc_id is not null").select("doc_id", "text", (slot("doc_id") - 1).alias("slot"))
    return with_slot.mapInArrow(shingle, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets reach the threshold."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for row, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(a) + len(b) - len(np.union1d(a, b))
                if THRESHOLD[1] * both >= THRESHOLD[0] * (len(a) + len(b) - both):
                    linked.append(row)
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")


def pivot_pairs(buckets: DataFrame, salt: int) -> DataFrame:
    """For each document the similar pivot that it shares most buckets with.

    ``buckets`` holds ``key``, ``component`` and ``doc``, a document's id, set size and
    signature. The pivots of a bucket are the first documents of two different components; a
    document meets the one it is not connected with.
    """
    member = F.struct("component", F.xxhash64("doc.doc_id", F.lit(salt)).alias("order"), "doc")
    pivots = buckets.groupBy("key").agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low.component != high.component")
    pivot = F.when(F.col("component") != F.col("low.component"), F.col("low.doc")).otherwise(F.col("high.doc"))
    met = buckets.join(pivots, "key").select("doc", pivot.alias("pivot")).where(may_be_similar("doc", "pivot"))
    shared = met.groupBy(F.col("doc.doc_id").alias("doc_id"), F.col("pivot.doc_id").alias("pivot")).count()
    best = shared.groupBy("doc_id").agg(F.max(F.struct("count", "pivot")).alias("best"))
    return best.select(F.least("doc_id", "best.pivot").alias("a"), F.greatest("doc_id", "best.pivot").alias("b")).distinct()


def open_pairs(buckets: DataFrame) -> DataFrame:
    """All similar pairs of one bucket that are not connected yet."""
    mixed = buckets.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    left = buckets.join(mixed, "key")
    right = left.select("key", F.col("doc").alias("other"), F.col("component").alias("other_component"))
    apart = (F.col("doc.doc_id") < F.col("other.doc_id")) & (F.col("component") != F.col("other_component"))
    pairs = left.join(right, (left["key"] == right["key"]) & apart & may_be_similar("doc", "other"))
    return pairs.select(F.col("doc.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()


def links_to_large(buckets: DataFrame, large: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of ``large`` components and other documents of their buckets.

    ``large`` holds ``component`` and its number of ``members``. A document gets one link per
    block of a component's members, which suffices to connect it.
    """
    held = buckets.join(large.select("component"), "component").select(
        F.col("key").alias("large_key"), F.col("doc").alias("member"), F.col("component").alias("large")
    )
    apart = (F.col("key") == F.col("large_key")) & (F.col("component") != F.col("large"))
    # Only documents with a similar member in a shared bucket; the semi-join makes no pairs.
    similar = buckets.join(held, apart & may_be_similar("doc", "member"), "left_semi")
    met = similar.join(held.select("large_key", "large").distinct(), apart)
    met = met.select(F.col("doc.doc_id").alias("doc_id"), "large").distinct()
    met = materialize(met, "outsiders")
    n_blocks = met.groupBy("large").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("outer_blocks")).join(
        large.select(F.col("component").alias("large"), F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks")), "large"
    )

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        # Each block of outsiders meets each block of members.
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))
        blocked = rows.join(n_blocks, "large").withColumn(own, F.pmod(F.xxhash64("doc_id"), F.col(own_blocks))).withColumn(other, every)
        # Both sides come from the same tables; new names keep their columns apart.
        keys = ["large", "block", "outer_block"]
        return blocked.join(sets, "doc_id").select(*(F.col(name).alias(name) for name in [*keys, "doc_id", "shingles"])).groupBy(*keys)

    members = components.select(F.col("vertex").alias("doc_id"), F.col("component").alias("large"))

    def compare(outsiders: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(outsiders) and len(rows):
            rows = rows.sort_values("doc_id", ignore_index=True)
            sizes = rows["shingles"].map(len).to_numpy() // 8
            shingles, owner = np.frombuffer(b"".join(rows["shingles"]), np.uint64), np.repeat(np.arange(len(rows)), sizes)
            for doc_id, own in zip(outsiders["doc_id"], outsiders["shingles"]):
                own = np.frombuffer(own, np.uint64)
                place = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                both = np.bincount(owner[own[place] == shingles], minlength=len(rows))
                linked = np.flatnonzero(THRESHOLD[1] * both >= THRESHOLD[0] * (sizes + len(own) - both))
                if len(linked):
                    found.append((doc_id, rows["doc_id"][linked[0]]))
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    outer = dealt(met, "outer_block", "outer_blocks", "block", "blocks")
    inner = dealt(members, "block", "blocks", "outer_block", "outer_blocks")
    return outer.cogroup(inner).applyInPandas(compare, "a long, b long")


def links_within_documents(rows: DataFrame, classes: DataFrame) -> DataFrame | None:
    """Links between the classes of documents whose rows hold different sets; None if there are none."""
    set_key = ["set_high", "set_low"]
    bounds = rows.groupBy("doc_id").agg(*(f(name).alias(f"{f.__name__}_{name}") for name in set_key for f in (F.min, F.max)))
    several = bounds.where("min_set_high != max_set_high or min_set_low != max_set_low").select("doc_id")
    if several.isEmpty():
        return None
    held = materialize(rows.join(several, "doc_id", "left_semi").join(classes, set_key).select("doc_id", "first_id").distinct(), "shared-ids")
    least = held.groupBy("doc_id").agg(F.min("first_id").alias("a"))
    return held.join(least, "doc_id").where("a != first_id").select("a", F.col("first_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents whose shingle sets are similar; one row per row of ``docs``.

    ``docs`` holds ``doc_id`` and ``text``. Returns ``n_shingles``, ``component_id``, the
    smallest id reachable by links, and ``kept``, whether that is the document itself.
    Texts without words and rows without id are linked with nothing. Rows that share an id
    are one document: what is linked with either is linked with both.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    signed = materialize(signatures(docs), "signatures")
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    set_key = ["set_high", "set_low"]
    classes = materialize(signed.where(usable).groupBy(*set_key).agg(F.min("doc_id").alias("first_id")), "set-classes")
    firsts = signed.join(classes.select("first_id", *set_key), set_key).where("doc_id = first_id")

    buckets = firsts.select("doc_id", F.explode("bands").alias("key"))
    several = buckets.groupBy("key").count().where("count > 1").select("key")
    shared = materialize(buckets.join(several, "key", "left_semi"), "shared-buckets")
    candidates = materialize(
        firsts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select(
            "doc_id", F.struct("doc_id", "n_shingles", "signature").alias("doc")
        ),
        "candidates",
    )
    sets = materialize(marked_sets(docs, candidates), "candidate-sets")

    components = None
    for step in range(PIVOT_ROUNDS + 1):
        found = candidates
        if components is not None:
            found = candidates.join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
        component = F.coalesce("component", "doc_id") if components is not None else F.col("doc_id")
        buckets = shared.join(found, "doc_id").select("key", "doc", component.alias("component"))
        if step < PIVOT_ROUNDS:
            new = confirmed(pivot_pairs(buckets, step), sets)
        else:
            large = components.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") >= LARGE)
            new = confirmed(open_pairs(buckets.join(large, "component", "left_anti")), sets)
            new = new.unionByName(links_to_large(buckets, large, components, sets))
        if step == 0 and (within := links_within_documents(signed.where(usable), classes)) is not None:
            new = new.unionByName(within)
        new = materialize(new, "links")
        if step and new.isEmpty():
            continue
        if components is not None:
            new = new.unionByName(components.select(F.col("vertex").alias("a"), F.col("component").alias("b")))
        components = connected_components(new)

    by_class = classes.join(components.withColumnRenamed("vertex", "first_id"), "first_id", "left").select(
        *set_key, F.coalesce("component", "first_id").alias("component_id")
    )
    linked = signed.where(usable).join(by_class, set_key).select("doc_id", "n_shingles", "component_id")
    alone = signed.where(~F.coalesce(usable, F.lit(False))).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def minhash_dedup_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
