"""Token ids of a document table as flat binary files that can be memory-mapped.

A store is a folder of shards in ascending document id order. Shard ``k`` consists of

* ``<name>.tokens``: the ids of its documents in a row, little-endian unsigned integers of
  16 bits where the vocabulary fits, else of 32 bits;
* ``<name>.offsets``: 64-bit little-endian positions, one per document and one for the end;
* ``<name>.docs``: the 64-bit document ids.

A manifest table names the shards with the number of ids before each, so any document's
place in the whole corpus is its shard's base plus its offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omicsweave.llm.storage import materialize, open_store
from omicsweave.llm.token_ids import read_tokenizer, text_slices, worker_encoder
from omicsweave.session import work_dir
from omicsweave.sources.tables import read_table

# Stands for a missing document id in the files.
NO_ID = np.iinfo(np.int64).min

SHARDS = "shard int, name string, dtype string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, vocabulary: int) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) into shards under ``folder``; returns their manifest.

    Documents are dealt by ranges of their id and sorted within a shard. Missing ids come
    first, documents that share an id in the order of their texts, a null text counts as
    empty, and a document without ids still holds the end id. An attempt of a task writes
    files of its own name and only the attempt that Spark commits is named in the manifest,
    so repeated and speculative tasks do no harm.
    """
    dtype = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = n_tokens = 0
        encoder = worker_encoder(tokenizer_json)
        with (
            store.open_output_stream(f"{path}/{name}.tokens") as tokens,
            store.open_output_stream(f"{path}/{name}.offsets") as offsets,
            store.open_output_stream(f"{path}/{name}.docs") as doc_ids,
        ):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                texts = batch.column("text").to_pylist()
                doc_ids.write(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy().astype("<i8").tobytes())
                for first, last in text_slices(texts):
                    ids, ends = encoder.encode(texts[first:last], end_id)
                    tokens.write(ids.astype(dtype).tobytes())
                    offsets.write((ends + n_tokens).astype("<i8").tobytes())
                    n_tokens += len(ids)
                n_docs += len(texts)
        if n_docs:
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "name": [name], "dtype": [dtype], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = materialize(ordered.mapInArrow(encode, SHARDS), "token-shards")
    # One row per file: small enough for one task whatever the corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per stored document: its id, the number of ids before it, its own ids' number and checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        mapped = store.type_name == "local"
        for shard in (row for batch in batches for row in batch.to_pylist()):

            def numbers(kind: str, dtype: str) -> np.ndarray:
                file = f"{path}/{shard['name']}.{kind}"
                if mapped:
                    return np.memmap(file, dtype, "r")
                with store.open_input_file(file) as stream:
                    return np.frombuffer(stream.read(), dtype)

            tokens, offsets, doc_ids = numbers("tokens", shard["dtype"]), numbers("offsets", "<i8"), numbers("docs", "<i8")
            for first in range(0, len(doc_ids), 10_000):
                bounds = np.array(offsets[first : first + 10_001])
                ids = doc_ids[first : first + 10_000]
                checks = [
                    zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(np.array(ids), mask=np.array(ids == NO_ID)),
                        "start": bounds[:-1] + shard["base"],
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": pa.array(checks, pa.int64()),
                    }
                )

    # The manifest is tiny but its files are not: each is read by a task of its own.
    return manifest.repartitionByRange(max(1, manifest.count()), "shard").mapInArrow(read, DOCUMENTS)


def token_files_from_tables(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents with the byte-level vocabulary, end id 2, and reads the files back."""
    folder = work_dir(spark, "token-files")
    tokenizer_json = read_tokenizer(tokenizers, "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, folder, tokenizer_json, end_id=2, vocabulary=50_257), folder)
