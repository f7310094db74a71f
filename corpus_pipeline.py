"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages with their functions ``(spark, docs, data_dir) -> DataFrame``.
Each works on all documents its predecessor kept and returns documents with the same
columns; the last returns the packed pieces. A stage's result is written before the next
one starts. Null or empty texts pass as they are, rows without id are never duplicates, and
an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.llm.minhash_dedup import near_duplicates
from omicsweave.llm.mixing import mix_sources
from omicsweave.llm.packing import pack_documents
from omicsweave.llm.personal_data import redact_personal_data
from omicsweave.llm.quality import held_out, quality_score, train_quality_model
from omicsweave.llm.storage import materialize, number_rows
from omicsweave.llm.token_ids import read_tokenizer
from omicsweave.sources.tables import read_table

LEAST_QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labels table, scores below the limit.

    What cannot be judged stays: texts without words, and all documents if there is nothing
    to learn from.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train_quality_model(docs, labels)
    if not (model.bias or model.weights.any()):
        return docs
    has_words = F.coalesce(F.col("text").rlike(r"(?U)\S"), F.lit(False))
    return docs.where(~has_words | (quality_score(model, F.col("text")) >= LEAST_QUALITY))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents as ``doc`` beside a ``row_id`` that no two of them share.

    That is their own id, or if ids are missing or repeated, their number in the order of ids.
    """
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct("*").alias("doc"))
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows
    return number_rows(rows, F.col("row_id"), F.xxhash64("doc")).select(F.col("position").alias("row_id"), "doc")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all near-duplicates of a document but the one with the smallest id.

    Rows that share an id but not a text count as documents of their own, so that no text
    goes with another one's copy.
    """
    rows = with_row_ids(docs)
    compared = rows.select(F.when(F.col("doc.doc_id").isNotNull(), F.col("row_id")).alias("doc_id"), "doc.text")
    groups = materialize(near_duplicates(compared), "duplicate-groups")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("row_id"))
    # Decisions grow with the corpus, so they meet the texts by a shuffle at every size.
    return rows.join(dropped.hint("merge"), "row_id", "left_anti").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources reach their target weights.

    A document that enters the mix twice stands in two rows. Every row is decided apart, also
    those without an id and those that share one.
    """
    rows = with_row_ids(docs)
    mixed = mix_sources(rows.select(F.col("row_id").alias("doc_id"), "doc.source", "doc.text"))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias("row_id"), F.sequence(F.lit(1).cast("long"), "copies").alias("copies"))
    return rows.join(copies.hint("merge"), "row_id").select("doc", F.explode("copies")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, read_tokenizer(None, "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
