"""Exactly-once micro-batch output without deleting anything.

An attempt writes into a folder of its own, whose name starts with an underscore so that
readers skip it. Renaming it to the batch's folder commits the batch. A replay after a
restart finds either that folder, and skips the batch, or nothing of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_batch_once(df: DataFrame, path: str) -> bool:
    """Writes ``df`` as Parquet at ``path`` unless an earlier attempt has done so."""
    spark = df.sparkSession
    fs, target = _file_system(spark, path.rstrip("/"))
    if fs.exists(target):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}-{name.replace('=', '-')}"
    df.write.parquet(attempt)
    if not fs.rename(_file_system(spark, attempt)[1], target):
        raise RuntimeError(f"cannot commit {path}")
    return True


def earlier_batches(spark: SparkSession, store: str, schema: StructType, before_batch: int) -> DataFrame:
    """Rows that batches with an id below ``before_batch`` wrote to ``<store>/batch=<id>``."""
    fs, path = _file_system(spark, store)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType(schema.fields).add("batch", "long")).parquet(store)
    return stored.where(F.col("batch") < before_batch).drop("batch")
