"""Tables and files that jobs keep in the shared work folder between their steps."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omicsweave.session import local_path, work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of shared storage and returns it as read back.

    Later steps start from the written table, so a lost executor never repeats earlier
    ones, and values that depend on how rows were dealt to tasks stay fixed.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position``, 0, 1, ... in the given order, without a task that sees all rows."""
    by_task = materialize(df.orderBy(*order).withColumn("position", F.monotonically_increasing_id()), "ordered-rows")
    # The upper bits hold the number of the task, the lower ones the row's number in it.
    task, row = F.shiftright("position", 33), F.col("position").bitwiseAND((1 << 33) - 1)
    counts = by_task.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One offset per task, so small enough to be sent everywhere.
    return by_task.join(F.broadcast(offsets), task == F.col("task")).withColumn("position", F.col("offset") + row).select(*df.columns, "position")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on any storage that Arrow knows (local, HDFS, S3, ...)."""
    path = local_path(uri)
    if path.startswith(("s3a://", "s3n://")):
        path = "s3" + path[3:]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
