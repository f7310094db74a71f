"""Parquet table access: one file or folder per named table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
