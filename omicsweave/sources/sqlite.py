"""Parallel scans of tables in SQLite database files (spectral libraries, structure tables).

A Python data source: the driver only opens each file to read the table's column list
and the bounds of the partition column, then every task reads one range of one file with
its own connection. Equality filters on text columns are sent into the database with a
binary (case-sensitive) comparison, so a filter like ``type = 'InChIKey'`` is exact
whatever the database's default collation. Files must sit on storage every executor can
open. Each row carries ``source_file``, the base name of the file it came from.

Options: ``path`` (a file, a folder of files, or several comma-separated), ``table``,
``partition_column`` (default ``rowid``) and ``rows_per_partition``.
"""

from __future__ import annotations

import os
import sqlite3
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

FORMAT = "sqlite_table"


def _local(path: str) -> str:
    """The path without a ``file:`` scheme, for the ``sqlite3`` module."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def _files(path_option: str) -> list[str]:
    files = []
    for part in path_option.split(","):
        path = _local(part.strip())
        if os.path.isdir(path):
            files.extend(os.path.join(path, f) for f in sorted(os.listdir(path)) if not f.startswith((".", "_")))
        else:
            files.append(path)
    return files


def _spark_type(declared: str):
    d = (declared or "").upper()
    if "INT" in d:
        return LongType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


@dataclass
class _Range(InputPartition):
    path: str
    lo: int | None
    hi: int | None


class SQLiteTableSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        table = self.options["table"]
        fields: dict[str, StructField] = {}
        for path in _files(self.options["path"]):
            with _connect(path) as con:
                for _, col, declared, *_ in con.execute(f"PRAGMA table_info({_quote(table)})"):
                    fields.setdefault(col, StructField(col, _spark_type(declared), True))
        if not fields:
            raise ValueError(f"table {table} not found in {self.options['path']}")
        return StructType([*fields.values(), StructField("source_file", StringType(), False)])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteRangeReader(self.options, schema)


class SQLiteRangeReader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.table = options["table"]
        self.paths = _files(options["path"])
        self.key = options.get("partition_column", "rowid")
        self.rows_per_partition = int(options.get("rows_per_partition", "100000"))
        self.columns = [f.name for f in schema.fields if f.name != "source_file"]
        self.where: list[tuple[str, object]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in self.columns:
                self.where.append((f.attribute[0], f.value))
            else:
                yield f

    def partitions(self):
        parts = []
        for path in self.paths:
            with _connect(path) as con:
                lo, hi, n = con.execute(
                    f"SELECT min({_quote(self.key)}), max({_quote(self.key)}), count(*) FROM {_quote(self.table)}"
                ).fetchone()
            if not n:
                continue
            pieces = max(1, -(-n // self.rows_per_partition))
            step = max(1, -(-(hi - lo + 1) // pieces))
            start = lo
            while start <= hi:
                parts.append(_Range(path, start, min(hi, start + step - 1)))
                start += step
        return parts or [_Range("", None, None)]

    def read(self, partition: _Range):
        if not partition.path:
            return
        with _connect(partition.path) as con:
            present = {row[1] for row in con.execute(f"PRAGMA table_info({_quote(self.table)})")}
            select = ", ".join(_quote(c) if c in present else "NULL" for c in self.columns)
            clauses = [f"{_quote(self.key)} BETWEEN ? AND ?"]
            params: list[object] = [partition.lo, partition.hi]
            for col, value in self.where:
                if col not in present:
                    return
                clauses.append(f"{_quote(col)} = ? COLLATE BINARY")
                params.append(value)
            sql = f"SELECT {select} FROM {_quote(self.table)} WHERE {' AND '.join(clauses)}"
            name = os.path.basename(partition.path)
            for row in con.execute(sql, params):
                yield (*row, name)


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str,
    partition_column: str = "rowid",
    rows_per_partition: int = 100_000,
) -> DataFrame:
    """Scans ``table`` of every SQLite file under ``path`` in parallel ranges.

    Enables filter pushdown for Python data sources so equality filters run in the database.
    The reader is shipped to the Python workers by value, so executors need only PySpark.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SQLiteTableSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return (
        spark.read.format(FORMAT)
        .option("table", table)
        .option("partition_column", partition_column)
        .option("rows_per_partition", str(rows_per_partition))
        .load(path)
    )
