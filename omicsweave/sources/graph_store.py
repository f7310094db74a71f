"""Append-only store for node and edge tables on shared storage, filled delivery by delivery.

Every delivery of files has an id. What it adds to a table is one folder of Parquet files
under the table, so a delivery that adds one node writes one row. When all its tables are
written, an entry in ``_deliveries`` makes it current; readers see finished deliveries only.

A delivery that is merged again after it was finished is recognised by its id. One that was
stopped is taken up where it ended: tables written completely (with Spark's ``_SUCCESS``
marker) are kept, others are written to a new folder. If other deliveries were finished in
the meantime, it starts anew, because what it adds depends on what is stored. Nothing is
rewritten or deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

LOG = "_deliveries"


class GraphStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path_cls(f"{self.root}/{folder}")
        return sorted(status.getPath().getName() for status in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def folder(self, table: str) -> str:
        """Name of the folder that holds ``table``."""
        return table

    def deliveries(self) -> list[str]:
        """Entries of the finished deliveries in their order: a number and the delivery's id."""
        return self._names(LOG)

    def has_delivery(self, delivery: str) -> bool:
        return any(entry.partition("-")[2] == delivery for entry in self.deliveries())

    def new_entry(self, delivery: str) -> str:
        """The entry under which ``delivery`` is written, the same again if it is resumed."""
        if not re.fullmatch(r"[A-Za-z0-9._-]+", delivery):
            raise ValueError(f"delivery id {delivery!r} may hold only letters, digits, dots, dashes and underscores")
        return f"{len(self.deliveries()):06d}-{delivery}"

    def finish(self, entry: str) -> None:
        """Makes all that was written under ``entry`` current."""
        self._fs.create(self._path_cls(f"{self.root}/{LOG}/{entry}"), False).close()

    def part(self, table: str, entry: str) -> str | None:
        """Folder of what a delivery added to ``table``, if it was written completely."""
        folder = f"{self.folder(table)}/{entry}"
        for attempt in self._names(folder):
            path = f"{self.root}/{folder}/{attempt}"
            if self._fs.exists(self._path_cls(f"{path}/_SUCCESS")):
                return path
        return None

    def parts(self, table: str, unfinished: str | None = None) -> list[str]:
        """Folders that make up ``table``, with those of an ``unfinished`` delivery if wanted."""
        entries = [*self.deliveries(), *([unfinished] if unfinished else [])]
        return [path for entry in entries if (path := self.part(table, entry))]

    def has(self, table: str) -> bool:
        return bool(self.parts(table))

    def read(self, table: str, unfinished: str | None = None) -> DataFrame:
        paths = self.parts(table, unfinished)
        if not paths:
            raise KeyError(f"no finished delivery holds {table} under {self.root}")
        return self.spark.read.parquet(*paths)

    def add(self, table: str, entry: str, rows: DataFrame) -> None:
        """Writes the rows that a delivery adds to ``table``, unless an earlier attempt already did."""
        if not self.part(table, entry):
            rows.write.parquet(f"{self.root}/{self.folder(table)}/{entry}/{uuid.uuid4().hex[:12]}")

    def add_new(self, table: str, entry: str, rows: DataFrame, identity: list[str]) -> None:
        """Writes those ``rows`` whose ``identity`` no finished delivery has stored."""
        if self.has(table):
            rows = rows.join(self.read(table).select(*identity), identity, "left_anti").select(rows.columns)
        self.add(table, entry, rows)
