"""Stored tables of which a write replaces only the parts that it touches.

The rows of a part (a month, a range of ids) lie in a folder of their own. A
small manifest, itself a versioned table, names the current folder of every
part. A write stores the new parts first and then the new manifest, so readers
see either all of a write or nothing of it, and parts that it does not touch
keep their files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import TableStore

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of null


class PartitionedTable:
    """A table of ``store`` with columns ``schema``, cut into parts by ``part``, an
    expression of a date or a whole number."""

    def __init__(self, store: TableStore, name: str, schema: str, part: F.Column):
        self.store = store
        self.name = name
        self.schema = schema
        self.part = part
        self.data = f"{store.root}/{name}-parts"

    def folders(self) -> dict[str, str]:
        """The current folder of each part, relative to the table's data."""
        if not self.store.exists(self.name):
            return {}
        return {row.part: row.folder for row in self.store.read(self.name).collect()}

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """All rows, or those of ``parts``; the folders of other parts are not opened."""
        folders = self.folders()
        names = folders if parts is None else [name for name in map(self._name, parts) if name in folders]
        spark = self.store.spark
        if not names:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.data}/{folders[name]}" for name in names])

    def parts_of(self, df: DataFrame) -> list:
        """The parts in which rows of ``df`` lie: one value per month or range."""
        return [row.part for row in df.select(self.part.alias("part")).distinct().collect()]

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        """Make ``rows`` the whole content of ``parts``. Parts without rows are dropped."""
        version = f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_part", self.part).write.partitionBy("_part").parquet(f"{self.data}/{version}")
        fs, path = self.store._path(f"{self.data}/{version}")
        written = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
        gone = set(map(self._name, parts))
        current = {name: folder for name, folder in self.folders().items() if name not in gone}
        current |= {folder.removeprefix("_part="): f"{version}/{folder}" for folder in written}
        self.store.write(self.store.spark.createDataFrame(sorted(current.items()), "part string, folder string").coalesce(1), self.name)

    @staticmethod
    def _name(part) -> str:
        return NO_VALUE if part is None else str(part)
