"""Stream sources and the commit log shared by the streaming jobs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import TableStore, is_directory


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    The table is ``<folder>/<name>.parquet``: when that is a folder (files
    keep landing in it), it is streamed as it is; when it is a single file,
    the stream watches ``folder`` for that file name. ``pattern`` instead
    streams every file in ``folder`` matching it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if pattern is None and is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder)


class BatchLog:
    """Records which micro-batches a sink has fully committed.

    ``foreachBatch`` may replay the last batch after a restart; a sink checks
    ``done`` first and calls ``mark`` only after all of its writes are
    committed, which makes the replay a no-op.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    def _table(self, batch_id: int) -> str:
        return f"{self.name}/batch_{batch_id:012d}"

    def done(self, batch_id: int) -> bool:
        return self.store.exists(self._table(batch_id))

    def mark(self, batch_id: int) -> None:
        spark = self.store.spark
        self.store.write(spark.createDataFrame([(batch_id,)], "batch_id long"), self._table(batch_id))


def append_batch(store: TableStore, name: str, df: DataFrame, batch_id: int,
                 partition_by: list[str] | None = None) -> None:
    """Append one micro-batch to an append-only table.

    Every attempt writes its own folder ``batch_id=<n>/version=<v>``; only a
    version with Spark's ``_SUCCESS`` marker is read, and of several committed
    attempts of one batch (a replay after a stop) only the newest, so a batch
    never counts twice.
    """
    version = f"{time.time_ns() // 1000:020d}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{store.root}/{name}/batch_id={batch_id:012d}/version={version}")


def read_batches(store: TableStore, name: str) -> DataFrame | None:
    """All committed batches of an append-only table written by ``append_batch``."""
    jvm = store.spark.sparkContext._jvm
    fs, root = store._path(f"{store.root}/{name}")
    if not fs.exists(root):
        return None
    paths = []
    for batch in fs.listStatus(root):
        if not (batch.isDirectory() and batch.getPath().getName().startswith("batch_id=")):
            continue
        committed = sorted(
            v.getPath().toString() for v in fs.listStatus(batch.getPath())
            if v.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(v.getPath(), "_SUCCESS")))
        if committed:
            paths.append(committed[-1])
    if not paths:
        return None
    df = store.spark.read.option("basePath", root.toString()).parquet(*paths)
    return df.drop("batch_id", "version")
