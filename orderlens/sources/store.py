"""Publishing results: views recomputed on read, and stored tables.

A stored table is replaced whole and atomically: each write goes to a fresh
version folder ``<root>/<name>/v<micros>-<id>`` and becomes current only once
Spark's committer has written its ``_SUCCESS`` marker. Readers take the newest
committed version, so a stopped write never exposes half a table, and a rerun
simply commits another version. Old versions are left in place for the
operator's retention policy; this code never deletes stored data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view, recomputed on every read from the files that it had when made."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_file_view(spark: SparkSession, name: str, path: str, columns: list[str]) -> DataFrame:
    """Expose SQL ``columns`` of the Parquet files at ``path`` as a temporary view.

    The view is kept as text, so each read lists the files again and sees those
    that have landed since.
    """
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{quoted}`")
    return spark.table(name)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, folder: str = "orderlens") -> "TableStore":
        """The store inside the session's warehouse folder."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/{folder}")

    # -- file system access through Hadoop, so any cluster file system works
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _versions(self, name: str) -> list[str]:
        fs, p = self._path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v"):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    out.append(child.getName())
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the new current version of ``name``; returns its path."""
        version = f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return the stored table, read back."""
        self.write(df, name)
        return self.read(name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder Spark already has, else ``spark.checkpoint.dir`` from the
    session's settings; only when neither is set does it fall back to a
    folder inside the session's warehouse, which is shared storage on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and
    read it back: a lineage cut that costs one job, keeps column pruning and
    filter pushdown for the readers, and survives executor loss. Each call
    gets its own folder, so concurrent queries never read each other's rows."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/orderlens-scratch/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder), 0 when it is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
