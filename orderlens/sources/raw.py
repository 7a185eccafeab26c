"""Readers for the raw shop tables.

Each table is read with its declared schema (never inferred), from either a
Parquet file or folder ``<data_dir>/<name>.parquet`` or a CSV export. Reads
are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def seed_path(data_dir: str, name: str) -> str:
    """Where the CSV export of a seed table lies: a file, or a folder of files."""
    return f"{data_dir.rstrip('/')}/seeds/{name}.csv"


def load_csv(spark: SparkSession, path: str, name: str, header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Load a raw table (or a seed) exported as CSV, typed by the declared schema.

    Timestamps in the file are read as UTC instants in ISO form. Text is kept
    exactly as written: blanks are not trimmed, an empty quoted field is an
    empty string and an empty unquoted field is NULL. Quotes inside a quoted field
    are doubled, and it may hold line breaks, for which each file is read in one
    task; with ``line_breaks`` false, large files are split. A value that does not fit
    its type fails the load.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("escape", '"')
        .option("nullValue", "\0")  # else an empty string would count as NULL too
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .csv(path)
    )


@dataclass
class RawTables:
    """The three source tables the models read."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            customers=read_raw(spark, data_dir, "raw_customers"),
            orders=read_raw(spark, data_dir, "raw_orders"),
            payments=read_raw(spark, data_dir, "raw_payments"),
        )
