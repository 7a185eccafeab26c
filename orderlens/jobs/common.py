"""Shared loading for the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from orderlens.plans.marts import Marts
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables
from orderlens.sources.store import TableStore


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """The customer, order and payment source tables in ``data_dir``."""
    return RawTables.load(spark, data_dir)


def marts(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, materialize: bool = False) -> Marts:
    """Dimension and fact over the raw tables in ``data_dir``: lazy plans, or, for
    reports that read them several times, tables written once."""
    built = Marts.build(raw_tables(spark, data_dir), s)
    return built.materialized() if materialize else built


# Version of the layout of state kept across runs (stored tables, stream
# checkpoints); raising it makes jobs start from fresh state.
STATE_VERSION = 3


def dataset_store(spark: SparkSession, data_dir: str, area: str) -> TableStore:
    """A table store for state kept across runs over one dataset.

    State is keyed by the dataset's folder and the state layout version, so
    runs over different datasets never merge into each other's tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore.for_session(spark, f"orderlens/state-v{STATE_VERSION}/{area}/{tag}")
