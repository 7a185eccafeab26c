"""Streaming jobs run to completion over the landed files of a dataset.

Each job keeps its checkpoints and tables in a store keyed by the dataset,
so running it again resumes from the saved progress: files already
processed are not read again and committed batches are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import dataset_store
from orderlens.streaming import daily_revenue, events, order_status, payments


def streaming_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest until every landed file is processed, then return the staged table."""
    store = dataset_store(spark, data_dir, "streaming/payments")
    return payments.ingest_payments(spark, data_dir, store.root, f"{store.root}/_checkpoints")


def streaming_order_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status stream until every landed file is processed and return the stored table (one
    row per order with a valid event)."""
    store = dataset_store(spark, data_dir, "streaming/order_status")
    return order_status.maintain_current_status(spark, data_dir, store, f"{store.root}/_checkpoints")


def streaming_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count streams over every landed file and return the counts table."""
    store = dataset_store(spark, data_dir, "streaming/event_counts")
    return events.maintain_event_counts(spark, data_dir, store, f"{store.root}/_checkpoints")


def streaming_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session stream over every landed file and return the sessions table."""
    store = dataset_store(spark, data_dir, "streaming/visitor_sessions")
    return events.maintain_visitor_sessions(spark, data_dir, store, f"{store.root}/_checkpoints")


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the order and payment streams over every landed file and return revenue per order date."""
    store = dataset_store(spark, data_dir, "streaming/daily_revenue")
    return daily_revenue.maintain_daily_revenue(spark, data_dir, store, f"{store.root}/_checkpoints")
