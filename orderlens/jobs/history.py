"""Jobs that keep state across runs: name history, status upserts and the
incremental order fact. State lives in a versioned store keyed by dataset."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.common import dataset_store, raw_tables
from orderlens.plans import history
from orderlens.sources.raw import read_raw


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def customer_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change feed into the stored type-2 name history."""
    store = dataset_store(spark, data_dir, "history")
    current = store.read("customer_names") if store.exists("customer_names") else None
    merged = history.merge_history(current, read_raw(spark, data_dir, "customer_updates"))
    return store.publish(merged.select(*history.HISTORY_COLUMNS), "customer_names")


def order_names_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order (with customer and date) and the customer name in force on its order date: the
    latest version starting before the next midnight UTC."""
    return history.order_names_at_order_time(read_raw(spark, data_dir, "raw_orders"),
                                             read_raw(spark, data_dir, "customer_updates"))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order status feed into the stored order table, quarantining
    updates with an invalid status or an unknown order."""
    store = dataset_store(spark, data_dir, "order_status")
    base = history.current_orders(read_raw(spark, data_dir, "raw_orders"))
    table = history.with_applied_statuses(base, store.read("orders_current")) if store.exists("orders_current") else base
    valid, bad = history.split_status_updates(base, read_raw(spark, data_dir, "order_status_updates"))
    store.write(bad, "quarantine_status_updates")
    merged = store.publish(history.apply_status_updates(table, valid), "orders_current")
    return merged.select("order_id", "user_id", "order_date", "status", "status_changed_at")


def incremental_order_fact_refresh(spark: SparkSession, data_dir: str,
                                   run_times: list[datetime] | None = None) -> DataFrame:
    """Refresh the stored order fact run by run from rows landed since the
    previous run's high-water mark. The mark is recorded only after the fact
    version is committed, so a stopped run is simply rerun.

    By default the runs are at the start of each quarter of 2025 and a final
    one just after the newest landed row.
    """
    raw = raw_tables(spark, data_dir)
    store = dataset_store(spark, data_dir, "incremental_fact")
    if run_times is None:
        newest = raw.orders.select("ingested_at").unionByName(raw.payments.select("ingested_at")) \
            .unionByName(raw.customers.select("ingested_at")).agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        final = _from_micros(newest + 1) if newest is not None else datetime(2025, 7, 1, tzinfo=timezone.utc)
        run_times = [datetime(2025, m, 1, tzinfo=timezone.utc) for m in (1, 4)] + [final]
    for run_ts in run_times:
        hwm = None
        if store.exists("high_water_mark"):
            hwm = _from_micros(store.read("high_water_mark").first()[0])
        if hwm is not None and run_ts <= hwm:
            continue
        stored = store.read("fact") if store.exists("fact") else None
        store.write(history.refresh_fact(stored, raw, hwm, run_ts), "fact")
        mark = int((run_ts - _EPOCH) / timedelta(microseconds=1))
        store.write(spark.createDataFrame([(mark,)], "high_water_mark_micros long"), "high_water_mark")
    return store.read("fact").select(*history.INCREMENTAL_FACT_COLUMNS)
