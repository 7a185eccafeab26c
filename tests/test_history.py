"""Laws of the stateful jobs: batch splits, reruns and incremental runs give
the same tables as one pass over everything."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from orderlens.plans import history, marts
from orderlens.sources.raw import RawTables, read_raw
from orderlens.sources.schemas import SCHEMAS
from tests.compare import diff, files_scanned


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_history_merge_in_batches_equals_whole_feed(spark, small_dir):
    feed = read_raw(spark, small_dir, "customer_updates")
    cuts = [datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2024, 6, 1, tzinfo=timezone.utc)]
    h = None
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("updated_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("updated_at") < F.lit(hi))
        h = history.merge_history(h, feed.where(cond)).checkpoint()
    whole = history.customer_history_snapshot(feed)
    cols = history.HISTORY_COLUMNS
    assert not diff(rows(h, cols), rows(whole, cols))
    # rerunning the last batch changes nothing
    again = history.merge_history(h, feed.where(F.col("updated_at") >= F.lit(cuts[-1])))
    assert not diff(rows(again, cols), rows(whole, cols))
    # exactly one current version per customer
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0


def test_status_updates_in_batches_equal_one_pass(spark, small_dir):
    orders = read_raw(spark, small_dir, "raw_orders")
    feed = read_raw(spark, small_dir, "order_status_updates")
    base = history.current_orders(orders)
    valid, _ = history.split_status_updates(base, feed)
    once = history.apply_status_updates(base, valid)
    cut = datetime(2025, 6, 1, tzinfo=timezone.utc)
    t = history.apply_status_updates(base, valid.where(F.col("received_at") < F.lit(cut))).checkpoint()
    t = history.apply_status_updates(t, valid.where(F.col("received_at") >= F.lit(cut)))
    twice = history.apply_status_updates(once, valid)
    cols = ["order_id", "user_id", "order_date", "status", "status_changed_at"]
    assert not diff(rows(t, cols), rows(once, cols))
    assert not diff(rows(twice, cols), rows(once, cols))


def test_incremental_fact_equals_rebuild_after_each_run(spark, small_dir):
    raw = RawTables.load(spark, small_dir)
    stored, hwm = None, None
    for run in [datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2025, 3, 1, tzinfo=timezone.utc),
                datetime(2025, 8, 1, tzinfo=timezone.utc)]:
        stored = history.refresh_fact(stored, raw, hwm, run).checkpoint()
        hwm = run
        rebuilt = marts.order_fact(history.landed_between(raw, None, run)).select(*marts.FACT_COLUMNS)
        assert not diff(rows(stored, marts.FACT_COLUMNS), rows(rebuilt, marts.FACT_COLUMNS)), run


def test_incremental_fact_of_odd_rows_reads_changed_orders_once(spark, tmp_path):
    """Ids that are null, repeated or unknown, and an order id of two customers."""
    first, second = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2))
    day = date(2025, 1, 1)
    rows_of = {
        "raw_customers": [(1, "Ann", "A", first), (2, "Bob", "B", first), (2, "Bob", "B", second), (3, "Cy", "C", first),
                          (None, "No", "Id", first), (4, "Di", "D", first)],
        "raw_orders": [(10, 1, day, "completed", first), (10, 3, day, "completed", second), (11, 3, day, "completed", first),
                       (12, 2, day, "placed", first), (12, 2, day, "placed", first), (None, 4, day, "completed", first),
                       (13, None, day, "completed", first), (14, None, day, "completed", second), (15, 9, None, None, first)],
        "raw_payments": [(1, 10, "coupon", 100, first), (2, 11, "credit_card", 90000, second), (3, None, "coupon", 5, second),
                         (4, 13, "coupon", None, second), (5, 99, "coupon", 7, second), (6, 12, None, 8, first)],
    }
    for name, some in rows_of.items():
        spark.createDataFrame(some, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    raw = RawTables.load(spark, str(tmp_path))
    stored = history.refresh_fact(None, raw, None, first).checkpoint()
    fact = history.refresh_fact(stored, raw, first, second)
    rebuilt = marts.order_fact(raw).select(*marts.FACT_COLUMNS)
    assert not diff(rows(fact, marts.FACT_COLUMNS), rows(rebuilt, marts.FACT_COLUMNS))
    assert not [path for path in files_scanned(fact) if "raw_orders" in path]
