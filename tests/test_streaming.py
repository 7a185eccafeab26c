"""Streaming jobs give the batch result whatever the batch boundaries,
redeliveries and restarts."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from orderlens.functions.labels import ORDER_STATUSES
from orderlens.plans import commerce, staging
from orderlens.sources.partitions import PartitionedTable
from orderlens.sources.raw import read_raw
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import TableStore
from orderlens.streaming import daily_revenue, events, order_status, payments
from tests.compare import diff, files_scanned


def land(spark, df, parts: int) -> str:
    """Write ``df`` as several files in a fresh folder, as a loader would land them."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df.repartition(parts).write.mode("append").parquet(folder)
    return folder


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_payment_ingest_exactly_once(spark, small_dir):
    raw = read_raw(spark, small_dir, "raw_payments")
    # the same rows landed twice: at-least-once delivery
    folder = land(spark, raw.unionAll(raw.limit(500)), 4)
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    got = payments.ingest_payments(spark, folder, out, ck, max_files=1, pattern="*.parquet")
    cols = payments.STAGED_COLUMNS
    want = raw.where("id is not null and amount is not null").distinct().selectExpr(
        *staging.PAYMENT_COLUMNS, "ingested_at")
    first = rows(got, cols)
    assert not diff(first, rows(want, cols))
    # a rerun from the checkpoint adds nothing
    again = payments.ingest_payments(spark, folder, out, ck, max_files=1, pattern="*.parquet")
    assert not diff(rows(again, cols), first)


def test_order_status_stream_matches_batch(spark, small_dir):
    ev = read_raw(spark, small_dir, "order_status_updates")
    folder = land(spark, ev, 3)
    store = TableStore(spark, tempfile.mkdtemp())
    got = order_status.maintain_current_status(spark, folder, store, tempfile.mkdtemp(), max_files=1,
                                               pattern="*.parquet")
    valid = ev.where(F.col("status").isin(*ORDER_STATUSES)).dropDuplicates(["order_id", "changed_at", "status"])
    want = order_status.status_state(valid)
    assert not diff(rows(got, order_status.CURRENT_COLUMNS), rows(want, order_status.CURRENT_COLUMNS))


def test_event_counts_stream_matches_batch(spark, small_dir):
    ev = read_raw(spark, small_dir, "site_events")
    folder = land(spark, ev, 3)
    store = TableStore(spark, tempfile.mkdtemp())
    ck = tempfile.mkdtemp()
    got = events.maintain_event_counts(spark, folder, store, ck, max_files=1, pattern="*.parquet")
    want = events.window_counts(ev)
    assert not diff(rows(got, events.COUNT_COLUMNS), rows(want, events.COUNT_COLUMNS))


def test_session_stream_matches_batch(spark, small_dir):
    ev = read_raw(spark, small_dir, "site_events")
    # late arrivals: the files are cut by arrival time, not event time
    folder = land(spark, ev.orderBy(F.rand(7)), 4)
    store = TableStore(spark, tempfile.mkdtemp())
    got = events.maintain_visitor_sessions(spark, folder, store, tempfile.mkdtemp(), max_files=1,
                                           pattern="*.parquet")
    want = commerce.visitor_sessions(ev)
    assert not diff(rows(got, events.SESSION_COLUMNS), rows(want, events.SESSION_COLUMNS))


def test_spans_of_new_events_reach_touching_sessions_and_read_events_once(spark, tmp_path):
    def at(minute):
        return datetime(2025, 1, 1, minute // 60, minute % 60)

    new = [("a", at(100)), ("a", at(200)), ("b", at(100)), ("c", None), (None, at(100)), ("d", at(100)), ("d", None)]
    spark.createDataFrame(new, "visitor_id string, event_ts timestamp").write.parquet(str(tmp_path / "new"))
    # within the gap before and after, just beyond it, of no visitor, without an end
    stored = [("a", at(50), at(70)), ("a", at(230), at(240)), ("b", at(50), at(69)), ("b", at(131), at(140)), ("c", at(1), at(2)),
              (None, at(90), at(95)), ("d", at(90), None), ("d", at(95), at(110)), ("d", at(95), at(110)), ("e", at(100), at(100))]
    sessions = spark.createDataFrame(stored, "visitor_id string, session_start timestamp, session_end timestamp")
    spans = events.affected_spans(sessions, spark.read.parquet(str(tmp_path / "new")))
    assert not diff(rows(spans, ["visitor_id", "_lo", "_hi"]), [
        ("a", at(50), at(240)), ("b", at(100), at(100)), ("c", None, None), (None, at(100), at(100)), ("d", at(95), at(110))])
    assert len(files_scanned(spans)) == 1


def test_daily_revenue_whichever_side_comes_first(spark, small_dir, tmp_path):
    """Rows land in three lots, with payments before their orders and some lots twice; the job stops
    and starts again in between."""
    orders, payments_ = read_raw(spark, small_dir, "raw_orders"), read_raw(spark, small_dir, "raw_payments")
    folder, checkpoint, store = str(tmp_path / "in"), str(tmp_path / "state"), TableStore(spark, str(tmp_path / "store"))

    def lot(df, k):
        return df.where(F.pmod(F.xxhash64("id"), F.lit(3)) == k)

    for order_lot, payment_lot in ((0, 2), (1, 2), (2, 0), (0, 1)):
        lot(orders, order_lot).coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
        lot(payments_, payment_lot).coalesce(1).write.mode("append").parquet(f"{folder}/raw_payments.parquet")
        got = daily_revenue.maintain_daily_revenue(spark, folder, store, checkpoint, max_files=1, range_size=100)
    want = daily_revenue.maintain_daily_revenue(spark, small_dir, TableStore(spark, str(tmp_path / "whole")), str(tmp_path / "other"))
    assert got.count() > 0 and not diff(rows(got, got.columns), rows(want, got.columns))


def test_late_payment_rewrites_only_its_range(spark, tmp_path):
    at = datetime(2025, 1, 1)
    folder, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "store"))
    order = [(n, 1, date(2025, 1, 1 + n // 10), "placed", at) for n in range(30)]
    spark.createDataFrame(order, SCHEMAS["raw_orders"]).write.parquet(f"{folder}/raw_orders.parquet")
    spark.createDataFrame([(1, 5, "coupon", 100, at)], SCHEMAS["raw_payments"]).write.parquet(f"{folder}/raw_payments.parquet")

    def run():
        got = daily_revenue.maintain_daily_revenue(spark, folder, store, str(tmp_path / "state"), range_size=10)
        table = PartitionedTable(store, "order_payments", daily_revenue.ROWS, F.col("order_id"))
        return {r.order_date.day: float(r.revenue) for r in got.collect()}, table.folders()

    before, folders = run()
    spark.createDataFrame([(2, 25, "coupon", -50, at)], SCHEMAS["raw_payments"]).write.mode("append").parquet(f"{folder}/raw_payments.parquet")
    after, now = run()
    assert (before, after) == ({1: 1.0, 2: 0.0, 3: 0.0}, {1: 1.0, 2: 0.0, 3: -0.5})
    assert {part for part in now if now[part] != folders[part]} == {"2"}


def test_batches_write_only_the_parts_they_touch(spark, tmp_path):
    """Each stream runs, stops and starts again with rows of another month or range of ids."""
    def event(n, day):
        at = datetime(2025, *day)
        return (n, f"v{n % 2}", None, "page_view", at, at, "/", None, None, "x", None)

    def status(order_id):
        return (order_id, "shipped", datetime(2025, 5, 1), datetime(2025, 5, 1), "warehouse")

    lots = {
        "site_events": [[event(1, (1, 5)), event(2, (2, 5))], [event(3, (2, 6)), event(4, (3, 1))]],
        "order_status_updates": [[status(5), status(15)], [status(16), status(25)]],
    }
    store, folder = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "in")
    tables = {"counts": events.counts_table(store, "events"), "sessions": events.sessions_table(store), "statuses": order_status.current_table(store, 10)}
    seen = []
    for lot in (0, 1):
        for name, rows_of in lots.items():
            spark.createDataFrame(rows_of[lot], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        counts = events.maintain_event_counts(spark, folder, store, str(tmp_path / "counts"))
        sessions = events.maintain_visitor_sessions(spark, folder, store, str(tmp_path / "sessions"))
        statuses = order_status.maintain_current_status(spark, folder, store, str(tmp_path / "statuses"), range_size=10)
        seen.append({name: table.folders() for name, table in tables.items()})
    assert (counts.count(), sessions.count(), statuses.count()) == (4, 4, 4)
    same = {name: {part for part, at in seen[1][name].items() if seen[0][name].get(part) == at} for name in tables}
    assert same == {"counts": {"2025-01-01"}, "sessions": {"2025-01-01"}, "statuses": {"0"}}
