"""Click-stream jobs: event counts per five-minute window and visitor
sessions, both kept exact while late events keep arriving.

Every event counts however late it lands, so there is no watermark: a
stateful de-duplication passes each event id once, the counts are
kept by stateful aggregations; for sessions the events are appended to a
month-partitioned store and each micro-batch recomputes only each touched
visitor's sessions near its new events, reading only the months involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.plans.commerce import SESSION_GAP_MICROS, aggregate_sessions
from orderlens.operators.sequence import sessionize
from orderlens.sources.partitions import PartitionedTable
from orderlens.sources.store import TableStore, scratch_table
from orderlens.streaming.common import BatchLog, append_batch, read_batches, read_stream

WINDOW_MICROS = 5 * 60 * 1_000_000
COUNT_COLUMNS = ["window_start", "window_end", "event_type", "events", "visitors"]
SESSION_COLUMNS = ["visitor_id", "session_start", "session_end", "events", "product_views", "converted",
                   "customer_id"]
SESSIONS = ("visitor_id string, session_start timestamp, session_end timestamp, events long, product_views long, converted boolean, "
            "customer_id long")
EVENT_COLUMNS = ["event_id", "visitor_id", "customer_id", "event_type", "event_ts"]


def unique_event_stream(spark: SparkSession, source_folder: str, max_files: int | None,
                        pattern: str | None) -> DataFrame:
    """The click stream with each event id passed once, whenever its copies arrive."""
    ev = read_stream(spark, source_folder, "site_events", max_files, pattern)
    return ev.dropDuplicates(["event_id"]).select(
        *EVENT_COLUMNS, calendar.month_start(calendar.utc_date(F.col("event_ts"))).alias("event_month"))


def _land(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch's new events to the store; returns all stored events."""
    append_batch(store, "events", batch, batch_id, partition_by=["event_month"])
    return read_batches(store, "events")


def window_start(ts) -> F.Column:
    start = F.floor(F.unix_micros(ts) / F.lit(WINDOW_MICROS)).cast("long") * F.lit(WINDOW_MICROS)
    return F.timestamp_micros(start)


def window_counts(events: DataFrame) -> DataFrame:
    """Distinct events and visitors per five-minute window and event type."""
    w = events.withColumn("window_start", window_start(F.col("event_ts")))
    g = w.groupBy("window_start", "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("visitor_id").alias("visitors"))
    return g.select("window_start", F.timestamp_micros(F.unix_micros("window_start") + WINDOW_MICROS)
                    .alias("window_end"), "event_type", "events", "visitors")


def counts_table(store: TableStore, column: str) -> PartitionedTable:
    """The stored counts ``column`` per window and event type, cut into months."""
    month = calendar.month_start(calendar.utc_date(F.col("window_start")))
    return PartitionedTable(store, f"window_{column}", f"window_start timestamp, event_type string, {column} long", month)


def _merge_counts(table: PartitionedTable, log: BatchLog, column: str):
    """foreachBatch sink: replace the updated windows' counts in the months they lie in."""
    keys = ["window_start", "event_type"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        changed = scratch_table(batch.select(*keys, column), "changed-counts")
        touched = table.parts_of(changed)
        table.replace(table.read(touched).join(changed.select(*keys), keys, "left_anti").unionByName(changed), touched)
        log.mark(batch_id)

    return merge


def maintain_event_counts(spark: SparkSession, source_folder: str, store: TableStore,
                          checkpoint_folder: str, max_files: int | None = None,
                          pattern: str | None = None) -> DataFrame:
    """Run the count streams over every landed file and return the counts table.

    Two stateful queries keep the counts exactly without re-reading events:
    one passes each event id once and counts events per window and type, the
    other passes each (window, type, visitor) once and counts visitors. Their
    state grows with distinct events and visitor-windows and lives in the
    state store; their outputs (one row per window and type) are merged by key.
    """
    ev = read_stream(spark, source_folder, "site_events", max_files, pattern).withColumn(
        "window_start", window_start(F.col("event_ts")))
    keys = ["window_start", "event_type"]
    events = ev.dropDuplicates(["event_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    visitors = ev.dropDuplicates([*keys, "visitor_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors"))
    queries = [
        events.writeStream.outputMode("update")
        .foreachBatch(_merge_counts(counts_table(store, "events"), BatchLog(store, "event_count_batches"), "events"))
        .option("checkpointLocation", f"{checkpoint_folder}/events").trigger(availableNow=True).start(),
        visitors.writeStream.outputMode("update")
        .foreachBatch(_merge_counts(counts_table(store, "visitors"), BatchLog(store, "visitor_count_batches"), "visitors"))
        .option("checkpointLocation", f"{checkpoint_folder}/visitors").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    joined = counts_table(store, "events").read().join(counts_table(store, "visitors").read(), keys)
    return joined.select(
        "window_start", F.timestamp_micros(F.unix_micros("window_start") + WINDOW_MICROS).alias("window_end"),
        "event_type", "events", "visitors")


def sessions_table(store: TableStore) -> PartitionedTable:
    """The stored sessions, cut into months of their start."""
    month = calendar.month_start(calendar.utc_date(F.col("session_start")))
    return PartitionedTable(store, "visitor_sessions", SESSIONS, month)


def affected_spans(sessions: DataFrame, new_events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Per visitor with new events the span ``_lo`` to ``_hi`` in which sessions may change:
    from the first to the last new event, widened to every stored session within the
    gap of it."""
    span = new_events.groupBy("visitor_id").agg(F.min("event_ts").alias("_lo"), F.max("event_ts").alias("_hi"))
    us = F.unix_micros
    near = ((sessions["visitor_id"] == span["visitor_id"]) & (us("session_end") >= us("_lo") - gap_micros)
            & (us("session_start") <= us("_hi") + gap_micros))
    return span.join(sessions, near, "left").groupBy(span["visitor_id"], "_lo", "_hi").agg(
        F.min("session_start").alias("_s0"), F.max("session_end").alias("_s1")).select(
        "visitor_id", F.least("_lo", "_s0").alias("_lo"), F.greatest("_hi", "_s1").alias("_hi"))


def sessions_within(spans: DataFrame, stored_events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of the stored events inside ``spans``; reads only the months that these cover."""
    lo, hi = spans.agg(calendar.month_start(calendar.utc_date(F.min("_lo"))), calendar.utc_date(F.max("_hi"))).first()
    if lo is not None:
        stored_events = stored_events.where(F.col("event_month").between(F.lit(lo), F.lit(hi)))
    ev = stored_events.join(spans, "visitor_id").where(F.col("event_ts").between(F.col("_lo"), F.col("_hi")))
    tagged = sessionize(ev.select(*EVENT_COLUMNS), "visitor_id", "event_ts", "event_id", gap_micros)
    return aggregate_sessions(tagged).select(*SESSION_COLUMNS)


def refresh_sessions(table: PartitionedTable, stored_events: DataFrame, new_events: DataFrame) -> None:
    """Bring ``table`` up to date after ``new_events``, which ``stored_events`` already has.

    The sessions in the affected spans are replaced; only the months in which old
    or new ones of them start are written.
    """
    spans = scratch_table(affected_spans(table.read(), new_events), "session-spans")
    fresh = scratch_table(sessions_within(spans, stored_events), "new-sessions")
    inside = F.coalesce(F.col("session_start").between(F.col("_lo"), F.col("_hi")), F.lit(False))
    replaced = table.read().join(spans, "visitor_id").where(inside)
    touched = {*table.parts_of(fresh), *table.parts_of(replaced)}
    kept = table.read(touched).join(spans, "visitor_id", "left").where(~inside).select(*SESSION_COLUMNS)
    table.replace(kept.unionByName(fresh), touched)


def maintain_visitor_sessions(spark: SparkSession, source_folder: str, store: TableStore,
                              checkpoint_folder: str, max_files: int | None = None,
                              pattern: str | None = None) -> DataFrame:
    """Run the session stream over every landed file and return the sessions table."""
    log = BatchLog(store, "session_batches")
    table = sessions_table(store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        new = scratch_table(batch, "new-events")
        refresh_sessions(table, _land(store, new, batch_id), new)
        log.mark(batch_id)

    q = (unique_event_stream(spark, source_folder, max_files, pattern).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{checkpoint_folder}/sessions").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()
