"""Each order's latest valid status, maintained from the status change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import ORDER_STATUSES
from orderlens.sources.partitions import PartitionedTable
from orderlens.sources.store import TableStore, scratch_table
from orderlens.streaming.common import BatchLog, read_stream

CURRENT_COLUMNS = ["order_id", "current_status", "status_changed_at", "first_changed_at", "events"]
CURRENT = "order_id long, current_status string, status_changed_at timestamp, first_changed_at timestamp, events long"
#: order ids that are stored together; changes that arrive together are mostly of recent orders
RANGE_SIZE = 1_000_000


def status_state(valid_events: DataFrame) -> DataFrame:
    """Per order over its valid, de-duplicated events: the status with the
    greatest (changed_at, status), its change time, the first change time and
    the number of distinct (changed_at, status) pairs. Order of arrival does
    not matter, so a late event never overrides a newer one."""
    latest = F.max(F.struct("changed_at", "status"))
    return valid_events.groupBy("order_id").agg(
        latest.alias("_latest"), F.min("changed_at").alias("first_changed_at"),
        F.count(F.lit(1)).alias("events"),
    ).select("order_id", F.col("_latest.status").alias("current_status"),
             F.col("_latest.changed_at").alias("status_changed_at"), "first_changed_at", "events")


def current_table(store: TableStore, range_size: int = RANGE_SIZE) -> PartitionedTable:
    """The stored table of current statuses, cut into ranges of order ids."""
    return PartitionedTable(store, "order_status_current", CURRENT, F.floor(F.col("order_id") / range_size))


def maintain_current_status(spark: SparkSession, source_folder: str, store: TableStore,
                            checkpoint_folder: str, max_files: int | None = None,
                            pattern: str | None = None, range_size: int = RANGE_SIZE) -> DataFrame:
    """Run the status stream until every landed file is processed and return
    the stored table (one row per order with a valid event).

    Invalid statuses go to a quarantine file sink. Valid events are
    de-duplicated and aggregated with streaming state; each micro-batch's
    updated orders replace their rows in the stored table, of which only the ranges
    they lie in are written, and the batch id is logged after the commit so a
    replayed batch changes nothing.
    """
    events = read_stream(spark, source_folder, "order_status_updates", max_files, pattern)
    ok = F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    quarantine = (events.where(~ok).withColumn("reason", F.lit("status not accepted")).writeStream
                  .format("parquet").option("checkpointLocation", f"{checkpoint_folder}/quarantine")
                  .trigger(availableNow=True).start(f"{store.root}/quarantined_status_events"))
    state = status_state(events.where(ok).dropDuplicates(["order_id", "changed_at", "status"]))
    log = BatchLog(store, "status_batches")
    table = current_table(store, range_size)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        changed = scratch_table(batch.select(*CURRENT_COLUMNS), "changed-statuses")
        touched = table.parts_of(changed)
        keep = table.read(touched).join(changed.select("order_id"), "order_id", "left_anti")
        table.replace(keep.unionByName(changed), touched)
        log.mark(batch_id)

    q = (state.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{checkpoint_folder}/current").trigger(availableNow=True).start())
    q.awaitTermination()
    quarantine.awaitTermination()
    return table.read()
