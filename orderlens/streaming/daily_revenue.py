"""Revenue per order date, kept current from the streams of orders and payments.

Either side of a pair may come first, and the other any time later. So all rows
are kept, in a table cut into ranges of order ids. A batch adds its rows to the
ranges that it touches, and the days of these ranges are summed anew; other
ranges are neither read nor written. Adding a row that is already there changes
nothing, which makes redelivery, replayed batches and restarts harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import cents_to_usd, money
from orderlens.sources.partitions import PartitionedTable
from orderlens.sources.store import TableStore
from orderlens.streaming.common import read_stream

#: order ids in one range; orders and payments that arrive together have ids close to each other
RANGE_SIZE = 1_000_000
ROWS = "order_id long, order_date date, payment struct<id: long, method: string, amount: long, ingested_at: timestamp>"
DAYS = "id_range long, order_date date, orders long, paid_orders long, cents long"


def order_rows(raw_orders: DataFrame) -> DataFrame:
    """Dated orders in the layout of :data:`ROWS`."""
    return raw_orders.where(F.col("id").isNotNull() & F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), "order_date",
        F.lit(None).cast("struct<id: long, method: string, amount: long, ingested_at: timestamp>").alias("payment"))


def payment_rows(raw_payments: DataFrame) -> DataFrame:
    """Payments with id, order and amount in the layout of :data:`ROWS`."""
    return raw_payments.where("id is not null and amount is not null and order_id is not null").select(
        "order_id", F.lit(None).cast("date").alias("order_date"),
        F.struct("id", F.col("payment_method").alias("method"), "amount", "ingested_at").alias("payment"))


def days_of(rows: DataFrame, id_range: F.Column) -> DataFrame:
    """Orders, paid orders and cents per range of ids and order date.

    An order counts on the least date delivered for it; payments of orders that
    have not arrived wait in the table and count nowhere.
    """
    orders = rows.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.count("payment").alias("payments"), F.sum("payment.amount").alias("cents"))
    return orders.where(F.col("order_date").isNotNull()).groupBy(id_range.alias("id_range"), "order_date").agg(
        F.count("*").alias("orders"), F.count_if(F.col("payments") > 0).alias("paid_orders"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("long").alias("cents"))


def revenue_by_date(days: DataFrame) -> DataFrame:
    """The days of all ranges, summed by order date."""
    return days.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("paid_orders").alias("paid_orders"), F.sum("cents").alias("cents")).select(
        "order_date", "orders", "paid_orders", money(cents_to_usd("cents")).alias("revenue"))


def maintain_daily_revenue(spark: SparkSession, source_folder: str, store: TableStore, checkpoint_folder: str,
                           max_files: int | None = None, range_size: int = RANGE_SIZE) -> DataFrame:
    """Run both streams until every landed file is processed; returns the stored table,
    one row per order date."""
    id_range = F.floor(F.col("order_id") / range_size)
    rows = PartitionedTable(store, "order_payments", ROWS, id_range)
    days = PartitionedTable(store, "revenue_days", DAYS, F.col("id_range"))
    stream = order_rows(read_stream(spark, source_folder, "raw_orders", max_files)).unionByName(
        payment_rows(read_stream(spark, source_folder, "raw_payments", max_files)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = rows.parts_of(batch)
        # dealt out by order, so that neither repeats nor sums need another shuffle
        together = rows.read(touched).unionByName(batch).repartition("order_id").dropDuplicates()
        rows.replace(together, touched)
        days.replace(days_of(rows.read(touched), id_range), touched)
        store.write(revenue_by_date(days.read()), "daily_revenue")

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_folder}/revenue")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("daily_revenue") if store.exists("daily_revenue") else revenue_by_date(days.read())
