"""Jobs for the staged layer, the star schema and the business summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import dataset_store, marts, raw_tables
from orderlens.plans import marts as star
from orderlens.plans import staging, summary
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import load_csv, read_raw, table_path
from orderlens.sources.store import publish_file_view


def load_seed(spark: SparkSession, data_dir: str, path: str, name: str) -> DataFrame:
    """Load the CSV export of table ``name`` and store it as a seed, replacing the previous
    version whole."""
    return dataset_store(spark, data_dir, "warehouse").publish(load_csv(spark, path, name), f"seeds/{name}")


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged customers as a view that reads the landed files anew each time."""
    return publish_file_view(spark, "stg_customers", table_path(data_dir, "raw_customers"), staging.CUSTOMER_COLUMNS)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged orders as a view that reads the landed files anew each time."""
    return publish_file_view(spark, "stg_orders", table_path(data_dir, "raw_orders"), staging.ORDER_COLUMNS)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged payments as a view that reads the landed files anew each time."""
    return publish_file_view(spark, "stg_payments", table_path(data_dir, "raw_payments"), staging.PAYMENT_COLUMNS)


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: all and completed orders, first and last order date (any status)."""
    return star.customer_order_stats(read_raw(spark, data_dir, "raw_orders"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, over payments of completed orders: total, mean payment, methods used, and the
    card / bank / coupon split."""
    raw = raw_tables(spark, data_dir)
    return star.customer_spend(raw.orders, raw.payments)


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id found in payments (orphans included): total paid, payment count, method split,
    sorted distinct method list, coupon and card flags."""
    return star.order_payment_rollup(read_raw(spark, data_dir, "raw_payments"))


def customer_dimension(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build the customer dimension and store it, replacing the previous version whole."""
    dim = star.customer_dimension(raw_tables(spark, data_dir), s).select(*star.DIMENSION_COLUMNS)
    return dataset_store(spark, data_dir, "warehouse").publish(dim, "dim_customers")


def order_fact(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build the order fact and store it, replacing the previous version whole."""
    fact = marts(spark, data_dir, s).fact.select(*star.FACT_COLUMNS)
    return dataset_store(spark, data_dir, "warehouse").publish(fact, "fact_orders")


def monthly_performance(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per calendar month of order date: order counts, customers, revenue (returns included), mean
    order, coupon total, completion rate, card and coupon order counts, new customers and the
    lifetime-value estimate revenue / customers."""
    m = marts(spark, data_dir, s)
    return summary.monthly_performance(m.fact, m.dimension)


def customer_acquisition(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """New customers per month of their first order (any status); one count per dimension row."""
    return summary.customer_acquisition(marts(spark, data_dir, s).dimension)


def top_spenders(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The k customers with the highest completed spend, with a rank that shares ties and leaves
    gaps."""
    return summary.top_spenders(marts(spark, data_dir, s).dimension, s.top_spenders)


def business_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build the business summary and store it as a table; its rows come back in order."""
    m = marts(spark, data_dir, s, materialize=True)
    stored = dataset_store(spark, data_dir, "warehouse").publish(
        summary.business_summary(m.fact, m.dimension, s), "mart_business_summary")
    return summary.in_summary_order(stored)
