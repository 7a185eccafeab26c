"""Jobs for selling and stocking: recommendations, baskets, weak products,
reconciliation, customer profiles and the history of customer statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import dataset_store, raw_tables
from orderlens.plans import assortment, profile, recommend, reconcile, status_history
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import read_raw


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten active products per earlier customer that it has not bought yet and is likely to buy next."""
    return recommend.product_recommendations(*[read_raw(spark, data_dir, t) for t in ("raw_orders", "order_lines", "products")])


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of products bought in the same order, with support, confidence both ways and lift."""
    return assortment.frequently_bought_together(read_raw(spark, data_dir, "order_lines"))


def underperforming_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with units, orders, revenue, views and orders per view, ranked within its
    category from the weakest seller up."""
    return assortment.underperforming_products(*[read_raw(spark, data_dir, t) for t in ("products", "order_lines", "site_events")])


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered and paid cents of every order id in order headers, order lines and payments, and
    whether they agree."""
    return reconcile.order_payment_reconciliation(*[read_raw(spark, data_dir, t) for t in ("raw_orders", "order_lines", "raw_payments")])


def customer_status_history(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Customers per past month end and status, and how many had another status the month before."""
    raw = raw_tables(spark, data_dir)
    return status_history.customer_status_history(raw.customers, raw.orders, s=s)


def customer_360(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build one marketing profile per customer from every source and store the table, replacing
    the previous version whole."""
    sources = [read_raw(spark, data_dir, t) for t in ("customer_updates", "order_lines", "products", "site_events")]
    return dataset_store(spark, data_dir, "warehouse").publish(profile.customer_360(raw_tables(spark, data_dir), *sources, s), "customer_360")
