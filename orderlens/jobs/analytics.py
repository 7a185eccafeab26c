"""Jobs for the operational order reports, the catalogue and storefront
reports, and the approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import marts, raw_tables
from orderlens.plans import approx, commerce, orders, rfm
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import read_raw


def unpaid_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order date: completed order rows, those with no payment row at all (a NULL or
    zero amount still counts as paid), and their share."""
    raw = raw_tables(spark, data_dir)
    return orders.unpaid_completed_orders(raw.orders, raw.payments)


def payment_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged payment category: payments, distinct orders, dollars, negative payments and share
    of all payment rows."""
    return orders.payment_category_summary(read_raw(spark, data_dir, "raw_payments"))


def quarterly_revenue_growth(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Revenue per calendar quarter and growth over the previous quarter with orders."""
    return orders.quarterly_revenue_growth(marts(spark, data_dir, s).fact)


def payment_method_monthly_trend(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per month: card, bank, coupon and other amounts, total, card share and coupon orders."""
    return orders.payment_method_monthly_trend(marts(spark, data_dir, s).fact)


def monthly_return_rate(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per month: orders, returned or pending-return orders, return rate and their revenue."""
    return orders.monthly_return_rate(marts(spark, data_dir, s).fact)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with two or more completed orders: mean, longest and most recent gap in days
    between consecutive completed orders."""
    return orders.repeat_purchase_gaps(read_raw(spark, data_dir, "raw_orders"))


def orphan_payment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order id is unknown, per payment method (NULL its own group)."""
    raw = raw_tables(spark, data_dir)
    return orders.orphan_payment_exposure(raw.payments, raw.orders)


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids delivered with two or more distinct (first, last) names: one row per id and name
    variant with its rows, latest load time and whether it holds the id's latest load."""
    return orders.customer_id_conflicts(read_raw(spark, data_dir, "raw_customers"))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order date: rows, rows landing more than 48 hours after the order date (00:00
    UTC), their share and the worst delay in hours."""
    return orders.late_order_arrivals(read_raw(spark, data_dir, "raw_orders"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k products with the highest line revenue (all lines, any status), with name, category,
    units and distinct orders."""
    return commerce.top_products(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "products"))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and units per month of order date and product category (unknown products and
    NULL categories under category NULL)."""
    return commerce.category_monthly_revenue(
        read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "products"),
        read_raw(spark, data_dir, "raw_orders"))


def basket_metrics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order date: orders with lines and the mean lines, units and value per order."""
    return commerce.basket_metrics_monthly(read_raw(spark, data_dir, "order_lines"),
                                           read_raw(spark, data_dir, "raw_orders"))


def daily_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: visitors who browsed, how many of them also bought, and the rate."""
    return commerce.daily_conversion_rate(read_raw(spark, data_dir, "site_events"))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: visitors reaching each storefront step, and distinct purchased orders."""
    return commerce.conversion_funnel_daily(read_raw(spark, data_dir, "site_events"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each visitor's events into sessions separated by more than 30 minutes of inactivity;
    size, product views, conversion and customer per session."""
    return commerce.visitor_sessions(read_raw(spark, data_dir, "site_events"))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact event rows and estimated distinct visitors and logged-in customers."""
    return approx.approx_daily_unique_visitors(read_raw(spark, data_dir, "site_events"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per month: paid orders and approximate median, 90th and 99th percentile of paid totals."""
    return approx.approx_order_value_quantiles(marts(spark, data_dir, s).fact)


def approx_monetary_quintiles(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Monetary score 1-5 from approximate 20/40/60/80% cut points: one plus the number of cut
    points strictly below the customer's spend."""
    m = marts(spark, data_dir, s)
    return approx.approx_monetary_quintiles(rfm.rfm_metrics(m.fact, m.dimension, m.settings))


def payment_method_switching(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per customer with paid completed orders: how often an order's set of payment methods differs
    from that of the customer's previous paid completed order (by date, then order id), as a
    count and a rate."""
    return orders.payment_method_switching(marts(spark, data_dir, s).fact)


def session_attribution(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per session entry page (path of the first event's URL) and referrer (of the first event; NULL
    for direct visits): sessions, converted sessions, orders bought in them and those orders'
    revenue from the order fact."""
    return commerce.session_attribution(read_raw(spark, data_dir, "site_events"), marts(spark, data_dir, s).fact)
