"""Operational order and payment reports: unpaid and returned orders, payment
categories and methods over time, repeat-purchase gaps, orphan payments,
conflicting customer names, late arrivals and the reporting window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.functions.metrics import filter_period, growth_rate
from orderlens.functions.money import cents_to_usd, money, pct, ratio
from orderlens.operators.sequence import date_bucket, previous_in_key
from orderlens.plans import staging


def unpaid_completed_orders(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per month of order date: completed order rows, those with no payment row
    at all (a NULL or zero amount still counts as paid), and their share."""
    done = raw_orders.where((F.col("status") == "completed") & F.col("order_date").isNotNull())
    paid_ids = raw_payments.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_paid_id")).distinct().withColumn("_paid", F.lit(True))
    d = done.join(paid_ids, F.col("id") == F.col("_paid_id"), "left")
    g = d.groupBy(calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_if(F.col("_paid").isNull()).alias("unpaid_orders"),
    )
    return g.withColumn("unpaid_pct", pct("unpaid_orders", "completed_orders"))


def payment_category_summary(raw_payments: DataFrame) -> DataFrame:
    """Per staged payment category: payments, distinct orders, dollars,
    negative payments and share of all payment rows."""
    p = staging.stage_payments(raw_payments)
    g = p.groupBy("payment_category").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money(F.coalesce(F.sum("amount_usd"), F.lit(0))).alias("amount_usd"),
        F.count_if(F.col("amount") < 0).alias("negative_payments"),
    )
    # one row per category: a tiny global window
    return g.withColumn("share_pct", pct(F.col("payments"), F.sum("payments").over(Window.partitionBy())))


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per calendar quarter and growth over the previous quarter with orders."""
    g = fact.where(F.col("order_date").isNotNull()).groupBy("order_year", "order_quarter").agg(
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("total_order_amount")).alias("revenue"),
    )
    # one row per quarter
    prev = F.lag("revenue").over(Window.orderBy("order_year", "order_quarter"))
    g = g.withColumn("prev_revenue", prev)
    return g.withColumn("growth_pct", growth_rate("revenue", "prev_revenue"))


def payment_method_monthly_trend(fact: DataFrame) -> DataFrame:
    """Per month: card, bank, coupon and other amounts, total, card share and coupon orders."""
    g = fact.where(F.col("order_date").isNotNull()).groupBy(
        calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        money(F.sum("amount_credit_card")).alias("card_amount"),
        money(F.sum("amount_bank_transfer")).alias("bank_amount"),
        money(F.sum("amount_coupon")).alias("coupon_amount"),
        money(F.sum("total_order_amount")).alias("total_amount"),
        F.count_if(F.col("used_coupon") == 1).alias("coupon_orders"),
    )
    other = F.col("total_amount") - F.col("card_amount") - F.col("bank_amount") - F.col("coupon_amount")
    return g.select(
        "order_month", "card_amount", "bank_amount", "coupon_amount", money(other).alias("other_amount"),
        "total_amount", pct("card_amount", "total_amount").alias("card_share_pct"), "coupon_orders")


def monthly_return_rate(fact: DataFrame) -> DataFrame:
    """Per month: orders, returned or pending-return orders, return rate and their revenue."""
    g = fact.where(F.col("order_date").isNotNull()).groupBy(
        calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_returned").alias("returned_orders"),
        money(F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("total_order_amount"))), F.lit(0)))
        .alias("returned_revenue"),
    )
    return g.select("order_month", "orders", "returned_orders",
                    pct("returned_orders", "orders").alias("return_rate_pct"), "returned_revenue")


def repeat_purchase_gaps(raw_orders: DataFrame) -> DataFrame:
    """Per customer with two or more completed orders: mean, longest and most
    recent gap in days between consecutive completed orders.

    The previous order of each order comes from a chunked lag, so a customer
    holding a large share of all orders is still spread over many tasks.
    """
    o = raw_orders.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                         & F.col("order_date").isNotNull()).select(
        F.col("user_id").alias("customer_id"), F.col("id").alias("order_id"), "order_date").distinct()
    o = previous_in_key(o, ["customer_id"], ["order_date", "order_id"], ["order_date"],
                        date_bucket(F.col("order_date"), 30))
    o = o.withColumn("_gap", F.datediff("order_date", "prev_order_date"))
    g = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.max("_gap").alias("max_gap_days"),
        F.max_by("_gap", F.struct("order_date", "order_id")).alias("last_gap_days"),
    ).where(F.col("completed_orders") >= 2)
    return g.select(
        "customer_id", "completed_orders",
        ratio(F.datediff("_last", "_first"), F.col("completed_orders") - 1, 1).alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"), F.col("last_gap_days").cast("int"))


def orphan_payment_exposure(raw_payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Payments whose order id is unknown, per payment method (NULL its own group)."""
    ids = raw_orders.where(F.col("id").isNotNull()).select(F.col("id").alias("_oid"))
    lost = raw_payments.where(F.col("order_id").isNotNull()).join(
        ids, F.col("order_id") == F.col("_oid"), "left_anti")
    return lost.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money(F.coalesce(F.sum(cents_to_usd("amount")), F.lit(0))).alias("amount_usd"),
    )


def customer_id_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Customer ids delivered with two or more distinct (first, last) names:
    one row per id and name variant with its rows, latest load time and
    whether it holds the id's latest load."""
    c = raw_customers.where(F.col("id").isNotNull())
    # NULL-safe variant key: NULL names compare equal to each other
    v = c.groupBy("id", "first_name", "last_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_loaded_at"))
    per_id = v.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"),
                                 F.max("last_loaded_at").alias("_latest"))
    out = v.join(per_id.where(F.col("_variants") >= 2), "id")
    return out.select(
        F.col("id").alias("customer_id"), "first_name", "last_name", "rows", "last_loaded_at",
        F.coalesce(F.col("last_loaded_at") == F.col("_latest"), F.lit(False)).alias("is_latest"))


def late_order_arrivals(raw_orders: DataFrame) -> DataFrame:
    """Per month of order date: rows, rows landing more than 48 hours after
    the order date (00:00 UTC), their share and the worst delay in hours."""
    o = raw_orders.where(F.col("order_date").isNotNull())
    delay = calendar.whole_units(
        F.unix_micros("ingested_at") - calendar.day_start_micros(F.col("order_date")),
        calendar.MICROS_PER_HOUR)
    o = o.withColumn("_delay", delay)
    g = o.groupBy(calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 48).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return g.select("order_month", "rows", "late_rows", pct("late_rows", "rows").alias("late_pct"),
                    "max_delay_hours")


def reporting_period_summary(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Business totals over order dates in [start, end]; zeros when empty."""
    f = filter_period(fact, "order_date", start, end)
    per_order = f.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("is_completed").alias("_done"))
    one = f.agg(money(F.coalesce(F.sum("total_order_amount"), F.lit(0))).alias("revenue"))
    return one.select(
        F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
        per_order.agg(F.count("order_id")).scalar().alias("orders"),
        f.agg(F.count_distinct("customer_id")).scalar().alias("customers"),
        "revenue",
        per_order.agg(F.count(F.when(F.col("_done"), F.col("order_id")))).scalar().alias("completed_orders"),
    )


def payment_method_switching(fact: DataFrame) -> DataFrame:
    """Per customer with paid completed orders: how often an order's set of
    payment methods differs from that of the customer's previous paid
    completed order (by date, then order id), as a count and a rate.

    The previous order comes from the chunked lag, so a customer holding a
    large share of all orders is spread over many tasks.
    """
    o = fact.where(F.col("is_completed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                   & F.col("payment_methods_used").isNotNull()).select(
        "customer_id", "order_id", "order_date", "payment_methods_used").distinct()
    o = previous_in_key(o, ["customer_id"], ["order_date", "order_id", "payment_methods_used"],
                        ["payment_methods_used"], date_bucket(F.col("order_date"), 30))
    switched = F.col("prev_payment_methods_used").isNotNull() & (
        F.col("prev_payment_methods_used") != F.col("payment_methods_used"))
    g = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("paid_orders"),
                                     F.count_if(switched).alias("method_switches"))
    return g.withColumn("switch_rate_pct", pct("method_switches", F.col("paid_orders") - 1))
