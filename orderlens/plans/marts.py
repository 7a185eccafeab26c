"""Star schema: per-customer and per-order aggregates, the customer dimension
and the order fact.

Aggregates are computed before they are joined (one row per key), so every
join is one-to-one or many-to-one and never fans out. Joins are left to
Catalyst: a side is broadcast only when adaptive execution measures it below
the broadcast threshold. The fact's customer join splits customers with very many
orders over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar, labels
from orderlens.functions.money import cents_to_usd, money, ratio
from orderlens.operators.hot_keys import join_hot_keys
from orderlens.plans import staging
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables
from orderlens.sources.store import scratch_table


def _sum_if(cond, value):
    """Sum of ``value`` over rows meeting ``cond``; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, value).otherwise(F.lit(0))), F.lit(0))


def customer_order_stats(raw_orders: DataFrame) -> DataFrame:
    """Per customer: all and completed orders, first and last order date (any status)."""
    return (
        raw_orders.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("status") == "completed").alias("completed_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_spend(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per customer, over payments of completed orders: total, mean payment,
    methods used, and the card / bank / coupon split.

    The mean is per payment row, not per order. Gift cards count in the
    total only. Orders are joined to payments on the order key (uniform), and
    the per-customer aggregate is combined map-side before its shuffle.
    """
    orders = raw_orders.where(F.col("status") == "completed").select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"))
    pays = raw_payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_method", cents_to_usd("amount").alias("usd"))
    joined = orders.join(pays, "order_id").where(F.col("customer_id").isNotNull())
    m = F.col("payment_method")
    return joined.groupBy("customer_id").agg(
        money(F.coalesce(F.sum("usd"), F.lit(0))).alias("total_spent_usd"),
        ratio(F.sum("usd"), F.count("usd")).alias("avg_order_value_usd"),
        F.count_distinct(m).alias("payment_methods_used"),
        money(_sum_if(m == "credit_card", F.col("usd"))).alias("spent_credit_card"),
        money(_sum_if(m == "bank_transfer", F.col("usd"))).alias("spent_bank_transfer"),
        money(_sum_if(m == "coupon", F.col("usd"))).alias("spent_coupon"),
    )


DIMENSION_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "first_name_clean", "last_name_clean",
    "total_orders", "completed_orders", "first_order_date", "last_order_date",
    "days_since_last_order", "total_spent_usd", "avg_order_value_usd", "payment_methods_used",
    "spent_credit_card", "spent_bank_transfer", "spent_coupon", "customer_segment", "customer_status",
]


def customer_dimension(raw: RawTables, s: Settings = DEFAULT) -> DataFrame:
    """Every staged customer with order counts, completed spend, recency,
    value segment and status. Missing counts and amounts are 0; missing dates
    and recency stay NULL. A repeated customer id gives repeated rows."""
    customers = staging.stage_customers(raw.customers)
    stats = customer_order_stats(raw.orders)
    spend = customer_spend(raw.orders, raw.payments)
    d = customers.join(stats, "customer_id", "left").join(spend, "customer_id", "left")
    zero = F.lit(0)
    days = F.datediff(F.lit(s.as_of), F.col("last_order_date"))
    d = d.select(
        "customer_id", "first_name", "last_name", "full_name", "first_name_clean", "last_name_clean",
        F.coalesce("total_orders", zero.cast("long")).alias("total_orders"),
        F.coalesce("completed_orders", zero.cast("long")).alias("completed_orders"),
        "first_order_date",
        "last_order_date",
        days.alias("days_since_last_order"),
        money(F.coalesce("total_spent_usd", zero)).alias("total_spent_usd"),
        money(F.coalesce("avg_order_value_usd", zero)).alias("avg_order_value_usd"),
        F.coalesce("payment_methods_used", zero.cast("long")).alias("payment_methods_used"),
        money(F.coalesce("spent_credit_card", zero)).alias("spent_credit_card"),
        money(F.coalesce("spent_bank_transfer", zero)).alias("spent_bank_transfer"),
        money(F.coalesce("spent_coupon", zero)).alias("spent_coupon"),
    )
    return d.withColumns({
        "customer_segment": labels.customer_segment(F.col("total_spent_usd"), s),
        "customer_status": labels.customer_status(F.col("days_since_last_order"), s),
    })


def order_payment_rollup(raw_payments: DataFrame) -> DataFrame:
    """Per order id found in payments (orphans included): total paid, payment
    count, method split, sorted distinct method list, coupon and card flags."""
    m = F.col("payment_method")
    usd = cents_to_usd("amount")
    methods = F.array_sort(F.collect_set(m))
    return (
        raw_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            money(F.coalesce(F.sum(usd), F.lit(0))).alias("total_order_amount"),
            F.count(F.lit(1)).alias("payment_count"),
            money(_sum_if(m == "credit_card", usd)).alias("amount_credit_card"),
            money(_sum_if(m == "bank_transfer", usd)).alias("amount_bank_transfer"),
            money(_sum_if(m == "coupon", usd)).alias("amount_coupon"),
            F.when(F.size(methods) > 0, F.array_join(methods, ", ")).alias("payment_methods_used"),
            F.max(F.when(m == "coupon", 1).otherwise(0)).cast("int").alias("used_coupon"),
            F.max(F.when(m == "credit_card", 1).otherwise(0)).cast("int").alias("used_credit_card"),
        )
    )


FACT_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "is_completed", "is_returned",
    "customer_name", "customer_segment", "customer_status", "total_order_amount", "payment_count",
    "amount_credit_card", "amount_bank_transfer", "amount_coupon", "payment_methods_used",
    "used_coupon", "used_credit_card", "order_year", "order_month", "order_day", "order_day_name",
    "order_quarter", "order_value_segment",
]


def order_fact(raw: RawTables, dimension: DataFrame | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Every staged order with its payment rollup, customer attributes,
    calendar parts and value segment.

    Missing payment numbers become 0 and the method list stays NULL. A
    repeated customer id in the dimension repeats the order; an order of an
    unknown customer appears once with NULL customer fields.
    """
    dim = customer_dimension(raw, s) if dimension is None else dimension
    orders = staging.stage_orders(raw.orders)
    rollup = order_payment_rollup(raw.payments)
    cust = dim.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "customer_segment",
        "customer_status",
    )
    rows_per_customer = raw.orders.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count("*").alias("rows"))
    f = join_hot_keys(orders.join(rollup, "order_id", "left"), cust, "customer_id", rows_per_customer, "order_id")
    zero = F.lit(0)
    d = F.col("order_date")
    f = f.select(
        "order_id", "customer_id", "order_date", "order_status", "is_completed", "is_returned",
        "customer_name", "customer_segment", "customer_status",
        money(F.coalesce("total_order_amount", zero)).alias("total_order_amount"),
        F.coalesce("payment_count", zero.cast("long")).alias("payment_count"),
        money(F.coalesce("amount_credit_card", zero)).alias("amount_credit_card"),
        money(F.coalesce("amount_bank_transfer", zero)).alias("amount_bank_transfer"),
        money(F.coalesce("amount_coupon", zero)).alias("amount_coupon"),
        "payment_methods_used",
        F.coalesce("used_coupon", zero).cast("int").alias("used_coupon"),
        F.coalesce("used_credit_card", zero).cast("int").alias("used_credit_card"),
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.dayofmonth(d).alias("order_day"),
        calendar.day_name(d).alias("order_day_name"),
        F.quarter(d).alias("order_quarter"),
    )
    return f.withColumn("order_value_segment", labels.order_value_segment(F.col("total_order_amount"), s))


@dataclass
class Marts:
    """Dimension and fact built lazily over one set of raw tables."""

    raw: RawTables
    dimension: DataFrame
    fact: DataFrame
    settings: Settings

    @classmethod
    def build(cls, raw: RawTables, s: Settings = DEFAULT) -> "Marts":
        dim = customer_dimension(raw, s)
        return cls(raw=raw, dimension=dim, fact=order_fact(raw, dim, s), settings=s)

    def materialized(self) -> "Marts":
        """The same marts written once as Parquet in the session's checkpoint
        folder and read back, for reports that read them many times in one
        plan (each section would otherwise rebuild them). Parquet keeps column
        pruning and filter pushdown for every reader."""
        dim = scratch_table(self.dimension, "dim_customers")
        fact = scratch_table(order_fact(self.raw, dim, self.settings), "fact_orders")
        return Marts(raw=self.raw, dimension=dim, fact=fact, settings=self.settings)
