"""Executive dashboard: six KPI sections over the order fact and the
customer dimension, stacked in one 14-column table.

Every section aggregates first; only small results (one row per month,
segment or payment mix, or the top five customers) meet a window, a sort or
a union. Grand totals and the look-back cutoff are one-row aggregates used as
scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar, labels
from orderlens.functions.metrics import growth_rate
from orderlens.functions.money import mean, money, pct, ratio
from orderlens.operators.stack import stack_reports
from orderlens.settings import DEFAULT, Settings


def kpi_overview(fact: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row of totals over all orders, plus customers, orders and revenue
    from ``recent_days`` before the latest order date onwards.

    Distinct customers and orders are counted by first reducing to one row
    per customer and one row per order, which avoids expanding every fact row
    once per distinct aggregate.
    """
    cutoff = fact.agg(F.date_sub(F.max("order_date"), s.recent_days)).scalar()
    f = fact.withColumn("_recent", F.coalesce(F.col("order_date") >= cutoff, F.lit(False)))
    per_order = f.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("is_completed").alias("_done"), F.max("_recent").alias("_recent"))
    per_customer = f.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("_recent").alias("_recent"))
    one = f.agg(
        money(F.sum("total_order_amount")).alias("total_revenue"),
        mean("total_order_amount").alias("avg_order_value"),
        money(F.coalesce(F.sum(F.when(F.col("_recent"), F.col("total_order_amount"))), F.lit(0)))
        .alias("revenue_30d"),
    )
    # each remaining figure is a one-row aggregate, attached as a scalar subquery
    one = one.select(
        "*",
        per_customer.agg(F.count(F.lit(1))).scalar().alias("total_customers"),
        per_customer.agg(F.count_if("_recent")).scalar().alias("active_customers_30d"),
        per_order.agg(F.count(F.lit(1))).scalar().alias("total_orders"),
        per_order.agg(F.count_if("_done")).scalar().alias("completed_orders"),
        per_order.agg(F.count_if("_recent")).scalar().alias("orders_30d"),
    )
    return one.select(
        "total_customers", "total_orders", "total_revenue", "avg_order_value", "completed_orders",
        pct("completed_orders", "total_orders").alias("completion_rate_pct"),
        "active_customers_30d", "orders_30d", "revenue_30d",
    )


def kpi_customer_segments(dimension: DataFrame) -> DataFrame:
    """Per value segment: customers, mean and total completed spend, share of
    customers, and Active / Churned / Never Ordered counts."""
    st = F.col("customer_status")
    g = dimension.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        mean("total_spent_usd").alias("avg_customer_value"),
        money(F.sum("total_spent_usd")).alias("segment_revenue"),
        F.count_if(st == "Active").alias("active_count"),
        F.count_if(st == "Churned").alias("churned_count"),
        F.count_if(st == "Never Ordered").alias("never_ordered_count"),
    )
    # at most one row per segment
    total = F.sum("total_customers").over(Window.partitionBy())
    return g.select(
        "customer_segment", "total_customers", "avg_customer_value", "segment_revenue",
        pct(F.col("total_customers"), total).alias("customer_percentage"),
        "active_count", "churned_count", "never_ordered_count",
    )


def kpi_monthly_trends(fact: DataFrame) -> DataFrame:
    """Per month with orders: customers, orders, revenue, mean order, and
    growth over the nearest earlier month that has orders."""
    f = fact.where(F.col("order_date").isNotNull()).withColumn(
        "_m", calendar.month_start(F.col("order_date")))
    g = f.groupBy("_m").agg(
        F.count_distinct("customer_id").alias("monthly_customers"),
        F.count_distinct("order_id").alias("monthly_orders"),
        F.sum("total_order_amount").alias("_rev"),
        mean("total_order_amount").alias("monthly_aov"),
    )
    # one row per month: the ordered window is over a small table
    prev = F.lag("_rev").over(Window.orderBy("_m"))
    g = g.withColumn("_prev", prev)
    return g.select(
        calendar.month_label(F.col("_m")).alias("month_label"),
        "monthly_customers", "monthly_orders",
        money(F.col("_rev")).alias("monthly_revenue"),
        "monthly_aov",
        money(F.col("_prev")).alias("prev_month_revenue"),
        growth_rate("_rev", "_prev").alias("revenue_growth_pct"),
    )


def with_payment_mix(fact: DataFrame) -> DataFrame:
    return fact.withColumn("payment_mix", labels.payment_mix(
        F.col("amount_credit_card"), F.col("amount_bank_transfer"), F.col("amount_coupon"),
        F.col("payment_count")))


def kpi_payment_mix(fact: DataFrame) -> DataFrame:
    """For orders with a positive total, per payment mix: orders, revenue,
    mean, share of paid orders, and card, bank and coupon volume."""
    paid = with_payment_mix(fact.where(F.col("total_order_amount") > 0))
    g = paid.groupBy("payment_mix").agg(
        F.count_distinct("order_id").alias("orders_count"),
        money(F.sum("total_order_amount")).alias("payment_revenue"),
        mean("total_order_amount").alias("avg_transaction"),
        money(F.sum("amount_credit_card")).alias("cc_volume"),
        money(F.sum("amount_bank_transfer")).alias("bt_volume"),
        money(F.sum("amount_coupon")).alias("coupon_volume"),
    )
    g = g.withColumn("_paid", paid.agg(F.count_distinct("order_id")).scalar())
    return g.select(
        "payment_mix", "orders_count", "payment_revenue", "avg_transaction",
        pct("orders_count", "_paid").alias("usage_percentage"),
        "cc_volume", "bt_volume", "coupon_volume",
    )


def kpi_order_value_bands(fact: DataFrame) -> DataFrame:
    """Per order value segment: customers, orders, revenue, mean order, share
    of all orders and completion rate."""
    g = fact.groupBy("order_value_segment").agg(
        F.count_distinct("customer_id").alias("customers_in_segment"),
        F.count_distinct("order_id").alias("orders_count"),
        money(F.sum("total_order_amount")).alias("segment_revenue"),
        mean("total_order_amount").alias("avg_order_value"),
        F.count_if("is_completed").alias("_done"),
        F.count(F.lit(1)).alias("_rows"),
    )
    g = g.withColumn("_all", fact.agg(F.count_distinct("order_id")).scalar())
    return g.select(
        "order_value_segment", "customers_in_segment", "orders_count", "segment_revenue",
        "avg_order_value",
        pct("orders_count", "_all").alias("orders_percentage"),
        pct("_done", "_rows").alias("completion_rate"),
    )


def kpi_top_customers(fact: DataFrame, k: int = DEFAULT.top_customers) -> DataFrame:
    """The k named customers with the most revenue over orders of any status."""
    g = fact.where(F.col("customer_name").isNotNull()).groupBy(
        "customer_id", "customer_name", "customer_segment").agg(
        F.sum("total_order_amount").alias("_rev"),
        F.count_distinct("order_id").alias("orders_count"),
        mean("total_order_amount").alias("aov"),
        F.max("order_date").alias("last_order_date"),
    )
    top = g.orderBy(F.desc_nulls_last("_rev"), F.asc_nulls_first("customer_id"),
                    F.asc_nulls_first("customer_name")).limit(k)
    return top.select(
        F.concat(F.col("customer_name"), F.lit(" (ID: "), F.col("customer_id").cast("string"),
                 F.lit(")")).alias("customer_label"),
        "customer_id", "customer_segment", "orders_count",
        money(F.col("_rev")).alias("revenue"), "aov", "last_order_date",
    )


DASHBOARD_SCHEMA = (
    "section string, category string, total_customers bigint, orders_count bigint, "
    "revenue decimal(18,2), aov decimal(18,2), completion_rate_pct decimal(18,2), "
    "active_customers_30d bigint, orders_30d bigint, revenue_30d decimal(18,2), "
    "revenue_growth_pct decimal(18,2), additional_metric_1 decimal(18,2), "
    "additional_metric_2 decimal(18,2), generated_at timestamp"
)

SECTION_ORDER = ["BUSINESS_OVERVIEW", "CUSTOMER_SEGMENTS", "MONTHLY_TRENDS", "PAYMENT_METHODS",
                 "ORDER_VALUE_SEGMENTS", "TOP_CUSTOMERS"]


def executive_dashboard(fact: DataFrame, dimension: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The six KPI sections in one table, sorted by section, then revenue descending.

    Columns are shared across sections: for CUSTOMER_SEGMENTS ``aov`` is the
    mean spend per customer, ``completion_rate_pct`` the share of customers and
    the three 30-day columns the Active, Churned and Never Ordered counts; for
    PAYMENT_METHODS ``completion_rate_pct`` is the usage share and the two
    additional metrics are card and bank volume; for ORDER_VALUE_SEGMENTS
    ``revenue_growth_pct`` is the share of orders.
    """
    lit = F.lit
    overview = kpi_overview(fact, s).select(
        lit("BUSINESS_OVERVIEW").alias("section"), lit("Total Metrics").alias("category"),
        "total_customers", F.col("total_orders").alias("orders_count"),
        F.col("total_revenue").alias("revenue"), F.col("avg_order_value").alias("aov"),
        "completion_rate_pct", "active_customers_30d", "orders_30d", "revenue_30d")
    segments = kpi_customer_segments(dimension).select(
        lit("CUSTOMER_SEGMENTS").alias("section"), F.col("customer_segment").alias("category"),
        "total_customers", lit(0).alias("orders_count"),
        F.col("segment_revenue").alias("revenue"), F.col("avg_customer_value").alias("aov"),
        F.col("customer_percentage").alias("completion_rate_pct"),
        F.col("active_count").alias("active_customers_30d"),
        F.col("churned_count").alias("orders_30d"),
        F.col("never_ordered_count").alias("revenue_30d"))
    trends = kpi_monthly_trends(fact).select(
        lit("MONTHLY_TRENDS").alias("section"), F.col("month_label").alias("category"),
        F.col("monthly_customers").alias("total_customers"),
        F.col("monthly_orders").alias("orders_count"),
        F.col("monthly_revenue").alias("revenue"), F.col("monthly_aov").alias("aov"),
        "revenue_growth_pct")
    mix = kpi_payment_mix(fact).select(
        lit("PAYMENT_METHODS").alias("section"), F.col("payment_mix").alias("category"),
        "orders_count", F.col("payment_revenue").alias("revenue"),
        F.col("avg_transaction").alias("aov"),
        F.col("usage_percentage").alias("completion_rate_pct"),
        F.col("cc_volume").alias("additional_metric_1"),
        F.col("bt_volume").alias("additional_metric_2"))
    bands = kpi_order_value_bands(fact).select(
        lit("ORDER_VALUE_SEGMENTS").alias("section"), F.col("order_value_segment").alias("category"),
        F.col("customers_in_segment").alias("total_customers"), "orders_count",
        F.col("segment_revenue").alias("revenue"), F.col("avg_order_value").alias("aov"),
        F.col("completion_rate").alias("completion_rate_pct"),
        F.col("orders_percentage").alias("revenue_growth_pct"))
    top = kpi_top_customers(fact, s.top_customers).select(
        lit("TOP_CUSTOMERS").alias("section"), F.col("customer_label").alias("category"),
        lit(1).alias("total_customers"), "orders_count", "revenue", "aov")
    out = stack_reports([overview, segments, trends, mix, bands, top], DASHBOARD_SCHEMA,
                        {"generated_at": lit(s.run_ts)})
    return out.orderBy(labels.ordinal(F.col("section"), SECTION_ORDER), F.desc_nulls_last("revenue"))


def dashboard_consistency_test(dashboard: DataFrame) -> DataFrame:
    """Dashboard rows that break a business invariant: a mean order more than
    one cent away from revenue / orders, a rate outside 0-100, more active
    than total customers, or a negative order count. A comparison with NULL
    is not a violation."""
    d = dashboard
    per_order = F.try_divide(F.col("revenue"), F.col("orders_count").cast("decimal(20,0)"))
    broken = [
        (F.col("orders_count") > 0) & (F.abs(F.col("aov") - per_order) > F.lit(0.01)),
        (F.col("completion_rate_pct") < 0) | (F.col("completion_rate_pct") > 100),
        F.col("active_customers_30d") > F.col("total_customers"),
        F.col("orders_count") < 0,
    ]
    cond = F.lit(False)
    for b in broken:
        cond = cond | F.coalesce(b, F.lit(False))
    return d.where(cond).select(
        F.lit("Business logic inconsistency detected").alias("test_failure_reason"),
        "section", "category", "total_customers", "orders_count", "revenue", "aov",
        "completion_rate_pct")


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per weekday of order date."""
    f = fact.where(F.col("order_date").isNotNull())
    g = f.groupBy("order_day_name").agg(
        F.min(calendar.weekday_number(F.col("order_date"))).alias("weekday_number"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("is_completed"), F.col("order_id"))).alias("completed_orders"),
        money(F.sum("total_order_amount")).alias("revenue"),
        ratio(F.sum("total_order_amount"), F.count(F.lit(1))).alias("avg_order_value"),
    )
    return g.select("order_day_name", F.col("weekday_number").cast("int"), "orders",
                    "completed_orders", "revenue", "avg_order_value")
