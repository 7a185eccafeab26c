"""Business summary: monthly performance, customer acquisition and top spenders.

All monthly figures group the order fact by calendar month with map-side
partial aggregation; the only global orderings (top-k) are cut to k rows
first, so no task ever sees more than k rows of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import money, ratio
from orderlens.operators.stack import stack_reports
from orderlens.settings import DEFAULT, Settings


def customer_acquisition(dimension: DataFrame) -> DataFrame:
    """New customers per month of their first order (any status); one count per dimension row."""
    d = F.col("first_order_date")
    return (
        dimension.where(d.isNotNull())
        .groupBy(F.year(d).alias("acquisition_year"), F.month(d).alias("acquisition_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def monthly_performance(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per calendar month of order date: order counts, customers, revenue (returns
    included), mean order, coupon total, completion rate, card and coupon order
    counts, new customers and the lifetime-value estimate revenue / customers."""
    f = fact.where(F.col("order_date").isNotNull())
    m = (
        f.groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if("is_completed").alias("completed_orders"),
            F.count_if("is_returned").alias("returned_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money(F.sum("total_order_amount")).alias("total_revenue"),
            money(F.sum("amount_coupon")).alias("total_coupon_used"),
            F.count_if(F.col("used_credit_card") == 1).alias("orders_with_credit_card"),
            F.count_if(F.col("used_coupon") == 1).alias("orders_with_coupon"),
        )
    )
    acq = customer_acquisition(dimension).withColumnsRenamed(
        {"acquisition_year": "order_year", "acquisition_month": "order_month"})
    m = m.join(acq, ["order_year", "order_month"], "left")
    return m.select(
        F.concat(F.col("order_year").cast("string"), F.lit("-"),
                 F.lpad(F.col("order_month").cast("string"), 2, "0")).alias("period"),
        "order_year",
        "order_month",
        "total_orders",
        "completed_orders",
        "returned_orders",
        "unique_customers",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        "total_coupon_used",
        ratio("completed_orders", "total_orders", 2, scale=100).alias("completion_rate_pct"),
        "orders_with_credit_card",
        "orders_with_coupon",
        "new_customers",
        F.coalesce(ratio("total_revenue", "unique_customers"), F.lit(0).cast("decimal(18,2)"))
        .alias("customer_ltv_estimate"),
    )


def top_spenders(dimension: DataFrame, k: int = DEFAULT.top_spenders) -> DataFrame:
    """The k customers with the highest completed spend, with a rank that
    shares ties and leaves gaps. Ties in order are broken by id, then name."""
    top = (
        dimension.where(F.col("total_spent_usd") > 0)
        .select("customer_id", "full_name", "total_orders", "total_spent_usd")
        .orderBy(F.desc("total_spent_usd"), F.asc_nulls_first("customer_id"),
                 F.asc_nulls_first("full_name"))
        .limit(k)
    )
    # at most k rows reach this window
    w = Window.orderBy(F.desc("total_spent_usd"))
    return top.select(
        F.rank().over(w).cast("int").alias("spend_rank"),
        "customer_id",
        "full_name",
        "total_orders",
        "total_spent_usd",
        ratio("total_spent_usd", "total_orders").alias("avg_spend_per_order"),
    )


BUSINESS_SUMMARY_SCHEMA = (
    "report_type string, period string, total_orders bigint, completed_orders bigint, "
    "returned_orders bigint, unique_customers bigint, total_revenue decimal(18,2), "
    "avg_order_value decimal(24,6), completion_rate_pct decimal(18,2), "
    "total_coupon_used decimal(18,2), new_customers bigint, customer_ltv_estimate decimal(18,2), "
    "report_generated_at timestamp"
)


def business_summary(fact: DataFrame, dimension: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Monthly performance stacked with the top spenders in one shared layout.

    In the TOP_CUSTOMERS rows, ``period`` holds the customer's full name,
    ``completion_rate_pct`` the spend rank, ``total_revenue`` and
    ``customer_ltv_estimate`` the completed spend, and ``avg_order_value`` the
    spend per order of any status. Sorted by report type, then period.
    """
    monthly = monthly_performance(fact, dimension).select(
        F.lit("MONTHLY_PERFORMANCE").alias("report_type"),
        "period", "total_orders", "completed_orders", "returned_orders", "unique_customers",
        "total_revenue",
        ratio("total_revenue", "total_orders", 6).alias("avg_order_value"),
        "completion_rate_pct", "total_coupon_used", "new_customers", "customer_ltv_estimate",
    )
    top = top_spenders(dimension, s.top_spenders).select(
        F.lit("TOP_CUSTOMERS").alias("report_type"),
        F.col("full_name").alias("period"),
        "total_orders",
        F.lit(0).alias("completed_orders"),
        F.lit(0).alias("returned_orders"),
        F.lit(1).alias("unique_customers"),
        F.col("total_spent_usd").alias("total_revenue"),
        F.col("avg_spend_per_order").alias("avg_order_value"),
        F.col("spend_rank").alias("completion_rate_pct"),
        F.lit(0).alias("total_coupon_used"),
        F.lit(0).alias("new_customers"),
        F.col("total_spent_usd").alias("customer_ltv_estimate"),
    )
    out = stack_reports([monthly, top], BUSINESS_SUMMARY_SCHEMA,
                        {"report_generated_at": F.lit(s.run_ts)})
    return in_summary_order(out)


def in_summary_order(report: DataFrame) -> DataFrame:
    """The business summary by report type, then period."""
    return report.orderBy(F.asc_nulls_first("report_type"), F.asc_nulls_first("period"))

