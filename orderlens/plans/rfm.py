"""RFM (recency, frequency, monetary) segmentation of customers.

Scores are exact quintiles over all customers, computed with the
range-partitioned tile operator so no global window gathers the customer
base into one task. Metrics are aggregated per customer before the join to
the dimension, so the join carries one row per customer instead of one per
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar, labels
from orderlens.functions.money import mean, money, pct, ratio
from orderlens.operators.quantiles import exact_ntile
from orderlens.operators.stack import stack_reports
from orderlens.settings import DEFAULT, Settings


def rfm_metrics(fact: DataFrame, dimension: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per known customer over completed orders: recency, dates, distinct orders
    and active months, spend and mean order, lifespan + 1, coupon and
    high-value orders, last activity month, card and coupon totals.

    Equivalent to joining every completed fact row to the dimension and
    grouping by the dimension's customer attributes: sums and counts are taken
    per customer first and multiplied through the join exactly as the row
    join would, while distinct counts and dates are unaffected by it.
    """
    f = fact.where(F.col("is_completed") & F.col("order_date").isNotNull()
                   & F.col("customer_id").isNotNull())
    per = f.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency_orders"),
        F.count_distinct(calendar.month_start(F.col("order_date"))).alias("frequency_months_active"),
        F.sum("total_order_amount").alias("_amount"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("used_coupon") == 1).alias("_coupon"),
        F.count_if(F.col("order_value_segment") == "High Value Order").alias("_high"),
        F.sum("amount_credit_card").alias("_card"),
        F.sum("amount_coupon").alias("_coupon_value"),
    )
    dim = dimension.select("customer_id", F.col("full_name").alias("customer_name"),
                           "customer_segment", "customer_status")
    j = per.join(dim, "customer_id")
    g = j.groupBy("customer_id", "customer_name", "customer_segment", "customer_status").agg(
        F.first("first_order_date").alias("first_order_date"),
        F.first("last_order_date").alias("last_order_date"),
        F.first("frequency_orders").alias("frequency_orders"),
        F.first("frequency_months_active").alias("frequency_months_active"),
        money(F.sum("_amount")).alias("monetary_total"),
        F.sum("_amount").alias("_amount"),
        F.sum("_rows").alias("_rows"),
        F.sum("_coupon").alias("coupon_usage_count"),
        F.sum("_high").alias("high_value_orders"),
        money(F.sum("_card")).alias("total_credit_card"),
        money(F.sum("_coupon_value")).alias("total_coupon_value"),
    )
    return g.select(
        "customer_id", "customer_name", "customer_segment", "customer_status",
        F.datediff(F.lit(s.as_of), F.col("last_order_date")).alias("recency_days"),
        "first_order_date", "last_order_date", "frequency_orders", "frequency_months_active",
        "monetary_total",
        ratio("_amount", "_rows").alias("monetary_avg_order"),
        (F.datediff("last_order_date", "first_order_date") + 1).alias("customer_lifespan_days"),
        F.col("coupon_usage_count").cast("long").alias("coupon_usage_count"),
        F.col("high_value_orders").cast("long").alias("high_value_orders"),
        calendar.month_label(F.col("last_order_date")).alias("last_activity_month"),
        "total_credit_card", "total_coupon_value",
    )


def _tie_break():
    return [F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name")]


def score(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """``metrics`` plus the three quintile scores (5 is best) and the RFM string.

    Recency is ordered by days descending (recent customers last), frequency
    and monetary value ascending; ties break by customer id, then name.
    """
    t = exact_ntile(metrics, 5, [F.desc_nulls_last("recency_days")] + _tie_break(),
                    "recency_score", partitions)
    t = exact_ntile(t, 5, [F.asc_nulls_first("frequency_orders")] + _tie_break(),
                    "frequency_score", partitions)
    t = exact_ntile(t, 5, [F.asc_nulls_first("monetary_total")] + _tie_break(),
                    "monetary_score", partitions)
    return t.withColumn("rfm_score", F.concat(
        F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"),
        F.col("monetary_score").cast("string")))


def segment(scored: DataFrame) -> DataFrame:
    """Add segment, action priority and the value score (R+F+M)*100/15 to 1 place."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.withColumns({
        "rfm_segment": labels.rfm_segment(r, f, m),
        "action_priority": labels.action_priority(r, f, m),
        "customer_value_score": ratio(r + f + m, F.lit(15), 1, scale=100),
    })


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """The scores of ``score`` with the RFM inputs, one row per customer."""
    return score(metrics).select(
        "customer_id", "customer_name", "recency_days", "frequency_orders", "monetary_total",
        "recency_score", "frequency_score", "monetary_score", "rfm_score")


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Scores, segment, action priority and value score, one row per customer."""
    return segment(score(metrics)).select(
        "customer_id", "customer_name", "recency_score", "frequency_score", "monetary_score",
        "rfm_score", "rfm_segment", "action_priority", "customer_value_score")


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment and priority: customers and share, value, and means of the
    RFM inputs, score, lifespan and coupon use; high-value order rate."""
    g = segmented.groupBy("rfm_segment", "action_priority").agg(
        F.count(F.lit(1)).alias("customers_count"),
        mean("monetary_total").alias("avg_monetary_value"),
        money(F.sum("monetary_total")).alias("total_segment_value"),
        mean("frequency_orders", 1).alias("avg_frequency"),
        mean("recency_days", 1).alias("avg_recency_days"),
        mean("customer_value_score", 1).alias("avg_value_score"),
        mean("customer_lifespan_days", 1).alias("avg_lifespan_days"),
        mean("coupon_usage_count", 1).alias("avg_coupon_usage"),
        F.sum("high_value_orders").alias("_high"),
        F.sum("frequency_orders").alias("_freq"),
    )
    # one row per segment and priority (at most 55): a tiny global window
    total = F.sum("customers_count").over(Window.partitionBy())
    return g.select(
        "rfm_segment", "action_priority", "customers_count",
        pct(F.col("customers_count"), total).alias("customers_percentage"),
        "avg_monetary_value", "total_segment_value", "avg_frequency", "avg_recency_days",
        "avg_value_score", "avg_lifespan_days", "avg_coupon_usage",
        pct("_high", "_freq").alias("high_value_order_rate"),
    )


def rfm_segment_summary(metrics: DataFrame) -> DataFrame:
    """``segment_summary`` over the scored and segmented metrics."""
    return segment_summary(segment(score(metrics)))


RFM_REPORT_SCHEMA = (
    "analysis_type string, segment_name string, action_priority string, customer_id bigint, "
    "customer_name string, original_segment string, customer_status string, "
    "recency_days decimal(18,1), frequency_orders decimal(18,1), monetary_value decimal(18,2), "
    "customer_value_score decimal(18,1), rfm_score string, last_order_date date, "
    "customer_lifespan_days decimal(18,1), coupon_usage_count decimal(18,1), "
    "high_value_orders bigint, total_credit_card decimal(18,2), total_coupon_value decimal(18,2), "
    "generated_at timestamp"
)


def rfm_report(metrics: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every scored customer stacked with one summary row per segment and priority.

    In SEGMENT_SUMMARY rows the metric columns hold the segment means,
    ``high_value_orders`` the customer count, ``total_credit_card`` the
    segment's total value and ``total_coupon_value`` its share of customers.
    Sorted by analysis type, business priority, then value score descending.
    """
    seg = segment(score(metrics))
    detail = seg.select(
        F.lit("CUSTOMER_DETAIL").alias("analysis_type"),
        F.col("rfm_segment").alias("segment_name"), "action_priority", "customer_id",
        "customer_name", F.col("customer_segment").alias("original_segment"), "customer_status",
        "recency_days", "frequency_orders", F.col("monetary_total").alias("monetary_value"),
        "customer_value_score", "rfm_score", "last_order_date", "customer_lifespan_days",
        "coupon_usage_count", "high_value_orders", "total_credit_card", "total_coupon_value",
    )
    summ = segment_summary(seg).select(
        F.lit("SEGMENT_SUMMARY").alias("analysis_type"),
        F.col("rfm_segment").alias("segment_name"), "action_priority",
        F.lit("SEGMENT OVERVIEW").alias("customer_name"),
        F.col("avg_recency_days").alias("recency_days"),
        F.col("avg_frequency").alias("frequency_orders"),
        F.col("avg_monetary_value").alias("monetary_value"),
        F.col("avg_value_score").alias("customer_value_score"),
        F.col("avg_lifespan_days").alias("customer_lifespan_days"),
        F.col("avg_coupon_usage").alias("coupon_usage_count"),
        F.col("customers_count").alias("high_value_orders"),
        F.col("total_segment_value").alias("total_credit_card"),
        F.col("customers_percentage").alias("total_coupon_value"),
    )
    out = stack_reports([detail, summ], RFM_REPORT_SCHEMA, {"generated_at": F.lit(s.run_ts)})
    return in_rfm_order(out)


def in_rfm_order(report: DataFrame) -> DataFrame:
    """The RFM report by analysis type, business priority and falling value score. The
    customer id settles ties, so that a range sort can spread equal scores."""
    return report.orderBy(
        F.asc_nulls_first("analysis_type"),
        labels.ordinal(F.col("action_priority"), labels.ACTION_PRIORITY_ORDER),
        F.desc_nulls_last("customer_value_score"),
        F.asc_nulls_first("customer_id"),
    )


def customer_value_tiers(dimension: DataFrame) -> DataFrame:
    """Every dimension row labelled VIP, Premium, Regular or Basic from
    completed spend and completed order count."""
    return dimension.select(
        "customer_id", "full_name", "total_spent_usd", "completed_orders",
        labels.value_tier(F.col("total_spent_usd"), F.col("completed_orders")).alias("value_tier"),
    )


def value_tier_summary(dimension: DataFrame) -> DataFrame:
    """Per value tier: customers, their share, completed spend (total and
    mean) and mean completed orders."""
    t = customer_value_tiers(dimension)
    g = t.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.sum("total_spent_usd")).alias("total_spent_usd"),
        mean("total_spent_usd").alias("avg_spent_usd"),
        mean("completed_orders").alias("avg_completed_orders"),
    )
    # one row per tier
    return g.withColumn("customer_share_pct", pct(F.col("customers"), F.sum("customers").over(Window.partitionBy())))


def customer_tier_migration(fact: DataFrame) -> DataFrame:
    """Per month: customers whose value tier changed with that month's
    completed orders, by previous and new tier.

    A customer's tier at the end of a month uses the value-tier rule on the
    running completed revenue and completed order rows up to that month; the
    previous tier is the one after the customer's previous active month, NULL
    for a customer's first buying month. Running totals only grow, so a tier
    can only change in a month with orders.
    """
    done = fact.where(F.col("is_completed") & F.col("customer_id").isNotNull()
                      & F.col("order_date").isNotNull())
    monthly = done.groupBy("customer_id", calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("total_order_amount").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    # one row per customer and active month: a customer's window spans at most the months of history
    w = Window.partitionBy("customer_id").orderBy("order_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = monthly.withColumns({
        "_cum_rev": F.sum("_rev").over(running), "_cum_orders": F.sum("_orders").over(running)})
    m = m.withColumn("to_tier", labels.value_tier(F.col("_cum_rev"), F.col("_cum_orders")))
    m = m.withColumn("from_tier", F.lag("to_tier").over(w))
    moved = m.where(F.col("from_tier").isNull() | (F.col("from_tier") != F.col("to_tier")))
    return moved.groupBy("order_month", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customers"))
