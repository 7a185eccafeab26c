"""Approximate statistics for very large inputs: distinct visitors, order-value
quantiles and quintile cut points.

All three use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
partial sketches combine map-side and no group's raw values are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar

# relative standard deviation of the distinct-count sketch: 32,768 registers
# (about 26 KB per group); coarser sketches let a register collision move a
# small day's count by more than 10%
DISTINCT_RSD = 0.007
# quantile summary accuracy: rank error is at most 1 / accuracy of the row count
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(site_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact event rows and estimated distinct visitors and logged-in customers."""
    return site_events.groupBy(calendar.utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events_exact"),
        F.approx_count_distinct("visitor_id", rsd).alias("approx_visitors"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: paid orders and approximate median, 90th and 99th percentile of paid totals."""
    paid = fact.where((F.col("total_order_amount") > 0) & F.col("order_date").isNotNull())
    q = F.percentile_approx("total_order_amount", [0.5, 0.9, 0.99], accuracy)
    g = paid.groupBy(calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("paid_orders"), q.alias("_q"))
    return g.select("order_month", "paid_orders",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_monetary_quintiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Monetary score 1-5 from approximate 20/40/60/80% cut points: one plus
    the number of cut points strictly below the customer's spend."""
    cuts = metrics.agg(F.percentile_approx("monetary_total", [0.2, 0.4, 0.6, 0.8], accuracy)).scalar()
    m = F.col("monetary_total")
    below = sum(F.when(cuts[i] < m, 1).otherwise(0) for i in range(4))
    return metrics.select("customer_id", "customer_name", "monetary_total",
                          (below + 1).cast("int").alias("approx_monetary_score"))
