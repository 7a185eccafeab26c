"""How many customers were active, at risk or churned at past month ends.

A customer's status changes a few times per order at most, whatever the number
of month ends. So each customer's orders become dated changes of status, the
changes are counted, and running totals of the counts give the customers at
every month end. No table of customers times month ends is made.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import labels
from orderlens.settings import DEFAULT, Settings

SHORTEST_MONTH = 28
NEVER = "Never Ordered"


def status_changes(raw_customers: DataFrame, raw_orders: DataFrame, first: date, last: date, s: Settings = DEFAULT) -> DataFrame:
    """``customer_id``, ``month``, ``before`` and ``customer_status`` for each month end at which the
    status differs from that of the month end before.

    ``month`` counts month ends from ``first`` (0). Only each customer's last order
    date in a month matters, so a customer with very many orders has no more
    rows than there are months.
    """
    start = F.trunc(F.lit(first), "month")
    months = (last.year - first.year) * 12 + last.month - first.month
    month = F.greatest(F.lit(0), F.months_between(F.trunc("order_date", "month"), start).cast("int"))
    known = raw_customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct()
    ordered = (raw_orders.where(F.col("user_id").isNotNull() & (F.col("order_date") <= F.lit(last)))
               .groupBy(F.col("user_id").alias("customer_id"), month.alias("ordered")).agg(F.max("order_date").alias("order_date"))
               .join(known, "customer_id", "left_semi"))
    by_time = Window.partitionBy("customer_id").orderBy("ordered")
    until = F.coalesce(F.lead("ordered").over(by_time) - 1, F.lit(months))
    settled = F.col("ordered") + s.churn_days // SHORTEST_MONTH + 1  # from then on it is churned
    dated = ordered.withColumn("until", F.least(until, settled)).withColumn("month", F.explode(F.sequence("ordered", "until")))
    days = F.datediff(F.last_day(F.add_months(start, F.col("month"))), F.col("order_date"))
    statuses = dated.select("customer_id", "month", labels.customer_status(days, s).alias("customer_status"))
    before = F.lag("customer_status", 1, NEVER).over(Window.partitionBy("customer_id").orderBy("month"))
    return statuses.withColumn("before", before).where(F.col("before") != F.col("customer_status"))


def customer_status_history(raw_customers: DataFrame, raw_orders: DataFrame, first: date = date(2022, 1, 31),
                            last: date = date(2025, 6, 30), s: Settings = DEFAULT) -> DataFrame:
    """Customers per month end from ``first`` to ``last`` and status, and how many of them had
    another status at the month end before (null at the first)."""
    changes = status_changes(raw_customers, raw_orders, first, last, s).groupBy("month", "before", "customer_status").agg(
        F.count("*").alias("moved"))
    everyone = raw_customers.agg(F.count_distinct("id").alias("more")).select(
        F.lit(0).alias("month"), F.lit(NEVER).alias("customer_status"), "more", F.lit(0).cast("long").alias("entered"))
    into = changes.select("month", "customer_status", F.col("moved").alias("more"), F.col("moved").alias("entered"))
    out_of = changes.select("month", F.col("before").alias("customer_status"), (-F.col("moved")).alias("more"), F.lit(0).cast("long").alias("entered"))
    months = (last.year - first.year) * 12 + last.month - first.month
    totals = everyone.unionByName(into).unionByName(out_of)
    # from here on there is at most one row per month end and status
    statuses = totals.select("customer_status").distinct().withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months))))
    monthly = statuses.join(totals.groupBy("month", "customer_status").agg(F.sum("more").alias("more"), F.sum("entered").alias("entered")),
                            ["month", "customer_status"], "left")
    running = Window.partitionBy("customer_status").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    entered = F.when(F.col("month") > 0, F.coalesce("entered", F.lit(0).cast("long")))
    return monthly.withColumn("customers", F.sum(F.coalesce("more", F.lit(0))).over(running)).where("customers > 0").select(
        F.last_day(F.add_months(F.trunc(F.lit(first), "month"), F.col("month"))).alias("as_of"), "customer_status", "customers", entered.alias("entered"))
