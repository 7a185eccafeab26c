"""Customer cohorts: customers grouped by the month of their first completed
order, followed month by month.

The cohort month of each order comes from a per-customer aggregate joined
back on the customer key rather than from a window over each customer's
orders: the aggregate combines map-side, no customer's orders are sorted, and the
join splits customers with very many orders over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar, labels
from orderlens.functions.money import mean, money, pct, ratio
from orderlens.operators.hot_keys import join_hot_keys
from orderlens.operators.stack import stack_reports
from orderlens.plans.dashboard import with_payment_mix
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.store import scratch_table


def completed_fact(fact: DataFrame) -> DataFrame:
    """Completed fact rows with a known customer and date."""
    return fact.where(F.col("is_completed") & F.col("customer_id").isNotNull()
                      & F.col("order_date").isNotNull())


def cohort_assignment(fact: DataFrame) -> DataFrame:
    """Per customer with completed orders: first and last completed date,
    cohort month, distinct orders and completed spend."""
    return (
        completed_fact(fact)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("total_orders"),
            money(F.sum("total_order_amount")).alias("total_spent"),
        )
        .select("customer_id", "first_order_date", "last_order_date",
                calendar.month_start(F.col("first_order_date")).alias("cohort_month"),
                "total_orders", "total_spent")
    )


def cohort_activity(fact: DataFrame) -> DataFrame:
    """Each completed order with its customer's cohort month, its own month
    and the whole months elapsed since the cohort month."""
    done = completed_fact(fact)
    cohorts = scratch_table(done.groupBy("customer_id").agg(
        calendar.month_start(F.min("order_date")).alias("cohort_month"), F.count("*").alias("rows")), "cohort-months")
    a = join_hot_keys(done, cohorts.drop("rows"), "customer_id", cohorts.select("customer_id", "rows"), "order_id", "inner")
    order_month = calendar.month_start(F.col("order_date"))
    return a.select(
        "order_id",
        "customer_id",
        "cohort_month",
        order_month.alias("order_month"),
        calendar.months_between_starts(F.col("cohort_month"), order_month).alias("period_number"),
        "total_order_amount",
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per cohort month and period with orders: active and paying customers,
    revenue, cohort size, retention % and revenue per active customer.

    Customers are first reduced to one row per (cohort, period, customer), so
    both distinct counts come from one plain aggregate without row expansion.
    """
    act = cohort_activity(fact)
    per_customer = act.groupBy("cohort_month", "period_number", "customer_id").agg(
        F.sum("total_order_amount").alias("revenue"),
        F.max(F.col("total_order_amount") > 0).alias("paying"),
    )
    g = per_customer.groupBy("cohort_month", "period_number").agg(
        F.count(F.lit(1)).alias("customers_active"),
        F.count_if("paying").alias("paying_customers"),
        money(F.sum("revenue")).alias("revenue_period"),
    )
    # one row per cohort and period: a small table, so the per-cohort window is cheap
    w = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("period_number") == 0, F.col("customers_active"))).over(w)
    g = g.withColumn("cohort_size", size)
    return g.select(
        "cohort_month",
        "period_number",
        labels.period_label(F.col("period_number")).alias("period_description"),
        "cohort_size",
        "customers_active",
        "paying_customers",
        "revenue_period",
        pct("customers_active", "cohort_size").alias("retention_rate"),
        ratio("revenue_period", "customers_active").alias("avg_revenue_per_customer"),
    )


def cohort_payment_mix(fact: DataFrame) -> DataFrame:
    """Per cohort month and payment mix of the customers' first orders: customers, their
    share of the cohort, and how many have a completed order in a later month, next to
    the whole cohort's rate."""
    paid = with_payment_mix(completed_fact(fact))
    mix = F.when(F.col("total_order_amount") > 0, F.col("payment_mix")).otherwise(F.lit("No Payment"))
    first = F.struct(F.col("order_date").isNull(), "order_date", F.col("order_id").isNull(), "order_id", mix.alias("mix"))
    month = calendar.month_start
    buyers = paid.groupBy("customer_id").agg(
        month(F.min("order_date")).alias("cohort_month"), month(F.max("order_date")).alias("_last"), F.min(first).alias("_first"))
    g = buyers.groupBy("cohort_month", F.col("_first.mix").alias("payment_mix")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("_last") > F.col("cohort_month")).alias("retained_customers"))
    cohort = Window.partitionBy("cohort_month")
    g = g.withColumns({"_size": F.sum("customers").over(cohort), "_retained": F.sum("retained_customers").over(cohort)})
    return g.select("cohort_month", "payment_mix", "customers", pct("customers", "_size").alias("share_pct"), "retained_customers",
                    pct("retained_customers", "customers").alias("retention_rate"),
                    pct("_retained", "_size").alias("cohort_retention_rate"))


def cohort_summary(fact: DataFrame) -> DataFrame:
    """Per cohort month: size, mean orders and lifetime value, revenue, mean
    lifespan, and one-time / repeat / loyal buyer counts and shares."""
    a = cohort_assignment(fact).withColumn(
        "lifespan", F.datediff("last_order_date", "first_order_date"))
    n = F.col("total_orders")
    g = a.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        mean("total_orders").alias("avg_orders_per_customer"),
        mean("total_spent").alias("avg_customer_ltv"),
        money(F.sum("total_spent")).alias("total_cohort_revenue"),
        mean("lifespan", 1).alias("avg_customer_lifespan_days"),
        F.count_if(n == 1).alias("one_time_buyers"),
        F.count_if(n.between(2, 4)).alias("repeat_buyers_2_4"),
        F.count_if(n >= 5).alias("loyal_customers_5plus"),
    )
    return g.select(
        "*",
        pct("one_time_buyers", "cohort_size").alias("one_time_buyer_pct"),
        pct(F.col("cohort_size") - F.col("one_time_buyers"), "cohort_size").alias("repeat_buyer_pct"),
    )


COHORT_REPORT_SCHEMA = (
    "analysis_type string, cohort_month date, period_number int, period_description string, "
    "cohort_size bigint, customers_active bigint, retention_rate decimal(18,2), "
    "revenue_period decimal(18,2), paying_customers bigint, avg_revenue_per_customer decimal(18,2), "
    "generated_at timestamp"
)


def cohort_report(fact: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Retention rows stacked with one summary row per cohort.

    In the COHORT_SUMMARY rows ``retention_rate`` is the repeat-buyer share,
    ``revenue_period`` the lifetime revenue, ``paying_customers`` the buyers
    with more than one order and ``avg_revenue_per_customer`` the mean
    lifetime value. Sorted by cohort month, then period (summary first).
    """
    ret = cohort_retention(fact).withColumn("analysis_type", F.lit("COHORT_RETENTION"))
    summ = cohort_summary(fact).select(
        F.lit("COHORT_SUMMARY").alias("analysis_type"),
        "cohort_month",
        F.lit("Cohort Overview").alias("period_description"),
        "cohort_size",
        F.col("repeat_buyer_pct").alias("retention_rate"),
        F.col("total_cohort_revenue").alias("revenue_period"),
        (F.col("cohort_size") - F.col("one_time_buyers")).alias("paying_customers"),
        F.col("avg_customer_ltv").alias("avg_revenue_per_customer"),
    )
    out = stack_reports([ret, summ], COHORT_REPORT_SCHEMA, {"generated_at": F.lit(s.run_ts)})
    return in_cohort_order(out)


def in_cohort_order(report: DataFrame) -> DataFrame:
    """The cohort report by cohort, then period; a cohort's summary row comes first."""
    return report.orderBy(F.asc_nulls_first("cohort_month"), F.asc_nulls_first("period_number"))


def cohort_data_test(report: DataFrame) -> DataFrame:
    """One failure row when the cohort report is empty, else no rows.

    Only the first row is looked for, so a full report is not counted.
    """
    n = report.limit(1).agg(F.count(F.lit(1)).alias("report_rows"))
    return n.where(F.col("report_rows") == 0).select(
        F.lit("No data found in customer cohorts").alias("test_failure_reason"), "report_rows")


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Per order month: completed revenue and customers in their first buying
    month versus returning customers."""
    act = cohort_activity(fact)
    is_new = F.col("period_number") == 0
    per_customer = act.groupBy("order_month", "customer_id").agg(
        F.sum(F.when(is_new, F.col("total_order_amount"))).alias("new_rev"),
        F.sum(F.when(~is_new, F.col("total_order_amount"))).alias("ret_rev"),
        F.max(is_new).alias("was_new"),
        F.max(~is_new).alias("was_returning"),
    )
    g = per_customer.groupBy("order_month").agg(
        F.count_if("was_new").alias("new_customers"),
        money(F.coalesce(F.sum("new_rev"), F.lit(0))).alias("new_revenue"),
        F.count_if("was_returning").alias("returning_customers"),
        money(F.coalesce(F.sum("ret_rev"), F.lit(0))).alias("returning_revenue"),
    )
    return g


def cohort_revenue_retention(fact: DataFrame) -> DataFrame:
    """Per cohort month and period: revenue as a share of the cohort's
    period-0 revenue, next to the customer retention rate, to tell whether
    the customers who stay also keep spending."""
    r = cohort_retention(fact)
    # one row per cohort and period: a small table
    base = F.max(F.when(F.col("period_number") == 0, F.col("revenue_period"))).over(
        Window.partitionBy("cohort_month"))
    r = r.withColumn("period0_revenue", base)
    return r.select(
        "cohort_month", "period_number", "revenue_period", "period0_revenue",
        pct("revenue_period", "period0_revenue").alias("revenue_retention_pct"), "retention_rate")
