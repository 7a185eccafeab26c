"""Jobs for the analytics reports: cohorts, RFM segmentation and the
executive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import dataset_store, marts
from orderlens.plans import cohorts, dashboard, rfm
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.store import publish_view


def cohort_assignment(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per customer with completed orders: first and last completed date, cohort month, distinct
    orders and completed spend."""
    return cohorts.cohort_assignment(marts(spark, data_dir, s).fact)


def cohort_activity(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Each completed order with its customer's cohort month, its own month and the whole months
    elapsed since the cohort month."""
    return cohorts.cohort_activity(marts(spark, data_dir, s).fact)


def cohort_retention(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per cohort month and period with orders: active and paying customers, revenue, cohort size,
    retention % and revenue per active customer."""
    return cohorts.cohort_retention(marts(spark, data_dir, s).fact)


def cohort_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per cohort month: size, mean orders and lifetime value, revenue, mean lifespan, and one-time
    / repeat / loyal buyer counts and shares."""
    return cohorts.cohort_summary(marts(spark, data_dir, s).fact)


def cohort_report(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build the cohort report and store it as a table; its rows come back in order."""
    report = cohorts.cohort_report(marts(spark, data_dir, s, materialize=True).fact, s)
    return cohorts.in_cohort_order(dataset_store(spark, data_dir, "warehouse").publish(report, "analytics_customer_cohorts"))


def cohort_data_test(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Fail (one row) when the cohort report is empty; the result is stored as
    the test's failing rows."""
    failures = cohorts.cohort_data_test(cohorts.cohort_report(marts(spark, data_dir, s, materialize=True).fact, s))
    return dataset_store(spark, data_dir, "warehouse").publish(failures, "test_results/assert_cohorts_has_data")


def cohort_payment_mix(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per cohort month and payment mix of the first order: customers, their share, and how many
    bought again in a later month, next to the cohort's own rate."""
    return cohorts.cohort_payment_mix(marts(spark, data_dir, s).fact)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per order month: completed revenue and customers in their first buying month versus returning
    customers."""
    return cohorts.new_vs_returning_revenue(marts(spark, data_dir, s).fact)


def _metrics(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    m = marts(spark, data_dir, s)
    return rfm.rfm_metrics(m.fact, m.dimension, m.settings)


def rfm_metrics(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per known customer over completed orders: recency, dates, orders, active months, spend,
    lifespan, coupon and high-value orders, card and coupon totals."""
    return _metrics(spark, data_dir, s)


def rfm_scores(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Exact recency, frequency and monetary quintile scores of every RFM customer."""
    return rfm.rfm_scores(_metrics(spark, data_dir, s))


def rfm_segments(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Each scored customer's RFM segment, action priority and value score."""
    return rfm.rfm_segments(_metrics(spark, data_dir, s))


def rfm_segment_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per RFM segment and action priority: customers, share, value and mean RFM inputs."""
    return rfm.rfm_segment_summary(_metrics(spark, data_dir, s))


def rfm_report(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Build the RFM report and store it as a table; its rows come back in order."""
    report = rfm.rfm_report(_metrics(spark, data_dir, s), s)
    return rfm.in_rfm_order(dataset_store(spark, data_dir, "warehouse").publish(report, "analytics_rfm_segmentation"))


def customer_value_tiers(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Every dimension row labelled VIP, Premium, Regular or Basic from completed spend and
    completed order count."""
    return rfm.customer_value_tiers(marts(spark, data_dir, s).dimension)


def kpi_overview(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One row of totals over all orders, plus customers, orders and revenue from ``recent_days``
    before the latest order date onwards."""
    return dashboard.kpi_overview(marts(spark, data_dir, s).fact, s)


def kpi_customer_segments(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per value segment: customers, mean and total completed spend, share of customers, and Active
    / Churned / Never Ordered counts."""
    return dashboard.kpi_customer_segments(marts(spark, data_dir, s).dimension)


def kpi_monthly_trends(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per month with orders: customers, orders, revenue, mean order, and growth over the nearest
    earlier month that has orders."""
    return dashboard.kpi_monthly_trends(marts(spark, data_dir, s).fact)


def kpi_payment_mix(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """For orders with a positive total, per payment mix: orders, revenue, mean, share of paid
    orders, and card, bank and coupon volume."""
    return dashboard.kpi_payment_mix(marts(spark, data_dir, s).fact)


def kpi_order_value_bands(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per order value segment: customers, orders, revenue, mean order, share of all orders and
    completion rate."""
    return dashboard.kpi_order_value_bands(marts(spark, data_dir, s).fact)


def kpi_top_customers(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The k named customers with the most revenue over orders of any status."""
    return dashboard.kpi_top_customers(marts(spark, data_dir, s).fact, s.top_customers)


def executive_dashboard(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Publish the executive dashboard as a view over a dimension and fact stored for it."""
    m = marts(spark, data_dir, s, materialize=True)
    return publish_view(dashboard.executive_dashboard(m.fact, m.dimension, s), "analytics_executive_dashboard")


def dashboard_consistency_test(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Dashboard rows breaking a business invariant, stored as the test's failing rows."""
    m = marts(spark, data_dir, s, materialize=True)
    failures = dashboard.dashboard_consistency_test(dashboard.executive_dashboard(m.fact, m.dimension, s))
    return dataset_store(spark, data_dir, "warehouse").publish(failures, "test_results/assert_business_logic")


def revenue_by_weekday(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Orders, revenue and mean order value per weekday of order date."""
    return dashboard.revenue_by_weekday(marts(spark, data_dir, s).fact)


def cohort_revenue_retention(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per cohort month and period: revenue as a share of the cohort's period-0 revenue, next to the
    customer retention rate, to tell whether the customers who stay also keep spending."""
    return cohorts.cohort_revenue_retention(marts(spark, data_dir, s).fact)


def value_tier_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per value tier: customers, their share, completed spend (total and mean) and mean completed
    orders."""
    return rfm.value_tier_summary(marts(spark, data_dir, s).dimension)


def customer_tier_migration(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per month: customers whose value tier changed with that month's completed orders, by previous
    and new tier."""
    return rfm.customer_tier_migration(marts(spark, data_dir, s).fact)
