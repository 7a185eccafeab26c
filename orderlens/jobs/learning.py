"""Jobs for the predictive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.common import marts, raw_tables
from orderlens.plans import learning, rfm
from orderlens.settings import DEFAULT, Settings


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer places no order in the ``horizon`` days after ``cutoff``, learned
    by gradient-boosted trees on customers outside the hold-out, for every customer with history."""
    raw = raw_tables(spark, data_dir)
    return learning.churn_propensity(raw.orders, raw.payments)


def spend_forecast_180d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each customer's completed spend in the ``horizon`` days after ``cutoff``."""
    raw = raw_tables(spark, data_dir)
    return learning.spend_forecast(raw.orders, raw.payments)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Revenue of the next ``months_ahead`` calendar months from a linear model of the monthly
    history with a trend and November / December terms."""
    return learning.monthly_revenue_forecast(marts(spark, data_dir, s).fact)


def customer_kmeans_segments(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Cluster RFM customers into ``k`` groups on standardised recency, frequency and monetary
    value; Lloyd iterations run until the centres move less than ``tol``."""
    m = marts(spark, data_dir, s)
    return learning.customer_kmeans_segments(rfm.rfm_metrics(m.fact, m.dimension, m.settings))
