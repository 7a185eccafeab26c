"""Held-out quality of the predictive jobs and basic sanity of the forecasts."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.jobs import learning
from orderlens.plans import learning as plans


def test_churn_auc_on_held_out_customers(spark, sf_dir):
    scored = learning.churn_propensity(spark, sf_dir).cache()
    assert scored.where("churn_probability < 0 or churn_probability > 1").count() == 0
    held = scored.where("customer_id % 5 = 0").withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.65, auc


def test_spend_forecast_beats_median_on_held_out_customers(spark, sf_dir):
    out = learning.spend_forecast_180d(spark, sf_dir).cache()
    assert out.where("predicted_spend < 0").count() == 0
    train = out.where("customer_id % 5 != 0")
    median = train.approxQuantile("actual_spend", [0.5], 0.0)[0]
    held = out.where("customer_id % 5 = 0")
    model_mae = held.agg(F.avg(F.abs(F.col("predicted_spend") - F.col("actual_spend")))).first()[0]
    base_mae = held.agg(F.avg(F.abs(F.lit(median) - F.col("actual_spend")))).first()[0]
    assert model_mae <= 0.9 * base_mae, (model_mae, base_mae)


def test_revenue_forecast_has_three_future_months(spark, sf_dir):
    rows = learning.monthly_revenue_forecast(spark, sf_dir).orderBy("forecast_month").collect()
    assert [str(r.forecast_month) for r in rows] == ["2025-07-01", "2025-08-01", "2025-09-01"]
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_kmeans_assigns_every_rfm_customer(spark, sf_dir):
    out = learning.customer_kmeans_segments(spark, sf_dir)
    from orderlens.jobs import reports
    assert out.count() == reports.rfm_metrics(spark, sf_dir).count()
    assert out.select("cluster").distinct().count() == 4


def test_kmeans_takes_metrics_aggregated_after_a_sort_merge_join(spark):
    def part(name, values):
        return spark.range(20_000).select(F.col("id").alias("customer_id"), values.alias(name))

    spend = part("monetary_total", (F.col("id") % 97).cast("decimal(18,2)"))
    joined = part("recency_days", F.col("id") % 300).join(spend.hint("merge"), "customer_id")
    metrics = joined.groupBy("customer_id").agg(
        F.lit("Ann").alias("customer_name"), F.max("recency_days").alias("recency_days"), F.count("*").alias("frequency_orders"),
        F.sum("monetary_total").alias("monetary_total"))
    out = plans.customer_kmeans_segments(metrics)
    assert out.count() == 20_000
    assert out.select("cluster").distinct().count() == 4
