"""Predictive jobs on order history: churn propensity, 180-day spend
forecast, monthly revenue forecast and k-means customer segments.

Features are built with DataFrame aggregates (one row per customer) and the
models are Spark MLlib estimators, so both feature building and training
run distributed. Features only use rows dated before the cutoff; labels only
rows after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.functions.money import cents_to_usd, money
from orderlens.sources.store import scratch_table

CUTOFF = date(2025, 1, 1)
HORIZON_DAYS = 180
FEATURES = [
    "orders", "completed_orders", "returned_orders", "recency_days", "tenure_days", "active_months",
    "orders_90d", "orders_180d", "orders_365d", "spend", "completed_spend", "completed_spend_180d",
    "completed_spend_365d", "mean_payment", "coupon_payments", "card_payments",
]


def holdout(customer_id) -> F.Column:
    """Customers kept out of training for evaluation: every fifth id."""
    return (customer_id % 5) == 0


def customer_features(raw_orders: DataFrame, raw_payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """One row per customer with an order before ``cutoff``: order counts,
    recency, tenure, activity and spend features from rows before it."""
    o = raw_orders.where(F.col("user_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    pay = raw_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("_cents"),
        F.count_if(F.col("payment_method") == "coupon").alias("_coupon"),
        F.count_if(F.col("payment_method") == "credit_card").alias("_card"),
        F.count(F.lit(1)).alias("_payments"),
    )
    j = o.join(pay, o["id"] == pay["order_id"], "left")
    days_before = F.datediff(F.lit(cutoff), F.col("order_date"))
    done = F.col("status") == "completed"
    usd = F.coalesce(F.col("_cents"), F.lit(0)).cast("double") / 100.0
    g = j.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(done).cast("double").alias("completed_orders"),
        F.count_if(F.col("status").isin("returned", "return_pending")).cast("double").alias("returned_orders"),
        F.min(days_before).cast("double").alias("recency_days"),
        F.max(days_before).cast("double").alias("tenure_days"),
        F.count_distinct(calendar.month_start(F.col("order_date"))).cast("double").alias("active_months"),
        F.count_if(days_before <= 90).cast("double").alias("orders_90d"),
        F.count_if(days_before <= 180).cast("double").alias("orders_180d"),
        F.count_if(days_before <= 365).cast("double").alias("orders_365d"),
        F.sum(usd).alias("spend"),
        F.sum(F.when(done, usd).otherwise(0.0)).alias("completed_spend"),
        F.sum(F.when(done & (days_before <= 180), usd).otherwise(0.0)).alias("completed_spend_180d"),
        F.sum(F.when(done & (days_before <= 365), usd).otherwise(0.0)).alias("completed_spend_365d"),
        F.sum(F.coalesce("_payments", F.lit(0))).alias("_n_pay"),
        F.sum(F.coalesce("_coupon", F.lit(0))).cast("double").alias("coupon_payments"),
        F.sum(F.coalesce("_card", F.lit(0))).cast("double").alias("card_payments"),
    )
    return g.withColumn("mean_payment", F.coalesce(F.col("spend") / F.nullif(F.col("_n_pay"), F.lit(0)),
                                                   F.lit(0.0))).drop("_n_pay")


def churn_labels(raw_orders: DataFrame, cutoff: date = CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Customers with an order in [cutoff, cutoff + horizon): they did not churn."""
    end = cutoff + timedelta(days=horizon)
    return raw_orders.where(F.col("user_id").isNotNull() & (F.col("order_date") >= F.lit(cutoff))
                            & (F.col("order_date") < F.lit(end))).select(
        F.col("user_id").alias("customer_id")).distinct().withColumn("_active", F.lit(True))


def churn_propensity(raw_orders: DataFrame, raw_payments: DataFrame, cutoff: date = CUTOFF,
                     horizon: int = HORIZON_DAYS, seed: int = 7) -> DataFrame:
    """Probability that a customer places no order in the ``horizon`` days
    after ``cutoff``, learned by gradient-boosted trees on customers outside
    the hold-out, for every customer with history."""
    feats = customer_features(raw_orders, raw_payments, cutoff)
    data = feats.join(churn_labels(raw_orders, cutoff, horizon), "customer_id", "left").withColumn(
        "churned", F.col("_active").isNull()).withColumn("label", F.col("churned").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(data.where(~holdout(F.col("customer_id"))))
    scored = model.transform(data)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")


def spend_labels(raw_orders: DataFrame, raw_payments: DataFrame, cutoff: date = CUTOFF,
                 horizon: int = HORIZON_DAYS) -> DataFrame:
    """Completed spend per customer in [cutoff, cutoff + horizon), repeated rows counted again."""
    end = cutoff + timedelta(days=horizon)
    o = raw_orders.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                         & (F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") < F.lit(end)))
    j = o.join(raw_payments.where(F.col("order_id").isNotNull()).select("order_id", "amount"),
               o["id"] == F.col("order_id"))
    return j.groupBy(F.col("user_id").alias("customer_id")).agg(F.sum(cents_to_usd("amount")).alias("_spend"))


def spend_forecast(raw_orders: DataFrame, raw_payments: DataFrame, cutoff: date = CUTOFF,
                   horizon: int = HORIZON_DAYS, seed: int = 7, smoothing: float = 5.0) -> DataFrame:
    """Forecast of each customer's completed spend in the ``horizon`` days after
    ``cutoff``.

    Spend is heavy-tailed (a reseller account buys thousands of times more
    than a typical customer), and trees cannot predict beyond the targets they
    saw. So the trees learn the ratio of future spend to the customer's
    completed spend in the 180 days before the cutoff (plus ``smoothing``
    dollars), with absolute loss weighted by that base: exactly the mean
    absolute error in dollars. The forecast is the predicted ratio times the
    customer's own base, which scales to any spend level.
    """
    feats = customer_features(raw_orders, raw_payments, cutoff)
    base = F.greatest(F.col("completed_spend_180d"), F.lit(0.0)) + F.lit(smoothing)
    data = feats.join(spend_labels(raw_orders, raw_payments, cutoff, horizon), "customer_id", "left") \
        .withColumn("actual_spend", money(F.coalesce("_spend", F.lit(0)))) \
        .withColumn("_base", base) \
        .withColumn("_ratio", F.col("actual_spend").cast("double") / F.col("_base"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(labelCol="_ratio", weightCol="_base", featuresCol="features", lossType="absolute",
                     maxIter=60, maxDepth=4, seed=seed),
    ]).fit(data.where(~holdout(F.col("customer_id"))))
    predicted = F.greatest(F.col("prediction") * F.col("_base"), F.lit(0.0))
    return model.transform(data).select("customer_id", predicted.alias("predicted_spend"), "actual_spend")


def monthly_revenue_forecast(fact: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Revenue of the next ``months_ahead`` calendar months from a linear model
    of the monthly history with a trend and November / December terms.

    The model is fitted on the monthly table (one row per month), so its
    size follows the span of months, not the number of orders.
    """
    m = fact.where(F.col("order_date").isNotNull()).groupBy(
        calendar.month_start(F.col("order_date")).alias("month")).agg(
        F.sum("total_order_amount").cast("double").alias("revenue"))
    first = m.agg(F.min("month")).scalar()
    last = m.agg(F.max("month")).scalar()

    def shape(df: DataFrame) -> DataFrame:
        t = calendar.months_between_starts(first, F.col("month")).cast("double")
        return df.withColumns({
            "t": t, "nov": (F.month("month") == 11).cast("double"), "dec": (F.month("month") == 12).cast("double"),
        })

    assembler = VectorAssembler(inputCols=["t", "nov", "dec"], outputCol="features")
    model = LinearRegression(labelCol="revenue", featuresCol="features", regParam=0.0).fit(
        assembler.transform(shape(m)))
    future = m.sparkSession.range(1, months_ahead + 1).select(
        F.add_months(last, F.col("id").cast("int")).alias("month"))
    pred = model.transform(assembler.transform(shape(future)))
    return pred.select(
        F.col("month").alias("forecast_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
        (F.lit(model.intercept) + F.col("t") * F.lit(float(model.coefficients[0]))).alias("trend_revenue"),
    )


def customer_kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7,
                             tol: float = 1e-6) -> DataFrame:
    """Cluster RFM customers into ``k`` groups on standardised recency,
    frequency and monetary value; Lloyd iterations run until the centres move
    less than ``tol``."""
    feats = metrics.select(
        "customer_id", "customer_name", "recency_days", "frequency_orders", "monetary_total",
        F.col("recency_days").cast("double").alias("_r"), F.col("frequency_orders").cast("double").alias("_f"),
        # signed log: spend is heavy-tailed and can be negative after refunds
        (F.signum("monetary_total") * F.log1p(F.abs(F.col("monetary_total").cast("double")))).alias("_m"))
    # Stored first: KMeans runs the plan of its input twice within one task, where an aggregated sort-merge join fails.
    feats = scratch_table(feats, "cluster-inputs")
    steps = 50
    while True:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=steps, tol=tol, featuresCol="features", predictionCol="cluster"),
        ]).fit(feats)
        if model.stages[-1].summary.numIter < steps:
            break
        steps *= 4  # stopped before the centres came to rest
    return model.transform(feats).select(
        "customer_id", "customer_name", "recency_days", "frequency_orders", "monetary_total",
        F.col("cluster").cast("int").alias("cluster"))
