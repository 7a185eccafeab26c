"""Data checks find every planted fault and nothing on clean rows; label rules
keep their published laws; plans stay free of Python and of single-task
windows over large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.functions import labels
from orderlens.jobs import analytics, history, reports
from orderlens.plans import dashboard, quality
from tests.fixtures import shop


def failures(raw):
    return {(r.test_name, r.failing_value): r.failing_rows for r in quality.source_tests(raw).collect()}


def test_clean_shop_passes_all_source_tests(spark):
    assert failures(shop(spark)) == {}


def test_planted_faults_are_found(spark):
    got = failures(shop(spark, dirty=True))
    assert got == {
        ("unique_customers_id", "5"): 2,
        ("not_null_customers_first_name", None): 1,
        ("relationships_orders_user_id", "99"): 1,
        ("accepted_values_orders_status", "lost"): 1,
        ("not_null_orders_user_id", None): 1,
        ("not_null_orders_status", None): 1,
        ("accepted_values_payments_payment_method", "crypto"): 1,
        ("relationships_payments_order_id", "99"): 1,
    }


def test_dashboard_test_flags_each_broken_rule(spark):
    rows = [
        ("ok", 10, 5, 100.0, 20.0, 50.0, 3),
        ("aov", 10, 5, 100.0, 25.0, 50.0, 3),
        ("rate", 10, 5, 100.0, 20.0, 120.0, 3),
        ("active", 2, 5, 100.0, 20.0, 50.0, 3),
        ("negative", 10, -1, 100.0, 20.0, 50.0, 3),
        ("nulls", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "category string, total_customers long, orders_count long, revenue double, "
                                     "aov double, completion_rate_pct double, active_customers_30d long")
    df = df.withColumn("section", F.lit("TEST"))
    flagged = {r.category for r in dashboard.dashboard_consistency_test(df).collect()}
    assert flagged == {"aov", "rate", "active", "negative"}


def test_rfm_segment_counts_over_all_score_triples(spark):
    s = spark.range(125).select(
        (F.col("id") / 25).cast("int").alias("r0"), ((F.col("id") / 5) % 5).cast("int").alias("f0"),
        (F.col("id") % 5).cast("int").alias("m0"))
    s = s.select((F.col("r0") + 1).alias("r"), (F.col("f0") + 1).alias("f"), (F.col("m0") + 1).alias("m"))
    counts = {r.seg: r.n for r in s.groupBy(labels.rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("seg"))
              .agg(F.count("*").alias("n")).collect()}
    assert [counts.get(name, 0) for name in labels.RFM_SEGMENTS] == [8, 10, 20, 12, 12, 8, 25, 8, 0, 4, 18]


def test_value_tier_never_falls_when_both_inputs_rise(spark):
    order = {"Basic": 0, "Regular": 1, "Premium": 2, "VIP": 3}
    grid = spark.range(0, 800, 25).select(F.col("id").alias("rev")).crossJoin(
        spark.range(0, 8).select(F.col("id").alias("freq")))
    tiers = {(r.rev, r.freq): order[r.t] for r in grid.select(
        "rev", "freq", labels.value_tier(F.col("rev"), F.col("freq")).alias("t")).collect()}
    for (rev, freq), t in tiers.items():
        for (rev2, freq2), t2 in tiers.items():
            if rev2 >= rev and freq2 >= freq:
                assert t2 >= t


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_single_task_windows(spark, small_dir):
    for job in (analytics.visitor_sessions, analytics.repeat_purchase_gaps, history.order_names_at_order_time,
                reports.cohort_activity, reports.rfm_metrics):
        p = plan(job(spark, small_dir))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__
        assert "SinglePartition" not in p, job.__name__
