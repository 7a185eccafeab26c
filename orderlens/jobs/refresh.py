"""Scheduled refresh runs: daily analytics, weekly full rebuild, hourly dashboard.

A run is an ordered list of steps. Each step stores its table through the
versioned store and then records a marker for the run; restarting a stopped
or failed run (same run name) skips the steps already marked and resumes at
the first one that did not finish. After a finished run, the same name starts
a new one, which builds every step again. The result is the run log: one row per
step with its status and the row count of the table it stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs import core
from orderlens.jobs.common import dataset_store, raw_tables
from orderlens.plans import cohorts, dashboard, marts, quality, rfm, summary
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables, load_csv, seed_path
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import TableStore, publish_view, stored_bytes


@dataclass
class Step:
    name: str
    table: str
    build: Callable[[], DataFrame]


def run_steps(store: TableStore, run_name: str, steps: list[Step]) -> DataFrame:
    """Run the steps that the unfinished run of ``run_name`` has not marked, or all of
    them in a new run; return the run log."""
    spark = store.spark
    finished = f"runs/{run_name}/finished"
    number = store.read(finished).first()[0] + 1 if store.exists(finished) else 0
    logs = []
    for i, step in enumerate(steps):
        marker = f"runs/{run_name}/{number:06d}/{i:02d}_{step.name}"
        status = "reused"
        if not store.exists(marker):
            store.write(step.build(), step.table)
            store.write(spark.createDataFrame([(step.name,)], "step string"), marker)
            status = "built"
        logs.append(store.read(step.table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step_order"), F.lit(step.name).alias("step"), F.lit(step.table).alias("table"),
            F.lit(status).alias("status"), "rows"))
    store.write(spark.createDataFrame([(number,)], "run long"), finished)
    return reduce(DataFrame.unionByName, logs)


def _model_steps(store: TableStore, raw: RawTables, s: Settings) -> list[Step]:
    """Dimension, then the fact from the stored dimension."""
    return [
        Step("customer_dimension", "dim_customers",
             lambda: marts.customer_dimension(raw, s).select(*marts.DIMENSION_COLUMNS)),
        Step("order_fact", "fact_orders",
             lambda: marts.order_fact(raw, store.read("dim_customers"), s).select(*marts.FACT_COLUMNS)),
    ]


def _test_steps(store: TableStore, raw: RawTables) -> list[Step]:
    """The source tests and the two report tests, each storing its failing rows."""
    steps = [Step(name, f"test_results/{name}", (lambda df=df: df))
             for name, df in quality.source_test_suite(raw).items()]
    steps.append(Step("assert_business_logic", "test_results/assert_business_logic",
                      lambda: dashboard.dashboard_consistency_test(
                          dashboard.executive_dashboard(store.read("fact_orders"), store.read("dim_customers")))))
    steps.append(Step("assert_cohorts_has_data", "test_results/assert_cohorts_has_data",
                      lambda: cohorts.cohort_data_test(store.read("analytics_customer_cohorts"))))
    return steps


def _analytics_steps(store: TableStore, s: Settings) -> list[Step]:
    def fact():
        return store.read("fact_orders")

    def dim():
        return store.read("dim_customers")

    return [
        Step("cohort_report", "analytics_customer_cohorts", lambda: cohorts.cohort_report(fact(), s)),
        Step("rfm_report", "analytics_rfm_segmentation",
             lambda: rfm.rfm_report(rfm.rfm_metrics(fact(), dim(), s), s)),
        Step("executive_dashboard", "analytics_executive_dashboard",
             lambda: dashboard.executive_dashboard(fact(), dim(), s)),
    ]


STAGING = [core.stage_customers, core.stage_orders, core.stage_payments]  # each publishes its view


def daily_analytics_refresh(spark: SparkSession, data_dir: str, run_name: str | None = None,
                            s: Settings = DEFAULT) -> DataFrame:
    """Staging views, dimension, fact, the analytics reports, then their tests."""
    store = dataset_store(spark, data_dir, "warehouse")
    raw = raw_tables(spark, data_dir)
    for stage in STAGING:
        stage(spark, data_dir)
    steps = _model_steps(store, raw, s) + _analytics_steps(store, s) + _test_steps(store, raw)
    return run_steps(store, run_name or f"daily-{s.as_of.isoformat()}", steps)


def weekly_full_refresh(spark: SparkSession, data_dir: str, run_name: str | None = None,
                        s: Settings = DEFAULT) -> DataFrame:
    """Load the seed files, land the sources (valid rows, and quarantined rows with their reason),
    rebuild every model from scratch, including the business summary, and run
    all tests. Models read the sources as delivered, as the daily run does, so
    that the tests still see and report bad rows."""
    store = dataset_store(spark, data_dir, "warehouse")
    raw = raw_tables(spark, data_dir)
    checked = quality.validate_rows(raw)
    land = [Step(f"seed_{name}", f"seeds/{name}", lambda name=name: load_csv(spark, seed_path(data_dir, name), name))
            for name in SCHEMAS if stored_bytes(spark, seed_path(data_dir, name))]
    for name, df in checked.items():
        land.append(Step(f"land_{name}", f"landed/{name}",
                         (lambda df=df: df.where(F.col("_reason").isNull()).drop("_reason"))))
        land.append(Step(f"quarantine_{name}", f"quarantine/{name}",
                         (lambda df=df: df.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))))
    for stage in STAGING:
        stage(spark, data_dir)

    def business_summary():
        return summary.business_summary(store.read("fact_orders"), store.read("dim_customers"), s)

    steps = (land + _model_steps(store, raw, s)
             + [Step("business_summary", "mart_business_summary", business_summary)]
             + _analytics_steps(store, s) + _test_steps(store, raw))
    return run_steps(store, run_name or f"weekly-{s.as_of.isoformat()}", steps)


def hourly_dashboard_refresh(spark: SparkSession, data_dir: str, run_name: str | None = None,
                             s: Settings = DEFAULT) -> DataFrame:
    """Recompute the dashboard from the stored dimension and fact (building
    them first if no run has stored them yet) and test it."""
    store = dataset_store(spark, data_dir, "warehouse")
    raw = raw_tables(spark, data_dir)
    steps = [] if store.exists("fact_orders") and store.exists("dim_customers") else _model_steps(store, raw, s)
    steps += [
        Step("executive_dashboard", "analytics_executive_dashboard",
             lambda: dashboard.executive_dashboard(store.read("fact_orders"), store.read("dim_customers"), s)),
        Step("assert_business_logic", "test_results/assert_business_logic",
             lambda: dashboard.dashboard_consistency_test(store.read("analytics_executive_dashboard"))),
    ]
    log = run_steps(store, run_name or f"hourly-{s.run_ts.strftime('%Y%m%dT%H')}", steps)
    publish_view(store.read("analytics_executive_dashboard"), "analytics_executive_dashboard")
    return log
