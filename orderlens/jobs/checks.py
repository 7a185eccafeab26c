"""Jobs for source tests, quality reports, freshness, monitors and landing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.common import dataset_store, marts, raw_tables
from orderlens.plans import cohorts, dashboard, orders, quality
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables, read_raw

# the freshness check runs eight hours after the extract
FRESHNESS_NOW = datetime(2025, 7, 1, 8, 0, tzinfo=timezone.utc)


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 source tests; each test's failing values are stored in its
    own table, and all of them are returned together."""
    raw = raw_tables(spark, data_dir)
    store = dataset_store(spark, data_dir, "warehouse")
    suite = quality.source_test_suite(raw)
    # the 18 writes are independent Spark jobs: submit them together
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda item: store.write(item[1], f"test_results/{item[0]}"), suite.items()))
    return reduce(DataFrame.unionByName, [store.read(f"test_results/{n}") for n in suite])


def all_test_results(raw: RawTables, dashboard_rows: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Per test its name, its kind (source or report) and the number of failing rows:
    the 18 source tests over ``raw`` and the tests of the two reports."""
    parts = [
        df.agg(F.coalesce(F.sum("failing_rows"), F.lit(0)).alias("failures"))
        .select(F.lit(name).alias("test_name"), F.lit("source").alias("test_kind"), "failures")
        for name, df in quality.source_test_suite(raw).items()
    ]
    report_tests = {
        "assert_business_logic": dashboard.dashboard_consistency_test(dashboard_rows),
        "assert_cohorts_has_data": cohorts.cohort_data_test(cohort_rows),
    }
    parts += [
        df.agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(name).alias("test_name"), F.lit("report").alias("test_kind"), "failures")
        for name, df in report_tests.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_all_tests(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Pass or fail for each of the 18 source tests and the two report tests,
    with the number of failing rows each found."""
    m = marts(spark, data_dir, s, materialize=True)
    out = all_test_results(raw_tables(spark, data_dir), dashboard.executive_dashboard(m.fact, m.dimension, s), cohorts.cohort_report(m.fact, s))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts and severities of the monitored checks."""
    return quality.data_quality_report(raw_tables(spark, data_dir))


def source_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in whole minutes of each source's newest landed row, against its limit."""
    tables = {n: read_raw(spark, data_dir, n) for n in ("raw_customers", "raw_orders", "raw_payments")}
    return quality.source_freshness(tables, FRESHNESS_NOW)


def daily_revenue_monitor(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Daily revenue over a gap-free calendar from the first to the last order date, flagged 'below'
    or 'above' the inclusive bounds, else 'ok'."""
    return quality.daily_revenue_monitor(marts(spark, data_dir, s).fact)


def customer_count_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL customer ids, flagged 'below' when under ``lo``."""
    return quality.customer_count_monitor(read_raw(spark, data_dir, "raw_customers"))


def reporting_period_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Business totals over order dates in [start, end]; zeros when empty."""
    return orders.reporting_period_summary(marts(spark, data_dir, s).fact, s.period_start,
                                           s.period_end)


def load_and_validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three sources: valid rows to a landed table per source,
    invalid rows with their reason to a quarantine table, then count.

    Each classified source is persisted once so that the two writes do not
    recompute the parent checks; a rerun commits identical new versions.
    """
    store = dataset_store(spark, data_dir, "landing")
    counts = []
    for name, df in quality.validate_rows(raw_tables(spark, data_dir)).items():
        df = df.persist()
        store.write(df.where(F.col("_reason").isNull()).drop("_reason"), f"landed_{name}")
        store.write(df.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
                    f"quarantine_{name}")
        df.unpersist()
        counts.append((name, store.read(f"landed_{name}"), store.read(f"quarantine_{name}")))
    return quality.counts_table(counts)
