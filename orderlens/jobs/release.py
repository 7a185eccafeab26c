"""Release of all models to production at once, guarded by the tests.

A release builds every model apart from production and runs all tests on that
build. Production is a single small table that names the stored version of each
model. So one write makes all models of a build current together, and a release
that is stopped or refused leaves production as it was.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.checks import all_test_results
from orderlens.jobs.common import dataset_store, raw_tables
from orderlens.plans import cohorts, dashboard, marts, rfm, staging, summary
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables
from orderlens.sources.store import TableStore

MODELS = ["stg_customers", "stg_orders", "stg_payments", "dim_customers", "fact_orders", "mart_business_summary",
          "analytics_customer_cohorts", "analytics_rfm_segmentation", "analytics_executive_dashboard"]
POINTERS = "model_name string, path string, rows long"
REPORT = "released_at timestamp, environment string, status string, failed_tests array<string>"


def build_models(store: TableStore, raw: RawTables, s: Settings = DEFAULT) -> DataFrame:
    """Store every model over ``raw`` and return where each lies and how many rows it has."""
    spark = store.spark
    paths = {}

    def built(name: str, df: DataFrame) -> DataFrame:
        paths[name] = store.write(df, f"models/{name}")
        return spark.read.parquet(paths[name])

    built("stg_customers", staging.stage_customers(raw.customers))
    built("stg_orders", staging.stage_orders(raw.orders))
    built("stg_payments", staging.stage_payments(raw.payments))
    dim = built("dim_customers", marts.customer_dimension(raw, s).select(*marts.DIMENSION_COLUMNS))
    fact = built("fact_orders", marts.order_fact(raw, dim, s).select(*marts.FACT_COLUMNS))
    built("mart_business_summary", summary.business_summary(fact, dim, s))
    built("analytics_customer_cohorts", cohorts.cohort_report(fact, s))
    built("analytics_rfm_segmentation", rfm.rfm_report(rfm.rfm_metrics(fact, dim, s), s))
    built("analytics_executive_dashboard", dashboard.executive_dashboard(fact, dim, s))
    return spark.createDataFrame([(name, paths[name], spark.read.parquet(paths[name]).count()) for name in MODELS], POINTERS)


def model_of(build: DataFrame, name: str) -> DataFrame:
    """The stored table of one model of a build."""
    row = build.where(F.col("model_name") == name).first()
    if row is None:
        raise FileNotFoundError(f"no model {name} in this build")
    return build.sparkSession.read.parquet(row.path)


def failed_tests(raw: RawTables, build: DataFrame) -> list[str]:
    """Names of the source and report tests that find a failing row."""
    outcomes = all_test_results(raw, model_of(build, "analytics_executive_dashboard"), model_of(build, "analytics_customer_cohorts"))
    return sorted(row.test_name for row in outcomes.where("failures > 0").collect())


def production(store: TableStore) -> DataFrame:
    """The models in production: name, path and rows; empty before the first release."""
    return store.read("production") if store.exists("production") else store.spark.createDataFrame([], POINTERS)


def release(store: TableStore, raw: RawTables, environment: str = "production", s: Settings = DEFAULT) -> DataFrame:
    """Build, test and, if every test passes, switch production to the new build.

    What production held is kept as ``production_backup``. The tests run again on
    production after the switch; should one fail then, the backup is put back.
    ``deployment_report`` has one row per release, made or refused.
    """
    candidate = build_models(store, raw, s)
    failed, status = failed_tests(raw, candidate), "refused"
    if not failed:
        backup = store.publish(production(store), "production_backup")
        store.write(candidate.coalesce(1), "production")
        failed, status = failed_tests(raw, production(store)), "released"
        if failed:
            store.write(backup.coalesce(1), "production")
            status = "rolled back"
    report = store.spark.createDataFrame([(datetime.now(timezone.utc), environment, status, failed)], REPORT)
    earlier = [store.read("deployment_report")] if store.exists("deployment_report") else []
    store.write(report.unionByName(earlier[0]) if earlier else report, "deployment_report")
    return candidate.select("model_name", F.col("rows").alias("candidate_rows"), F.lit(status == "released").alias("released"))


def release_to_production(spark: SparkSession, data_dir: str, environment: str = "production", s: Settings = DEFAULT) -> DataFrame:
    """Build all nine models apart from production, test them and release them together, or not at all."""
    return release(dataset_store(spark, data_dir, "release"), raw_tables(spark, data_dir), environment, s)


def production_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A model as it stands in production."""
    return model_of(production(dataset_store(spark, data_dir, "release")), name)
