"""Jobs that run again after new rows have landed, and reports read back in order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import core, history, refresh, reports
from orderlens.plans import cohorts, rfm, summary
from orderlens.settings import Settings
from orderlens.sources.raw import load_csv, read_raw, seed_path, table_path
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.payments import ingest_payments

TABLES = ["raw_customers", "raw_orders", "raw_payments", "order_status_updates"]


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    """A folder with the tables, holding only orders of even id at first."""
    for name in TABLES:
        df = read_raw(spark, small_dir, name)
        df = df.where("id % 2 = 0") if name == "raw_orders" else df
        df.write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def land_the_rest(spark, small_dir, folder):
    read_raw(spark, small_dir, "raw_orders").where("id % 2 = 1").write.mode("append").parquet(table_path(folder, "raw_orders"))


def test_status_upsert_takes_in_new_orders(spark, small_dir, landing):
    before = history.order_status_upsert(spark, landing).count()
    land_the_rest(spark, small_dir, landing)
    again = history.order_status_upsert(spark, landing)
    whole = history.order_status_upsert(spark, small_dir)
    assert before < again.count()
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_refresh_after_a_finished_run_builds_again(spark, small_dir, landing):
    def fact_rows(log):
        return {r.step: (r.status, r.rows) for r in log.collect()}["order_fact"]

    products = [(1, "Tea, \"green\"", "x", 5, True), (2, " a\\\nb ", "", None, False), (3, "", None, 7, None)]
    spark.createDataFrame(products, SCHEMAS["products"]).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(seed_path(landing, "products"))
    status, before = fact_rows(refresh.weekly_full_refresh(spark, landing))
    land_the_rest(spark, small_dir, landing)
    again, after = fact_rows(refresh.weekly_full_refresh(spark, landing))
    assert (status, again) == ("built", "built") and after > before
    seeds = refresh.dataset_store(spark, landing, "warehouse").read("seeds/products")
    assert sorted(map(tuple, seeds.collect())) == products


def test_a_value_of_another_type_fails_the_load(spark, tmp_path):
    (tmp_path / "products.csv").write_text("product_id,product_name,category,list_price_cents,is_active\nseven,a,b,1,true\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        load_csv(spark, str(tmp_path / "products.csv"), "products").collect()


def test_stored_reports_come_back_in_order(spark, small_dir):
    for job, order in ((core.business_summary, summary.in_summary_order), (reports.cohort_report, cohorts.in_cohort_order),
                       (reports.rfm_report, rfm.in_rfm_order)):
        report = job(spark, small_dir)
        shuffled = report.repartition(7, F.rand(3))
        assert [tuple(r) for r in order(shuffled).select(report.columns[:4]).collect()] == [
            tuple(r) for r in report.select(report.columns[:4]).collect()]


def test_payments_that_differ_in_a_null_both_stay(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    rows = [(7, None, "coupon", 5, at), (7, 7, None, 5, at), (7, None, "coupon", 5, at)]
    spark.createDataFrame(rows, SCHEMAS["raw_payments"]).coalesce(1).write.parquet(table_path(str(tmp_path), "raw_payments"))
    found = ingest_payments(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "state"))
    assert found.count() == 2


def test_payment_mix_of_first_orders(spark, sf_dir):
    found = reports.cohort_payment_mix(spark, sf_dir).collect()
    sizes = {r.cohort_month: r.cohort_size for r in reports.cohort_retention(spark, sf_dir).collect()}
    totals, back = {}, {}
    for r in found:
        totals[r.cohort_month] = totals.get(r.cohort_month, 0) + r.customers
        back[r.cohort_month] = back.get(r.cohort_month, 0) + r.retained_customers
        assert 0 <= r.retained_customers <= r.customers
    assert totals == sizes
    assert all(abs(float(r.cohort_retention_rate) - 100 * back[r.cohort_month] / sizes[r.cohort_month]) < 0.006 for r in found)
    retained = {(r.customer_id) for r in reports.cohort_activity(spark, sf_dir).where("period_number >= 1").collect()}
    assert sum(back.values()) == len(retained)


def test_staged_view_sees_orders_that_land_later(spark, small_dir, landing):
    core.stage_orders(spark, landing)
    before = spark.table("stg_orders").count()
    land_the_rest(spark, small_dir, landing)
    assert 0 < before < spark.table("stg_orders").count() == read_raw(spark, small_dir, "raw_orders").count()


def test_dimension_of_another_day(spark, small_dir):
    """Statuses are measured against the day of the settings."""
    later = Settings(as_of=dt.date(2027, 1, 1))
    statuses = {r.customer_status for r in core.customer_dimension(spark, small_dir, later).select("customer_status").distinct().collect()}
    assert statuses == {"Churned", "Never Ordered"}
    assert core.customer_dimension(spark, small_dir).where("customer_status = 'Active'").count() > 0
