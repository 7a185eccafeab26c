"""Laws the reports must keep on the regular tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.jobs.common import marts
from orderlens.plans import cohorts, commerce, dashboard, orders, rfm
from orderlens.sources.raw import read_raw


@pytest.fixture(scope="module")
def star(spark, sf_dir):
    return marts(spark, sf_dir).materialized()


def test_retention_is_100_at_period_0(star):
    r = cohorts.cohort_retention(star.fact).where("period_number = 0")
    assert r.where("retention_rate != 100").count() == 0


def test_quintile_groups_differ_by_at_most_one(star):
    scored = rfm.score(rfm.rfm_metrics(star.fact, star.dimension))
    n = scored.count()
    for col in ("recency_score", "frequency_score", "monetary_score"):
        sizes = sorted(r["count"] for r in scored.groupBy(col).count().collect())
        assert sizes[0] >= n // 5 and sizes[-1] <= -(-n // 5), (col, sizes)


def test_segment_customers_sum_to_dimension_rows(star):
    total = dashboard.kpi_customer_segments(star.dimension).agg(F.sum("total_customers")).first()[0]
    assert total == star.dimension.count()


def test_new_plus_returning_is_completed_revenue(star):
    nv = cohorts.new_vs_returning_revenue(star.fact)
    done = cohorts.completed_fact(star.fact).groupBy(
        calendar.month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("total_order_amount").alias("rev"))
    bad = nv.join(done, "order_month").where(F.col("new_revenue") + F.col("returning_revenue") != F.col("rev"))
    assert bad.count() == 0


def test_category_revenue_sums_to_month_total(spark, sf_dir):
    lines, products, raw = (read_raw(spark, sf_dir, t) for t in ("order_lines", "products", "raw_orders"))
    by_cat = commerce.category_monthly_revenue(lines, products, raw).groupBy("order_month").agg(
        F.sum("revenue").alias("r"))
    total = lines.join(commerce.order_dates(raw), "order_id").groupBy(
        calendar.month_start(F.col("_order_date")).alias("order_month")).agg(F.sum(commerce.line_revenue()).alias("t"))
    bad = by_cat.join(total, "order_month").where(F.abs(F.col("r") - F.col("t")) > 1e-6 * F.abs(F.col("t")) + 1e-6)
    assert bad.count() == 0


def test_reporting_windows_add_up(star):
    def revenue(a, b):
        return orders.reporting_period_summary(star.fact, a, b).first().revenue
    whole = revenue(date(2018, 1, 1), date(2024, 12, 31))
    assert revenue(date(2018, 1, 1), date(2022, 6, 30)) + revenue(date(2022, 7, 1), date(2024, 12, 31)) == whole


def test_sessions_do_not_overlap_and_cover_every_event(spark, sf_dir):
    ev = read_raw(spark, sf_dir, "site_events")
    s = commerce.visitor_sessions(ev)
    w = Window.partitionBy("visitor_id").orderBy("session_start")
    overlap = s.withColumn("_next", F.lead("session_start").over(w)).where(F.col("_next") <= F.col("session_end"))
    assert overlap.count() == 0
    assert s.agg(F.sum("events")).first()[0] == ev.select("event_id").distinct().count()
