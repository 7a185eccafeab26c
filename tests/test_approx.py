"""Approximate statistics stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.jobs import analytics, reports
from orderlens.jobs.common import marts
from orderlens.sources.raw import read_raw


def test_daily_unique_visitors_within_five_percent(spark, sf_dir):
    got = {r.event_date: r for r in analytics.approx_daily_unique_visitors(spark, sf_dir).collect()}
    ev = read_raw(spark, sf_dir, "site_events")
    exact = ev.groupBy(calendar.utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count("*").alias("n"), F.count_distinct("visitor_id").alias("v"),
        F.count_distinct("customer_id").alias("c")).collect()
    assert len(exact) == len(got)
    within5 = 0
    for r in exact:
        g = got[r.event_date]
        assert g.events_exact == r.n
        for est, true in ((g.approx_visitors, r.v), (g.approx_customers, r.c)):
            assert abs(est - true) <= 0.10 * true
            within5 += abs(est - true) <= 0.05 * true
    assert within5 >= 0.99 * 2 * len(exact)


def test_order_value_quantiles_within_one_percent_of_rank(spark, sf_dir):
    got = analytics.approx_order_value_quantiles(spark, sf_dir).collect()
    fact = marts(spark, sf_dir).fact.where("total_order_amount > 0 and order_date is not null")
    paid = fact.select(calendar.month_start(F.col("order_date")).alias("m"), "total_order_amount").collect()
    by_month = {}
    for r in paid:
        by_month.setdefault(r.m, []).append(r.total_order_amount)
    for r in got:
        vals = by_month[r.order_month]
        n = len(vals)
        assert r.paid_orders == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n


def test_monetary_quintiles_agree_with_exact_away_from_cut_points(spark, sf_dir):
    got = {(r.customer_id, r.customer_name): r.approx_monetary_score
           for r in analytics.approx_monetary_quintiles(spark, sf_dir).collect()}
    values = [(r.customer_id, r.customer_name, r.monetary_total)
              for r in reports.rfm_metrics(spark, sf_dir).collect()]
    n = len(values)
    for cid, name, v in values:
        frac = sum(1 for _, _, x in values if x < v) / n
        if all(abs(frac - c) > 0.01 for c in (0.2, 0.4, 0.6, 0.8)):
            assert got[(cid, name)] == 1 + sum(1 for c in (0.2, 0.4, 0.6, 0.8) if frac > c)
