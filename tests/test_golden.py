"""Hand-worked results on a five-customer shop (as of 2024-04-30)."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from orderlens.plans import cohorts, dashboard, marts, rfm
from orderlens.settings import Settings
from tests.fixtures import shop

S = Settings(as_of=date(2024, 4, 30))


@pytest.fixture(scope="module")
def star(spark):
    return marts.Marts.build(shop(spark), S)


def test_dimension(star):
    got = {r.customer_id: r for r in star.dimension.collect()}
    want = {
        1: (3, 2, D("50.00"), D("12.50"), 30, "High Value", "Active"),
        2: (2, 2, D("20.00"), D("10.00"), 90, "Medium Value", "At Risk"),
        3: (1, 1, D("14.99"), D("14.99"), 91, "Low Value", "Churned"),
        4: (2, 0, D("0.00"), D("0.00"), 31, "No Purchase", "At Risk"),
        5: (0, 0, D("0.00"), D("0.00"), None, "No Purchase", "Never Ordered"),
    }
    for cid, w in want.items():
        r = got[cid]
        assert (r.total_orders, r.completed_orders, r.total_spent_usd, r.avg_order_value_usd,
                r.days_since_last_order, r.customer_segment, r.customer_status) == w
    assert (got[1].full_name, got[1].first_name_clean, got[1].last_name_clean) == ("ana ROY", "Ana", "Roy")


def test_fact(star):
    f = {r.order_id: r for r in star.fact.collect()}
    assert f[5].payment_methods_used is None and f[5].order_value_segment == "No Payment"
    assert f[7].used_coupon == 1 and f[7].total_order_amount == D("0.00")
    assert [f[i].order_value_segment for i in (1, 2, 6, 8)] == [
        "High Value Order", "Medium Value Order", "Low Value Order", "Low Value Order"]
    assert f[1].payment_methods_used == "coupon, credit_card"
    mix = {r.order_id: r.payment_mix for r in dashboard.with_payment_mix(star.fact).collect()}
    assert [mix[i] for i in (1, 2, 3, 4, 6, 8)] == [
        "Credit Card + Coupon", "Credit Card Only", "Bank Transfer Only", "Mixed Payments", "Other", "Coupon Only"]


def test_overview_and_trends(star):
    o = dashboard.kpi_overview(star.fact, S).first()
    assert (o.total_customers, o.total_orders, o.total_revenue, o.avg_order_value, o.completion_rate_pct) == (
        4, 8, D("100.99"), D("12.62"), D("62.50"))
    assert (o.active_customers_30d, o.orders_30d, o.revenue_30d) == (2, 3, D("16.00"))
    t = {r.month_label: (r.monthly_revenue, r.revenue_growth_pct) for r in dashboard.kpi_monthly_trends(star.fact).collect()}
    assert t == {"2023-12": (D("50.00"), None), "2024-01": (D("34.99"), D("-30.02")),
                 "2024-03": (D("16.00"), D("-54.27"))}


def test_cohorts(star):
    r = {(str(x.cohort_month), x.period_number): (x.customers_active, x.paying_customers, x.revenue_period)
         for x in cohorts.cohort_retention(star.fact).collect()}
    assert r[("2023-12-01", 0)] == (2, 2, D("50.00"))
    assert r[("2023-12-01", 1)] == (2, 1, D("20.00"))
    assert r[("2024-01-01", 0)] == (1, 1, D("14.99"))
    s = {str(x.cohort_month): x.avg_customer_lifespan_days for x in cohorts.cohort_summary(star.fact).collect()}
    assert s["2023-12-01"] == D("24.0")


def test_rfm(star):
    m = rfm.rfm_metrics(star.fact, star.dimension, S)
    got = {r.customer_id: r for r in rfm.segment(rfm.score(m, partitions=2)).collect()}
    assert {c: (got[c].recency_days, got[c].customer_lifespan_days, got[c].rfm_score) for c in got} == {
        1: (120, 2, "123"), 2: (90, 48, "332"), 3: (91, 1, "211")}
    assert {got[c].rfm_segment for c in got} == {"About to Sleep"}
    assert got[1].last_activity_month == "2024-01"
