"""Recommendations, product pairs, ranks and status history on small shops made up for the tests."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import sales
from orderlens.operators.ranks import rank_in_group
from orderlens.plans import assortment, profile, recommend, status_history
from orderlens.sources.raw import read_raw
from orderlens.sources.schemas import SCHEMAS

CUTOFF = date(2025, 1, 1)


def test_recommendations_reach_later_buyers(spark, sf_dir):
    """At least 0.8 times as many customers find a later purchase among their recommendations
    as among the products with the most buyers."""
    orders, lines, products = [read_raw(spark, sf_dir, t) for t in ("raw_orders", "order_lines", "products")]
    bought = recommend.purchases(orders, lines).select("customer_id", "product_id", (F.col("order_date") < F.lit(CUTOFF)).alias("past")).distinct().collect()
    active = {r.product_id for r in products.where("is_active").collect()}
    past, later, buyers = {}, {}, Counter()
    for r in bought:
        (past if r.past else later).setdefault(r.customer_id, set()).add(r.product_id)
        buyers[r.product_id] += r.past
    best = sorted(active, key=lambda p: (-buyers[p], p))
    found = {}
    for r in sales.product_recommendations(spark, sf_dir).collect():
        found.setdefault(r.customer_id, []).append((r.recommendation_rank, r.product_id, r.score))
    assert found.keys() == past.keys()
    hits = popular_hits = 0
    for customer, rows in found.items():
        rows.sort()
        products_of = {p for _, p, _ in rows}
        assert [r for r, _, _ in rows] == list(range(1, min(10, len(active - past[customer])) + 1)) and len(products_of) == len(rows)
        assert products_of <= active - past[customer] and [s for *_, s in rows] == sorted((s for *_, s in rows), reverse=True)
        wanted = (later.get(customer, set()) & active) - past[customer]
        hits += bool(wanted & products_of)
        popular_hits += bool(wanted & set(itertools.islice((p for p in best if p not in past[customer]), 10)))
    assert popular_hits > 0 and hits >= 0.8 * popular_hits


def shop(spark, orders, lines, products):
    return [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("raw_orders", orders), ("order_lines", lines), ("products", products))]


def test_recommendations_of_a_catalogue_in_blocks(spark, monkeypatch):
    at = datetime(2024, 1, 1)
    orders = [(n, 100 + n % 7, date(2024, 5, 1), "completed", at) for n in range(40)] + [(90, None, date(2024, 5, 1), None, at), (91, 200, date(2025, 1, 1), None, at)]
    lines = [(3 * n + k, n, (n * n + k) % 9, 1, 100, None) for n in range(40) for k in range(3)] + [(500, 91, 1, 1, 1, None)]
    products = [(p, f"p{p}", None, 100, p != 4) for p in range(12)]
    tables = shop(spark, orders, lines, products)
    whole = sorted(map(tuple, recommend.product_recommendations(*tables, k=4).collect()))
    monkeypatch.setattr(recommend, "BLOCK", 5)
    blocks = sorted(map(tuple, recommend.product_recommendations(*tables, k=4).collect()))
    assert [row[:3] for row in whole] == [row[:3] for row in blocks]
    assert {row[0] for row in whole} == {100 + n for n in range(7)} and 4 not in {row[2] for row in whole}


@pytest.mark.parametrize("at_once", [2, 500])
def test_pairs_of_large_baskets(spark, at_once):
    baskets = [range(9), [3], [1, 1, 2], range(4, 12), [None, 5, 7]]
    lines = [(100 * n + k, n, p, 0, 1, None) for n, basket in enumerate(baskets) for k, p in enumerate(basket)] * 2
    found = assortment.frequently_bought_together(spark.createDataFrame(lines, SCHEMAS["order_lines"]), at_once).collect()
    expected = Counter(pair for basket in baskets for pair in itertools.combinations(sorted({p for p in basket if p is not None}), 2))
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == expected and len(found) == len(expected)
    pair = next(r for r in found if (r.product_a, r.product_b) == (1, 2))
    assert (pair.support, pair.confidence_a_to_b, pair.lift) == (2 / 5, 1.0, 2 * 5 / (2 * 2))


def test_rank_of_a_group_that_spans_partitions(spark):
    rows = [(g, v % 5 if v % 7 else None, v) for g in ("a", None) for v in range(60)] + [("b", 1, 0)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    for r in rank_in_group(df, ["g"], "v", "id", "place", partitions=6).collect():
        mine = [-1 if v is None else v for g, v, _ in rows if g == r.g]
        assert r.place == 1 + sum(v < (-1 if r.v is None else r.v) for v in mine)


def test_status_history_of_other_month_ends(spark):
    at = datetime(2024, 1, 1)
    customers = spark.createDataFrame([(c, None, None, at) for c in (1, 2, 3, 3, None)], SCHEMAS["raw_customers"])
    orders = spark.createDataFrame([(n, c, d, None, at) for n, (c, d) in enumerate([
        (1, date(2023, 5, 1)), (1, date(2024, 1, 31)), (2, date(2024, 2, 1)), (2, date(2024, 5, 1)), (3, None), (9, date(2024, 1, 1))])], SCHEMAS["raw_orders"])
    found = status_history.customer_status_history(customers, orders, date(2023, 12, 31), date(2024, 5, 31)).collect()
    got = {(r.as_of.isoformat()[:7], r.customer_status): (r.customers, r.entered) for r in found}
    assert got == {
        ("2023-12", "Churned"): (1, None), ("2023-12", "Never Ordered"): (2, None),
        ("2024-01", "Active"): (1, 1), ("2024-01", "Never Ordered"): (2, 0),
        ("2024-02", "Active"): (2, 1), ("2024-02", "Never Ordered"): (1, 0),
        ("2024-03", "At Risk"): (2, 2), ("2024-03", "Never Ordered"): (1, 0),
        ("2024-04", "At Risk"): (2, 0), ("2024-04", "Never Ordered"): (1, 0),
        ("2024-05", "Active"): (1, 1), ("2024-05", "Churned"): (1, 1), ("2024-05", "Never Ordered"): (1, 0)}


def test_current_names(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    loads = [(1, "b", "x", new), (1, "a", None, new), (1, "a", "z", new), (1, "0", "0", old), (2, None, None, new), (None, "n", "n", new)]
    changes = [(2, "first", None, old), (2, None, "last", new), (7, "s", "s", new)]
    found = profile.current_names(spark.createDataFrame(loads, SCHEMAS["raw_customers"]), spark.createDataFrame(changes, SCHEMAS["customer_updates"]))
    assert sorted(map(tuple, found.collect())) == [(1, "a", "z"), (2, None, "last")]
