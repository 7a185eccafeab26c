"""What to stock and what to sell together: product pairs within orders, and the
weakest sellers of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.metrics import safe_ratio
from orderlens.operators.ranks import rank_in_group
from orderlens.plans.commerce import line_revenue
from orderlens.sources.store import scratch_table

#: products of a basket that are paired in one go with those after them
PAIRED_AT_ONCE = 500


def baskets(order_lines: DataFrame) -> DataFrame:
    """The distinct products of each order, as one sorted array ``items`` a row."""
    lines = order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def pair_counts(items: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """How many baskets hold both ``product_a`` and ``product_b``, for each pair that occurs.

    Pairs are counted where they are made, so only counts are shuffled. A basket
    with more than ``at_once`` products is cut into that many first partners at a
    time, which go to different tasks.
    """
    size = F.size("items")
    small = items.where(size <= at_once).select("items", F.lit(1).alias("start"))
    large = items.where(size > at_once).select("items", F.explode(F.sequence(F.lit(1), size, F.lit(at_once))).alias("start"))
    parts = small.unionByName(large.repartition(F.xxhash64("items"), "start"))
    first = parts.select("items", "start", F.posexplode(F.slice("items", F.col("start"), F.lit(at_once))).alias("at", "product_a"))
    after = F.slice("items", F.col("start") + F.col("at") + 1, size)
    return first.select("product_a", F.explode(after).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))


def frequently_bought_together(order_lines: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """All pairs of products that share an order, with support, confidence both ways and lift.

    Quantity, repeated lines and order status do not matter, and products that
    are not in the catalogue count.
    """
    items = scratch_table(baskets(order_lines).select("items"), "baskets")
    single = items.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    total = order_lines.agg(F.count_distinct("order_id")).scalar()
    pairs = (pair_counts(items, at_once)
             .join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
             .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
             .withColumn("n", total))
    both = F.col("orders_together")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / F.col("n")).alias("support"),
        (both / F.col("orders_a")).alias("confidence_a_to_b"),
        (both / F.col("orders_b")).alias("confidence_b_to_a"),
        (both.cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def underperforming_products(products: DataFrame, order_lines: DataFrame, site_events: DataFrame) -> DataFrame:
    """Every catalogue product with sales, views and orders per view, ranked from the
    weakest seller of its category up, apart for active and retired products."""
    sales = order_lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.count_distinct("order_id").alias("orders"), F.sum(line_revenue()).alias("revenue"))
    views = site_events.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("event_id").alias("product_views"))
    zero = F.lit(0).cast("long")
    found = products.join(sales, "product_id", "left").join(views, "product_id", "left").select(
        "product_id", "product_name", "category", "is_active", F.coalesce("units", zero).alias("units"),
        F.coalesce("orders", zero).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("product_views", zero).alias("product_views"))
    found = found.withColumn("orders_per_view", safe_ratio("orders", "product_views"))
    return rank_in_group(found, ["category", "is_active"], "units", "product_id", "weakness_rank")
