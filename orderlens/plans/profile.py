"""One marketing profile per customer, drawn from every source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import labels
from orderlens.functions.money import money
from orderlens.plans.commerce import visitor_sessions
from orderlens.plans.marts import customer_order_stats, customer_spend
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables


def current_names(raw_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """The name in force per customer: of its latest change, else of its latest load
    (ties: least first name, then last name, nulls last)."""
    name = F.struct("first_name", "last_name")
    changed = customer_updates.groupBy("customer_id").agg(F.max_by(name, "updated_at").alias("changed"))
    # the least of these is the latest load; a false flag stands before a null name
    load = F.struct((-F.unix_micros("ingested_at")).alias("age"), F.col("first_name").isNull().alias("no_first"), "first_name",
                    F.col("last_name").isNull().alias("no_last"), "last_name")
    loaded = raw_customers.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("customer_id")).agg(F.min(load).alias("loaded"))
    has_change = F.col("changed").isNotNull()
    return loaded.join(changed, "customer_id", "left").select(
        "customer_id", *[F.when(has_change, F.col(f"changed.{c}")).otherwise(F.col(f"loaded.{c}")).alias(c) for c in ("first_name", "last_name")])


def favourite_categories(raw_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer the category of which it ordered most units; ties go to the least name.

    Units are summed per order and category first, so a customer with very many
    orders sends sums, and only one row per category reaches its last step.
    """
    known = products.where(F.col("category").isNotNull()).select("product_id", "category")
    units = order_lines.join(known, "product_id").groupBy("order_id", "category").agg(F.sum("quantity").alias("units"))
    buyers = raw_orders.where(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id")).distinct()
    per_category = units.join(buyers, "order_id").groupBy("customer_id", "category").agg(F.sum("units").alias("units"))
    least = F.min(F.struct((-F.col("units")).alias("less"), "category"))
    return per_category.groupBy("customer_id").agg(least.alias("_best")).select("customer_id", F.col("_best.category").alias("favourite_category"))


def customer_360(raw: RawTables, customer_updates: DataFrame, order_lines: DataFrame, products: DataFrame, site_events: DataFrame,
                 s: Settings = DEFAULT) -> DataFrame:
    """One row per customer id: current name, orders, completed spend, segment, status,
    favourite category and storefront visits.

    Every source is brought down to one row per customer before it is joined.
    """
    visits = visitor_sessions(site_events).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("visits"), F.count_if("converted").alias("converted_visits"), F.max("session_end").alias("last_visit_at"))
    found = current_names(raw.customers, customer_updates)
    for part in (customer_order_stats(raw.orders), customer_spend(raw.orders, raw.payments),
                 favourite_categories(raw.orders, order_lines, products), visits):
        found = found.join(part, "customer_id", "left")
    none = F.lit(0).cast("long")
    spent = money(F.coalesce("total_spent_usd", F.lit(0)))
    days = F.datediff(F.lit(s.as_of), F.col("last_order_date"))
    return found.select(
        "customer_id", "first_name", "last_name", F.coalesce("total_orders", none).alias("total_orders"), "last_order_date",
        spent.alias("total_spent_usd"), labels.customer_segment(spent, s).alias("customer_segment"),
        labels.customer_status(days, s).alias("customer_status"), "favourite_category",
        F.coalesce("visits", none).alias("visits"), F.coalesce("converted_visits", none).alias("converted_visits"), "last_visit_at")
