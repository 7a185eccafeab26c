"""Catalogue and storefront reports: products, categories, baskets,
conversion, funnel and visitor sessions.

The click stream is the largest table and one crawler cookie holds about a
tenth of it, so every per-visitor step either aggregates with map-side
combining (per day and visitor flags) or runs in time chunks (sessions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.functions.money import money, pct
from orderlens.operators.sequence import sessionize

BROWSE_EVENTS = ["page_view", "product_view"]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def line_revenue() -> Column:
    """quantity * unit price * (1 - discount) in dollars; a NULL discount counts as 0."""
    return (F.col("quantity") * F.col("unit_price_cents")
            * (F.lit(1.0) - F.coalesce(F.col("discount_rate"), F.lit(0.0))) / F.lit(100.0))


def order_dates(raw_orders: DataFrame) -> DataFrame:
    """Least non-NULL order date per order id (an order id can be delivered twice)."""
    return raw_orders.where(F.col("id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        F.col("id").alias("order_id")).agg(F.min("order_date").alias("_order_date"))


def top_products(order_lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest line revenue (all lines, any status),
    with name, category, units and distinct orders."""
    g = order_lines.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = g.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_id")).limit(k)
    # the top-k side holds at most k rows
    named = products.select("product_id", "product_name", "category").join(
        F.broadcast(top), "product_id", "right")
    ranked = named.withColumn("revenue_rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_id"))).cast("int"))
    return ranked.select("revenue_rank", "product_id", "product_name", "category", "units", "orders", "revenue")


def category_monthly_revenue(order_lines: DataFrame, products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Line revenue and units per month of order date and product category
    (unknown products and NULL categories under category NULL)."""
    lines = order_lines.join(order_dates(raw_orders), "order_id")
    lines = lines.join(products.select("product_id", "category"), "product_id", "left")
    return lines.groupBy(calendar.month_start(F.col("_order_date")).alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )


def basket_metrics_monthly(order_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per month of order date: orders with lines and the mean lines, units and value per order."""
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum(line_revenue()).alias("_value"),
    )
    d = per_order.join(order_dates(raw_orders), "order_id")
    return d.groupBy(calendar.month_start(F.col("_order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_lines").alias("avg_lines"),
        F.avg("_units").alias("avg_units"),
        F.avg("_value").alias("avg_basket_value"),
    )


def _visitor_days(site_events: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One row per UTC day and visitor with the given any-event flags."""
    return site_events.groupBy(calendar.utc_date(F.col("event_ts")).alias("event_date"), "visitor_id").agg(
        *[F.max(cond).alias(name) for name, cond in flags.items()])


def daily_conversion_rate(site_events: DataFrame) -> DataFrame:
    """Per UTC day: visitors who browsed, how many of them also bought, and the rate."""
    et = F.col("event_type")
    vd = _visitor_days(site_events, {"_browse": et.isin(*BROWSE_EVENTS), "_buy": et == "purchase"})
    g = vd.where("_browse").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("browsing_visitors"),
        F.count_if("_buy").alias("buyers"),
    )
    return g.withColumn("conversion_rate_pct", pct("buyers", "browsing_visitors"))


def conversion_funnel_daily(site_events: DataFrame) -> DataFrame:
    """Per UTC day: visitors reaching each storefront step, and distinct purchased orders."""
    et = F.col("event_type")
    vd = _visitor_days(site_events, {
        "_pv": et == "product_view", "_cart": et == "add_to_cart",
        "_checkout": et == "checkout", "_buy": et == "purchase"})
    g = vd.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("_pv").alias("product_viewers"),
        F.count_if("_cart").alias("cart_adders"),
        F.count_if("_checkout").alias("checkout_starters"),
        F.count_if("_buy").alias("purchasers"),
    )
    purchases = site_events.where((et == "purchase") & F.col("order_id").isNotNull()).groupBy(
        calendar.utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count_distinct("order_id").alias("purchases"))
    return g.join(purchases, "event_date", "left").select(
        "event_date", "visitors", "product_viewers", "cart_adders", "checkout_starters", "purchasers",
        F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"))


def aggregate_sessions(events_with_start: DataFrame) -> DataFrame:
    """One row per visitor session from events tagged with their session start."""
    et = F.col("event_type")
    return events_with_start.groupBy("visitor_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "product_view").alias("product_views"),
        F.max(et == "purchase").alias("converted"),
        F.min("customer_id").alias("customer_id"),
    )


def visitor_sessions(site_events: DataFrame, gap_micros: int = SESSION_GAP_MICROS,
                     bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Split each visitor's events into sessions separated by more than 30
    minutes of inactivity; size, product views, conversion and customer per session."""
    ev = site_events.select("event_id", "visitor_id", "customer_id", "event_type", "event_ts")
    tagged = sessionize(ev, "visitor_id", "event_ts", "event_id", gap_micros, bucket_micros, dedupe=True)
    return aggregate_sessions(tagged).select(
        "visitor_id", "session_start", "session_end", "events", "product_views", "converted", "customer_id")


def session_attribution(site_events: DataFrame, fact: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Per session entry page (path of the first event's URL) and referrer (of
    the first event; NULL for direct visits): sessions, converted sessions,
    orders bought in them and those orders' revenue from the order fact.

    Sessions are cut as in ``visitor_sessions``; an order counts once per
    session however many purchase events name it.
    """
    ev = site_events.select("event_id", "visitor_id", "customer_id", "event_type", "event_ts", "page_url",
                            "referrer", "order_id")
    tagged = sessionize(ev, "visitor_id", "event_ts", "event_id", gap_micros, dedupe=True)
    first = F.struct("event_ts", "event_id")
    keys = ["visitor_id", "session_start"]
    sessions = tagged.groupBy(*keys).agg(
        F.min_by(F.regexp_extract("page_url", r"^[^?]*", 0), first).alias("entry_page"),
        F.min_by("referrer", first).alias("referrer"),
        F.max(F.col("event_type") == "purchase").alias("converted"),
    )
    bought = tagged.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull()).select(
        *keys, "order_id").distinct()
    # an order id repeated in the fact (repeated customer rows) carries one total
    totals = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("total_order_amount").alias("_total"))
    per_session = bought.join(totals, "order_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_total").alias("_revenue"))
    s = sessions.join(per_session, keys, "left")
    g = s.groupBy("entry_page", "referrer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce(F.sum("_revenue"), F.lit(0))).alias("revenue"),
    )
    return g.withColumn("conversion_rate_pct", pct("converted_sessions", "sessions"))
