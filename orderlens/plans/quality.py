"""Data checks on the raw sources, monitors, and freshness.

A check returns its violations as a DataFrame (no rows means a pass), so the
work stays distributed and only small summaries ever reach the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.functions.labels import ORDER_STATUSES, PAYMENT_METHODS
from orderlens.functions.metrics import date_spine
from orderlens.functions.money import money
from orderlens.sources.raw import RawTables
from orderlens.sources.store import scratch_table

def check_unique(df: DataFrame, col: str, test_name: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their row counts."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("failing_rows"))
        .where(F.col("failing_rows") > 1)
        .select(F.lit(test_name).alias("test_name"), F.col(col).cast("string").alias("failing_value"),
                "failing_rows")
    )


def check_not_null(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """NULL counts of several columns in one pass; one row per column with NULLs."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column", "failing_rows")
    return long.where(F.col("failing_rows") > 0).select(
        F.concat(F.lit(f"{prefix}_"), F.col("column")).alias("test_name"),
        F.lit(None).cast("string").alias("failing_value"), "failing_rows")


def check_accepted_values(df: DataFrame, col: str, values: list[str], test_name: str) -> DataFrame:
    """Non-NULL values outside the accepted list (exact text), with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col).agg(F.count(F.lit(1)).alias("failing_rows"))
        .select(F.lit(test_name).alias("test_name"), F.col(col).cast("string").alias("failing_value"),
                "failing_rows")
    )


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str,
                       test_name: str) -> DataFrame:
    """Foreign-key values with no parent, with their row counts."""
    return (
        orphans(child, col, parent, key).groupBy(col).agg(F.count(F.lit(1)).alias("failing_rows"))
        .select(F.lit(test_name).alias("test_name"), F.col(col).cast("string").alias("failing_value"),
                "failing_rows")
    )


def source_test_suite(raw: RawTables) -> dict[str, DataFrame]:
    """The 18 declared source tests, by name; each gives its failing values.

    The not-null tests of one table are one scan, whose few rows are stored for them.
    """
    c, o, p = raw.customers, raw.orders, raw.payments
    nn = {
        "customers": (c, ["id", "first_name", "last_name"]),
        "orders": (o, ["id", "user_id", "order_date", "status"]),
        "payments": (p, ["id", "order_id", "payment_method", "amount"]),
    }
    suite = {
        "unique_customers_id": check_unique(c, "id", "unique_customers_id"),
        "unique_orders_id": check_unique(o, "id", "unique_orders_id"),
        "unique_payments_id": check_unique(p, "id", "unique_payments_id"),
    }
    for table, (df, cols) in nn.items():
        per_table = scratch_table(check_not_null(df, cols, f"not_null_{table}"), f"not-null-{table}")
        for col in cols:
            name = f"not_null_{table}_{col}"
            suite[name] = per_table.where(F.col("test_name") == name)
    suite["accepted_values_orders_status"] = check_accepted_values(
        o, "status", ORDER_STATUSES, "accepted_values_orders_status")
    suite["accepted_values_payments_payment_method"] = check_accepted_values(
        p, "payment_method", PAYMENT_METHODS, "accepted_values_payments_payment_method")
    suite["relationships_orders_user_id"] = check_relationship(
        o, "user_id", c, "id", "relationships_orders_user_id")
    suite["relationships_payments_order_id"] = check_relationship(
        p, "order_id", o, "id", "relationships_payments_order_id")
    return suite


def source_tests(raw: RawTables) -> DataFrame:
    """All failing values of the 18 source tests in one table."""
    suite = source_test_suite(raw)
    others = [df for name, df in suite.items() if not name.startswith("not_null_")]
    # the not-null checks of one table are one aggregate; take it once per table
    nn = [check_not_null(df, cols, f"not_null_{t}") for t, df, cols in [
        ("customers", raw.customers, ["id", "first_name", "last_name"]),
        ("orders", raw.orders, ["id", "user_id", "order_date", "status"]),
        ("payments", raw.payments, ["id", "order_id", "payment_method", "amount"]),
    ]]
    return reduce(DataFrame.unionByName, others + nn)


def data_quality_report(raw: RawTables) -> DataFrame:
    """Failure counts and severities of the monitored checks."""
    c, o, p = raw.customers, raw.orders, raw.payments
    dup_ids = c.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1")
    bad_methods = p.where(F.col("payment_method").isNotNull()
                          & ~F.col("payment_method").isin(*PAYMENT_METHODS)).select("payment_method").distinct()
    rows = [
        ("unique_stg_customers_customer_id", "critical", dup_ids.agg(F.count(F.lit(1)))),
        ("not_null_stg_orders_order_id", "critical", o.agg(F.count_if(F.col("id").isNull()))),
        ("not_null_stg_payments_payment_id", "critical", p.agg(F.count_if(F.col("id").isNull()))),
        ("accepted_values_stg_payments_payment_method", "warning", bad_methods.agg(F.count(F.lit(1)))),
    ]
    parts = [
        df.toDF("failures").select(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                                   F.col("failures").cast("long").alias("failures"))
        for name, sev, df in rows
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


# Freshness limits per raw source: (table, limit in hours, severity on breach).
FRESHNESS_LIMITS = [
    ("raw_customers", 24, "error"),
    ("raw_orders", 6, "warn"),
    ("raw_payments", 2, "error"),
]


def source_freshness(tables: dict[str, DataFrame], now: datetime,
                     limits: list[tuple[str, int, str]] = FRESHNESS_LIMITS) -> DataFrame:
    """Age in whole minutes of each source's newest landed row, against its limit."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    now_micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    parts = []
    for name, hours, severity in limits:
        newest = tables[name].agg(F.max("ingested_at").alias("newest_loaded_at"))
        age = calendar.whole_units(F.lit(now_micros) - F.unix_micros("newest_loaded_at"),
                                   calendar.MICROS_PER_MINUTE)
        limit = F.lit(hours * 60).cast("long")
        parts.append(newest.select(
            F.lit(name).alias("source_name"), "newest_loaded_at", age.cast("long").alias("age_minutes"),
            limit.alias("max_delay_minutes"), F.lit(severity).alias("severity")))
    out = reduce(DataFrame.unionByName, parts)
    ok = F.coalesce(F.col("age_minutes") <= F.col("max_delay_minutes"), F.lit(False))
    return out.withColumn("status", F.when(ok, F.lit("pass")).otherwise(F.col("severity")))


def daily_revenue_monitor(fact: DataFrame, lo: float = 1000, hi: float = 100000) -> DataFrame:
    """Daily revenue over a gap-free calendar from the first to the last order
    date, flagged 'below' or 'above' the inclusive bounds, else 'ok'.

    The calendar holds one row per day of the covered span, so its size grows
    with the span of dates, not with the number of orders.
    """
    f = fact.where(F.col("order_date").isNotNull())
    span = f.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = date_spine(span, "lo", "hi", "revenue_date")
    daily = f.groupBy(F.col("order_date").alias("revenue_date")).agg(
        F.sum("total_order_amount").alias("_rev"))
    d = spine.join(daily, "revenue_date", "left").select(
        "revenue_date", money(F.coalesce("_rev", F.lit(0))).alias("daily_revenue"))
    status = (F.when(F.col("daily_revenue") < F.lit(lo), "below")
              .when(F.col("daily_revenue") > F.lit(hi), "above").otherwise("ok"))
    return d.withColumn("status", status)


def customer_count_monitor(raw_customers: DataFrame, lo: int = 100) -> DataFrame:
    """Distinct non-NULL customer ids, flagged 'below' when under ``lo``."""
    n = raw_customers.agg(F.count_distinct("id").alias("customer_count"))
    return n.withColumn("status", F.when(F.col("customer_count") < lo, "below").otherwise("ok"))


def validate_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Each source with a ``_reason`` column: NULL for a valid row, else the
    failed rules joined with '; '. Parents are checked against all parent
    rows, valid or not; repeated ids do not make a row invalid."""

    def reasons(conds: list[tuple[Column, str]]) -> Column:
        txt = F.concat_ws("; ", *[F.when(c, F.lit(msg)) for c, msg in conds])
        return F.when(txt != "", txt)

    def has_parent(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
        keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_pk")).distinct() \
            .withColumn("_has_parent", F.lit(True))
        return child.join(keys, F.col(col) == F.col("_pk"), "left").drop("_pk")

    c = raw.customers.withColumn("_reason", reasons([
        (F.col("id").isNull(), "id is null"),
        (F.col("first_name").isNull(), "first_name is null"),
        (F.col("last_name").isNull(), "last_name is null"),
    ]))
    o = has_parent(raw.orders, "user_id", raw.customers, "id")
    o = o.withColumn("_reason", reasons([
        (F.col("id").isNull(), "id is null"),
        (F.col("user_id").isNull(), "user_id is null"),
        (F.col("order_date").isNull(), "order_date is null"),
        (F.col("status").isNull(), "status is null"),
        (F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES), "status not accepted"),
        (F.col("user_id").isNotNull() & F.col("_has_parent").isNull(), "user_id has no customer"),
    ])).drop("_has_parent")
    p = has_parent(raw.payments, "order_id", raw.orders, "id")
    p = p.withColumn("_reason", reasons([
        (F.col("id").isNull(), "id is null"),
        (F.col("order_id").isNull(), "order_id is null"),
        (F.col("payment_method").isNull(), "payment_method is null"),
        (F.col("amount").isNull(), "amount is null"),
        (F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS),
         "payment_method not accepted"),
        (F.col("order_id").isNotNull() & F.col("_has_parent").isNull(), "order_id has no order"),
    ])).drop("_has_parent")
    return {"customers": c, "orders": o, "payments": p}


def counts_table(counts: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """rows_read / rows_valid / rows_quarantined per source from its landed and
    quarantined tables."""
    parts = [
        landed.agg(F.count(F.lit(1)).alias("rows_valid")).select(
            F.lit(name).alias("source_name"), "rows_valid",
            quarantined.agg(F.count(F.lit(1))).scalar().alias("rows_quarantined"))
        for name, landed, quarantined in counts
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("source_name", (F.col("rows_valid") + F.col("rows_quarantined")).alias("rows_read"),
                      "rows_valid", "rows_quarantined")
