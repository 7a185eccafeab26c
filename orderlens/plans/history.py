"""Change history and incremental maintenance: type-2 customer name history,
names in force at order time, order status upserts from a change feed, and
an incrementally refreshed order fact.

Every merge is expressed as joins and unions keyed by the business key and
is idempotent: re-applying a batch, or applying the same rows in other batch
splits, gives the same table. Stored state goes through the versioned table
store, so a stopped run leaves the previous version current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar
from orderlens.functions.labels import ORDER_STATUSES
from orderlens.operators.sequence import asof_lookup, previous_in_key, time_bucket
from orderlens.plans import marts as star
from orderlens.settings import DEFAULT, Settings
from orderlens.sources.raw import RawTables
from orderlens.sources.store import scratch_table

HISTORY_COLUMNS = ["customer_id", "first_name", "last_name", "valid_from", "valid_to", "is_current"]
NAME_FEED = ("customer_id", "updated_at", ["first_name", "last_name"])
# chunk length for per-key ordering of versions
VERSION_BUCKET_MICROS = 30 * calendar.MICROS_PER_DAY


def versions(changes: DataFrame, key: str, changed_at: str, values: list[str]) -> DataFrame:
    """One version per distinct (key, change time); redeliveries are exact copies."""
    return changes.dropDuplicates([key, changed_at]).select(
        key, *values, F.col(changed_at).alias("valid_from"))


def close_versions(v: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Validity intervals: each version ends where the key's next one starts."""
    nxt = previous_in_key(v, [key], ["valid_from"], ["valid_from"],
                          time_bucket(F.col("valid_from"), VERSION_BUCKET_MICROS),
                          prefix="next_", reverse=True)
    return nxt.select(key, *values, "valid_from", F.col("next_valid_from").alias("valid_to"),
                      F.col("next_valid_from").isNull().alias("is_current"))


def merge_type2(history: DataFrame | None, batch: DataFrame, key: str, changed_at: str,
                values: list[str]) -> DataFrame:
    """Merge one batch of a change feed into a stored type-2 history.

    Versions already present (same key and change time) are ignored, so
    re-running a batch changes nothing. Only keys with new versions have their
    intervals recomputed; all other rows pass through unchanged. Batches may
    come in any order.
    """
    new = versions(batch, key, changed_at, values)
    if history is None:
        return close_versions(new, key, values)
    cols = [key, *values, "valid_from", "valid_to", "is_current"]
    new = new.join(history.select(key, "valid_from"), [key, "valid_from"], "left_anti")
    touched = new.select(key).distinct()
    untouched = history.join(touched, key, "left_anti").select(*cols)
    reopened = history.join(touched, key, "left_semi").select(key, *values, "valid_from")
    return untouched.unionByName(close_versions(reopened.unionByName(new), key, values))


def name_versions(customer_updates: DataFrame) -> DataFrame:
    key, changed_at, values = NAME_FEED
    return versions(customer_updates, key, changed_at, values)


def customer_history_snapshot(customer_updates: DataFrame) -> DataFrame:
    """Type-2 history of customer names built from the whole change feed."""
    key, _, values = NAME_FEED
    return close_versions(name_versions(customer_updates), key, values)


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of the customer name feed into the stored name history."""
    key, changed_at, values = NAME_FEED
    return merge_type2(history, batch, key, changed_at, values)


def order_names_at_order_time(raw_orders: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Every order (with customer and date) and the customer name in force on
    its order date: the latest version starting before the next midnight UTC."""
    o = raw_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date",
        F.timestamp_micros(calendar.day_start_micros(F.date_add("order_date", 1))).alias("_cutoff"))
    v = name_versions(customer_updates).withColumn("version_valid_from", F.col("valid_from"))
    out = asof_lookup(o, v, "customer_id", "_cutoff", "valid_from",
                      ["first_name", "last_name", "version_valid_from"])
    return out.select("order_id", "customer_id", "order_date", "first_name", "last_name", "version_valid_from")


# ---------------------------------------------------------------- order status

def current_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order id from its latest landed row (ties: greatest status, NULL lowest)."""
    latest = F.max_by(F.struct("user_id", "order_date", "status"), F.struct("ingested_at", "status"))
    return raw_orders.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id")).agg(
        latest.alias("_r")).select(
        "order_id", F.col("_r.user_id").alias("user_id"), F.col("_r.order_date").alias("order_date"),
        F.col("_r.status").alias("status"), F.lit(None).cast("timestamp").alias("status_changed_at"),
        F.lit(None).cast("timestamp").alias("status_received_at"))


def with_applied_statuses(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """The current orders with the status changes that ``stored`` already has, so that
    newly landed orders join the table."""
    applied = stored.where(F.col("status_changed_at").isNotNull()).select(
        "order_id", F.struct("status", "status_changed_at", "status_received_at").alias("_s"))
    changed = F.col("_s").isNotNull()
    return orders.join(applied, "order_id", "left").select("order_id", "user_id", "order_date", *[
        F.when(changed, F.col("_s")[name]).otherwise(F.col(name)).alias(name)
        for name in ("status", "status_changed_at", "status_received_at")])


def split_status_updates(orders: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid updates (accepted status, known order) and quarantined ones with a reason."""
    known = orders.select(F.col("order_id").alias("_known")).withColumn("_is_known", F.lit(True))
    u = updates.join(known, F.col("order_id") == F.col("_known"), "left").drop("_known")
    bad_status = ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    reason = (F.when(bad_status, F.lit("status not accepted"))
              .when(F.col("_is_known").isNull(), F.lit("unknown order")))
    u = u.withColumn("reason", reason).drop("_is_known")
    return u.where(F.col("reason").isNull()).drop("reason"), u.where(F.col("reason").isNotNull())


def apply_status_updates(orders: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Merge valid status changes into the order table by order id.

    The winning change per order is the greatest (changed_at, received_at,
    status), compared with the change already applied, so arrival order and
    repeated batches do not matter.
    """
    key = F.struct("changed_at", "received_at", "status")
    best = valid_updates.groupBy("order_id").agg(F.max(key).alias("_u"))
    j = orders.join(best, "order_id", "left")
    cur = F.struct(F.col("status_changed_at").alias("changed_at"),
                   F.col("status_received_at").alias("received_at"), F.col("status"))
    take = F.col("_u").isNotNull() & (F.col("status_changed_at").isNull() | (F.col("_u") > cur))
    return j.select(
        "order_id", "user_id", "order_date",
        F.when(take, F.col("_u.status")).otherwise(F.col("status")).alias("status"),
        F.when(take, F.col("_u.changed_at")).otherwise(F.col("status_changed_at")).alias("status_changed_at"),
        F.when(take, F.col("_u.received_at")).otherwise(F.col("status_received_at")).alias("status_received_at"),
    )


# ------------------------------------------------------- incremental order fact

INCREMENTAL_FACT_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "customer_segment", "customer_status",
    "total_order_amount", "payment_count", "order_value_segment",
]


def landed_between(raw: RawTables, after: datetime | None, upto: datetime) -> RawTables:
    """Raw rows with ``after < ingested_at <= upto`` (no lower bound when ``after`` is None)."""
    def cut(df: DataFrame) -> DataFrame:
        cond = F.col("ingested_at") <= F.lit(upto)
        if after is not None:
            cond = cond & (F.col("ingested_at") > F.lit(after))
        return df.where(cond)
    return RawTables(cut(raw.customers), cut(raw.orders), cut(raw.payments))


def _in(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in the one-column key table (NULL matches NULL)."""
    k = keys.toDF("_k")
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_semi")


def refresh_fact(stored: DataFrame | None, raw: RawTables, hwm: datetime | None, run_ts: datetime,
                 s: Settings = DEFAULT) -> DataFrame:
    """The order fact over raw rows landed up to ``run_ts``, computed by
    updating ``stored`` (the fact up to ``hwm``) with the rows landed since.

    Changed rows reach the fact through three key sets, all kept as
    distributed tables: order ids with new order or payment rows; customers
    with new rows or owning a changed order; and the orders of those customers,
    whose segment and status may have moved. Only those orders are recomputed;
    every other stored row is kept as it is. Each set is written once, since
    the next ones and the fact read it several times.
    """
    upto = landed_between(raw, None, run_ts)
    if stored is None:
        return star.order_fact(upto, None, s).select(*star.FACT_COLUMNS)
    new = landed_between(raw, hwm, run_ts)
    k0 = scratch_table(new.orders.select("id").unionByName(new.payments.select(F.col("order_id").alias("id"))).distinct(),
                       "changed-orders")
    owners = _in(upto.orders, "id", k0).select(F.col("user_id").alias("cid"))
    c1 = scratch_table(new.customers.select(F.col("id").alias("cid")).unionByName(owners)
                       .where("cid is not null").distinct(), "changed-customers")  # no customer links orders without one
    k1 = scratch_table(k0.unionByName(_in(upto.orders, "user_id", c1).select("id")).distinct(), "orders-to-refresh")
    orders_k1 = scratch_table(_in(upto.orders, "id", k1), "refreshed-orders")
    c2 = scratch_table(c1.unionByName(orders_k1.select(F.col("user_id").alias("cid"))).distinct(), "customers-of-orders")
    part = RawTables(
        customers=_in(upto.customers, "id", c2),
        orders=scratch_table(_in(upto.orders, "user_id", c2), "orders-of-customers"),
        payments=upto.payments,
    )
    dim = star.customer_dimension(part, s)
    recomputed = star.order_fact(RawTables(part.customers, orders_k1, _in(upto.payments, "order_id", k1)),
                                 dim, s).select(*star.FACT_COLUMNS)
    kept = stored.join(k1.toDF("_k"), stored["order_id"].eqNullSafe(F.col("_k")), "left_anti")
    return kept.select(*star.FACT_COLUMNS).unionByName(recomputed)
