"""Reconciliation of what was ordered with what was paid, order by order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_cents() -> Column:
    """Net cents of an order line, exact and rounded once, half away from zero.

    The discount counts with four decimal places; a null discount is none.
    """
    discount = F.round(F.coalesce("discount_rate", F.lit(0.0)), 4).cast("decimal(7,4)")
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_cents").cast("decimal(19,0)")).cast("decimal(29,0)")
    return F.round(gross * (F.lit(1).cast("decimal(1,0)") - discount), 0).cast("long")


def order_payment_reconciliation(raw_orders: DataFrame, order_lines: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Every order id that any of the three sources knows, with ordered and paid cents.

    The sources are stacked and summed by order instead of joined, so an id that
    two of them lack is kept. Each source is dealt out by order id before its
    repeated deliveries are removed, and the sums need no further shuffle.
    """
    lines = order_lines.select("order_id", "line_id", "quantity", "unit_price_cents", "discount_rate").repartition("order_id")
    payments = raw_payments.repartition("order_id")
    parts = [
        raw_orders.select(F.col("id").alias("order_id")).distinct().withColumns({"header": F.lit(1)}),
        lines.dropDuplicates(["order_id", "line_id"]).select("order_id", F.lit(1).alias("line"), line_cents().alias("ordered")),
        payments.dropDuplicates().select("order_id", F.lit(1).alias("payment"), F.col("amount").alias("paid")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    zero = F.lit(0).cast("long")
    sums = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum("ordered"), zero).alias("ordered_cents"), F.coalesce(F.sum("paid"), zero).alias("paid_cents"),
        *[F.max(c).isNotNull().alias(c) for c in ("header", "line", "payment")])
    difference = F.col("paid_cents") - F.col("ordered_cents")
    result = (F.when(~F.col("header"), "unknown order").when(~F.col("line"), "no lines").when(~F.col("payment"), "unpaid")
              .when(difference == 0, "settled").when(difference < 0, "underpaid").otherwise("overpaid"))
    return sums.select("order_id", "ordered_cents", "paid_cents", difference.alias("difference_cents"), result.alias("result"))
