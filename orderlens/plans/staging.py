"""Staging: rename, type and flag the raw rows, one output row per input row.

Nothing is dropped, merged or trimmed here; repeats, NULLs and orphans flow
through so that later checks and reports see the data as delivered. Columns are
stated as SQL, so that the same text serves the models, the streams and the
published views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.labels import RETURN_STATUSES

#: The full name joins the untrimmed raw names with one space; the clean names capitalise
#: the first letter of every blank-separated word and lower-case the rest.
CUSTOMER_COLUMNS = [
    "id AS customer_id",
    "first_name",
    "last_name",
    "concat(first_name, ' ', last_name) AS full_name",
    "initcap(first_name) AS first_name_clean",
    "initcap(last_name) AS last_name_clean",
]

#: Status matching is exact: 'Completed' or 'completed ' is neither completed nor returned.
ORDER_COLUMNS = [
    "id AS order_id",
    "user_id AS customer_id",
    "order_date",
    "status AS order_status",
    "CAST(order_date AS TIMESTAMP_NTZ) AS order_date_ts",
    "coalesce(status = 'completed', false) AS is_completed",
    f"coalesce(status IN {tuple(RETURN_STATUSES)}, false) AS is_returned",
]

#: Amounts are cents; dollars are exact decimals. Methods are matched exactly too.
PAYMENT_COLUMNS = [
    "id AS payment_id",
    "order_id",
    "payment_method",
    "amount",
    "CAST(CAST(amount AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS amount_usd",
    """CASE WHEN payment_method = 'credit_card' THEN 'card_payment'
            WHEN payment_method = 'bank_transfer' THEN 'bank_payment'
            WHEN payment_method IN ('coupon', 'gift_card') THEN 'promotional_payment'
            ELSE 'other' END AS payment_category""",
]


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with the full name built from the raw parts (NULL when either is) and title-cased names."""
    return raw_customers.selectExpr(*CUSTOMER_COLUMNS)


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a timestamp and never-NULL completed and returned flags."""
    return raw_orders.selectExpr(*ORDER_COLUMNS)


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments in exact dollars with a payment category ('other' for unknown methods)."""
    return raw_payments.selectExpr(*PAYMENT_COLUMNS)
