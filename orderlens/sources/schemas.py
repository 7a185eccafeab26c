"""Declared schemas of the raw shop tables.

Every field is nullable so that the data checks can see bad rows; the loaders
deliver timestamps as UTC instants and money as integer cents.
"""

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORDER_STATUS_UPDATES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price_cents", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
])

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price_cents", T.LongType()),
    T.StructField("discount_rate", T.DoubleType()),
])

SITE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "customer_updates": CUSTOMER_UPDATES,
    "order_status_updates": ORDER_STATUS_UPDATES,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "site_events": SITE_EVENTS,
}
