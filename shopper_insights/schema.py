"""The event table: one row per user action, all columns nullable."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine columns of an event, in file order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

#: Event columns plus the name of the file a row was delivered in.
DELIVERED_COLUMNS = EVENT_COLUMNS + ("source_file",)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

DELIVERED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)

#: The event types the shop emits.
VIEW, CART, REMOVE_FROM_CART, PURCHASE, DISCOUNT_PURCHASE = (
    "view",
    "cart",
    "remove_from_cart",
    "purchase",
    "discount_purchase",
)
