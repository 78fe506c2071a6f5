"""Declared schemas of the nine raw marketplace tables.

Column names and types are fixed here; readers check every file against them
so that a renamed or missing column stops a job instead of silently turning
into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_lines": _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
        ("source_order", T.LongType()),
    ),
    "order_reviews": _schema(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
        ("source_order", T.LongType()),
    ),
    "buyers": _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.IntegerType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.DoubleType()),
        ("product_length_cm", T.DoubleType()),
        ("product_height_cm", T.DoubleType()),
        ("product_width_cm", T.DoubleType()),
    ),
    "merchants": _schema(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.IntegerType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "category_names": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
    "zip_points": _schema(
        ("geolocation_zip_code_prefix", T.IntegerType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
        ("source_order", T.LongType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose CSV export has no position column; the CSV reader numbers rows
# in file order so that "first non-null in export order" stays defined.
ORDERED_BY_POSITION = ("order_payments", "order_reviews", "zip_points")
