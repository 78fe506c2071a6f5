"""Dimensions, per-order roll-ups and the four fact tables.

Child tables (lines, payments, reviews) are restricted to the orders of the
analysis window and aggregated to one row per order *before* they meet the
orders, so an order with several lines, payments and reviews never multiplies.
The roll-ups and the order set are all hash-partitioned on ``order_id``, so
the joins that assemble ``orders_fact`` reuse one partitioning instead of
shuffling again. Dimension lookups deduplicate on their key, which both guards
against fan-out and lets Catalyst drop a lookup no later column uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import first_non_null, in_window, title_case

DEFAULT_WINDOW = ("2017-01-01", "2018-09-01")
NOT_DEFINED = "not_defined"
NOT_DEFINED_DISPLAY = "Not Defined"


# ---------------------------------------------------------------- order set

def orders_in_window(shop_orders: DataFrame, start=DEFAULT_WINDOW[0], end_exclusive=DEFAULT_WINDOW[1]) -> DataFrame:
    """Distinct orders purchased in ``[start, end_exclusive)``.

    Repeated export rows of an order are exact copies, so one row per
    ``order_id`` is kept. The purchase time is part of the key, which lets
    Spark move the narrower date range of a report below this step and into
    the scan, as it does with the window itself. Rows are dealt by ``order_id``
    alone, so that copies meet and the joins that follow need no second shuffle.
    """
    in_range = shop_orders.where(in_window("order_purchase_timestamp", start, end_exclusive))
    return in_range.repartition("order_id").dropDuplicates(["order_id", "order_purchase_timestamp"])


def restrict_to_orders(child: DataFrame, orders: DataFrame) -> DataFrame:
    """Child rows whose ``order_id`` is in ``orders`` (a left semi join)."""
    return child.join(orders.select("order_id"), "order_id", "left_semi")


def delivered_orders(orders_fact: DataFrame, start=None, end=None) -> DataFrame:
    """Orders whose status is exactly ``delivered``, optionally in a report range.

    The range applies only when both bounds are given (whole end day
    included), as the report pages do.
    """
    from marketlens.functions import in_date_range

    rows = orders_fact
    if start is not None and end is not None:
        rows = rows.where(in_date_range("order_purchase_timestamp", start, end))
    return rows.where(F.col("order_status") == "delivered")


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Adds ``line_total = price + freight_value`` (there is no quantity)."""
    return order_lines.withColumn("line_total", F.col("price") + F.col("freight_value"))


# ---------------------------------------------------------------- roll-ups

def order_item_rollup(order_lines: DataFrame) -> DataFrame:
    """Per order: item price and freight sums, order value and line counts.

    An order has a handful of distinct products and sellers, so they are
    counted as set sizes: the lines arrive partitioned by ``order_id`` from the
    semi join and are aggregated in place, where two distinct counts would
    expand and shuffle every line twice more.
    """
    return order_lines.groupBy("order_id").agg(
        F.sum("price").alias("item_price"),
        F.sum("freight_value").alias("item_freight"),
        F.count(F.lit(1)).alias("num_items"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("num_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("num_sellers"),
    ).select(
        "order_id",
        "item_price",
        "item_freight",
        (F.col("item_price") + F.col("item_freight")).cast("decimal(22,2)").alias("total_order_value"),
        "num_items",
        "num_products",
        "num_sellers",
    )


def order_payment_rollup(order_payments: DataFrame) -> DataFrame:
    """Per order: paid total, largest instalment count and payment types.

    The primary type is the first non-NULL type in export order; the type set
    per order is bounded by the handful of payment types.
    """
    agg = order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        first_non_null("payment_type", "source_order").alias("payment_type_primary"),
        F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
    )
    return agg.select(
        "order_id",
        "payment_value_total",
        "payment_installments_max",
        "payment_type_primary",
        F.size("payment_types").cast("int").alias("payment_type_count"),
        "payment_types",
        F.when(F.size("payment_types") > 0, F.array_join("payment_types", ", "))
        .otherwise(F.lit(NOT_DEFINED))
        .alias("payment_types_label"),
        (F.size("payment_types") > 1).alias("has_multi_payment_types"),
    )


def order_review_rollup(order_reviews: DataFrame) -> DataFrame:
    """Per order: mean score, first non-NULL comment in export order, review count."""
    return order_reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"),
        first_non_null("review_comment_message", "source_order").alias("review_comment"),
        F.count("review_id").alias("review_count"),
    )


# ---------------------------------------------------------------- dimensions

def zip_geolocation(zip_points: DataFrame) -> DataFrame:
    """One latitude, longitude and state per zip prefix.

    Each field is the first non-NULL value in export order, chosen on its own.
    ``min_by`` aggregates partially, so a zip holding a large share of the
    points is reduced map-side before the shuffle.
    """
    return zip_points.groupBy("geolocation_zip_code_prefix").agg(
        first_non_null("geolocation_lat", "source_order").alias("geolocation_lat"),
        first_non_null("geolocation_lng", "source_order").alias("geolocation_lng"),
        first_non_null("geolocation_state", "source_order").alias("geolocation_state"),
    )


def category_display(category: Column) -> Column:
    """Readable category: underscores become spaces, letter runs title-cased."""
    return title_case(F.regexp_replace(category, "_", " "))


def product_dimension(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with a defaulted category and its display name.

    A NULL category becomes ``not_defined`` before the lookup. The display name
    is the English translation when there is one, else the category itself.
    The translation table is a fixed list of categories, so it is broadcast.
    """
    translation = F.broadcast(
        category_names.dropDuplicates(["product_category_name"]).select(
            F.col("product_category_name").alias("_cat"),
            F.col("product_category_name_english").alias("_english"),
        )
    )
    p = products.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(NOT_DEFINED))
    )
    joined = p.join(translation, p["product_category_name"] == translation["_cat"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        category_display(F.coalesce(F.col("_english"), F.col("product_category_name"))).alias("category_display"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


# ---------------------------------------------------------------- derived columns

def delivery_features(df: DataFrame) -> DataFrame:
    """``delivery_days`` and ``is_on_time`` for delivered, dated orders only.

    Both are NULL unless the status is exactly ``delivered`` and the delivery
    and estimate timestamps are present; the clip at zero sits inside that
    condition so undelivered orders never become zero days.
    """
    ok = (
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    micros = F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_customer_date)")
    return df.withColumns(
        {
            "delivery_days": F.when(ok, F.greatest(micros / F.lit(86_400_000_000.0), F.lit(0.0))),
            "is_on_time": F.when(
                ok, F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
            ),
        }
    )


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Purchase date, ``yyyy-MM`` month, year, month, weekday name and hour."""
    return df.withColumns(
        {
            "order_date": F.to_date(F.col(ts)),
            "month_year": F.date_format(F.col(ts), "yyyy-MM"),
            "purchase_year": F.year(ts),
            "purchase_month": F.month(ts),
            "purchase_dow": F.date_format(F.col(ts), "EEEE"),
            "purchase_hour": F.hour(ts),
        }
    )


# ---------------------------------------------------------------- facts

ORDERS_FACT_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "item_price", "item_freight",
    "total_order_value", "num_items", "num_products", "num_sellers", "payment_value_total",
    "payment_installments_max", "payment_type_primary", "payment_type_count", "payment_types",
    "payment_types_label", "has_multi_payment_types", "review_score", "review_comment", "review_count",
    "customer_lat", "customer_lng", "delivery_days", "is_on_time", "order_date", "month_year",
    "purchase_year", "purchase_month", "purchase_dow", "purchase_hour",
]


def orders_fact(
    orders: DataFrame,
    item_rollup: DataFrame,
    payment_rollup: DataFrame,
    review_rollup: DataFrame,
    buyers: DataFrame,
    zip_geo: DataFrame,
) -> DataFrame:
    """One enriched row per order of the order set, every status kept.

    ``orders`` is the deduplicated order set and the roll-ups are already
    restricted to it. Orders without lines, payments or reviews stay, with
    zero sums and counts and the documented labels.
    """
    buyer = buyers.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )
    geo = zip_geo.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("geolocation_lat").alias("customer_lat"),
        F.col("geolocation_lng").alias("customer_lng"),
    )
    f = (
        orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date",
        )
        .join(item_rollup, "order_id", "left")
        .join(payment_rollup, "order_id", "left")
        .join(review_rollup, "order_id", "left")
        .join(buyer, "customer_id", "left")
    )
    f = f.join(geo, f["customer_zip_code_prefix"] == geo["_zip"], "left").drop("_zip")
    f = order_defaults(f)
    f = calendar_features(delivery_features(f))
    return f.select(*ORDERS_FACT_COLUMNS)


def order_defaults(df: DataFrame) -> DataFrame:
    """Fill the roll-up columns of orders without lines, payments or reviews.

    Sums, counts and the largest instalment count become 0, the two payment
    labels ``not_defined``, the multi-payment flag false and the comment
    empty; ``review_score`` and ``payment_types`` stay NULL.
    """
    zero = F.lit(0)
    return df.withColumns(
        {
            "item_price": F.coalesce("item_price", zero.cast("decimal(22,2)")),
            "item_freight": F.coalesce("item_freight", zero.cast("decimal(22,2)")),
            "total_order_value": F.coalesce("total_order_value", zero.cast("decimal(22,2)")),
            "num_items": F.coalesce("num_items", zero.cast("bigint")),
            "num_products": F.coalesce("num_products", zero.cast("bigint")),
            "num_sellers": F.coalesce("num_sellers", zero.cast("bigint")),
            "payment_value_total": F.coalesce("payment_value_total", zero.cast("decimal(22,2)")),
            "payment_installments_max": F.coalesce("payment_installments_max", zero.cast("int")),
            "payment_type_primary": F.coalesce("payment_type_primary", F.lit(NOT_DEFINED)),
            "payment_type_count": F.coalesce("payment_type_count", zero.cast("int")),
            "payment_types_label": F.coalesce("payment_types_label", F.lit(NOT_DEFINED)),
            "has_multi_payment_types": F.coalesce("has_multi_payment_types", F.lit(False)),
            "review_comment": F.coalesce("review_comment", F.lit("")),
            "review_count": F.coalesce("review_count", zero.cast("bigint")),
        }
    )


ORDER_CONTEXT = [
    "order_status", "order_purchase_timestamp", "order_date", "month_year", "customer_unique_id",
    "customer_city", "customer_state", "review_score", "delivery_days", "is_on_time",
]


def sold_lines(order_lines: DataFrame, orders_fact_df: DataFrame) -> DataFrame:
    """Item lines of the orders in ``orders_fact`` with line totals and order context."""
    return line_totals(order_lines.join(orders_fact_df.select("order_id", *ORDER_CONTEXT), "order_id", "inner"))


def with_seller_location(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Adds the seller's city and state, NULL for unknown sellers."""
    sellers = merchants.dropDuplicates(["seller_id"]).select("seller_id", "seller_city", "seller_state")
    return df.join(sellers, "seller_id", "left")


def order_items_fact(
    order_lines: DataFrame, orders_fact_df: DataFrame, product_dim: DataFrame, merchants: DataFrame
) -> DataFrame:
    """One row per item line of an order in ``orders_fact``.

    Adds ``line_total = price + freight_value``, the order context, the
    product's categories (``not_defined`` / ``Not Defined`` for unknown
    products) and the seller's city and state.
    """
    products = product_dim.dropDuplicates(["product_id"]).select(
        "product_id", "product_category_name", "category_display"
    )
    f = with_seller_location(sold_lines(order_lines, orders_fact_df).join(products, "product_id", "left"), merchants)
    return f.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "line_total",
        *ORDER_CONTEXT,
        F.coalesce("product_category_name", F.lit(NOT_DEFINED)).alias("product_category_name"),
        F.coalesce("category_display", F.lit(NOT_DEFINED_DISPLAY)).alias("category_display"),
        "seller_city", "seller_state",
    )


def payments_fact(order_payments: DataFrame, orders_fact_df: DataFrame) -> DataFrame:
    """One row per payment of an order in ``orders_fact``, with order context."""
    context = orders_fact_df.select(
        "order_id", "order_purchase_timestamp", "order_date", "order_status",
        "customer_state", "customer_city", "month_year",
    )
    return order_payments.join(context, "order_id", "inner").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "order_purchase_timestamp", "order_date", "order_status", "customer_state", "customer_city",
        "month_year",
    )


SELLER_SHARE = ["order_id", "seller_id", "seller_revenue", "seller_item_count", "seller_product_count"]
SELLER_ORDER_CONTEXT = [
    "order_purchase_timestamp", "order_status", "review_score", "delivery_days", "is_on_time", "customer_state",
    "month_year",
]


def seller_orders(order_lines: DataFrame, orders_fact_df: DataFrame) -> DataFrame:
    """One row per (order, seller): the seller's share of the order, without the seller's location.

    Lines meet by order, never by seller, so a seller with a large share of
    all lines is spread over every task.
    """
    share = line_totals(order_lines).groupBy("order_id", "seller_id").agg(
        F.sum("line_total").alias("seller_revenue"),
        F.count(F.lit(1)).alias("seller_item_count"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("seller_product_count"),
    )
    context = orders_fact_df.select("order_id", *SELLER_ORDER_CONTEXT)
    return share.join(context, "order_id", "inner").select(*SELLER_SHARE, *SELLER_ORDER_CONTEXT)


def seller_orders_fact(seller_orders_df: DataFrame, merchants: DataFrame) -> DataFrame:
    """``seller_orders`` with the seller's city and state."""
    return with_seller_location(seller_orders_df, merchants).select(
        *SELLER_SHARE, "seller_city", "seller_state", *SELLER_ORDER_CONTEXT
    )


def order_category_reviews(order_items: DataFrame) -> DataFrame:
    """One row per (order, display category), with the order's score and date."""
    return order_items.select("order_id", "category_display", "review_score", "order_date").dropDuplicates(
        ["order_id", "category_display"]
    )
