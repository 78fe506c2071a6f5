"""The ten daily marts.

Each mart is a ``groupBy`` of a fact on the purchase date and one or more
labels. Averages are stored as a sum and a count, so any date range can be
recombined from daily rows; distinct-order counts add up across days because
an order has one purchase date and one location. Every aggregate here is a
partial aggregate, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import hash_sample


def _review_measures():
    return [
        F.coalesce(F.sum("review_score"), F.lit(0.0)).alias("review_sum"),
        F.count("review_score").alias("review_count"),
    ]


def orders_daily(orders_fact: DataFrame) -> DataFrame:
    """Revenue, orders, review sums, deliveries and on-time deliveries per day."""
    return orders_fact.groupBy("order_date").agg(
        F.sum("total_order_value").alias("revenue_sum"),
        F.count(F.lit(1)).alias("order_count"),
        *_review_measures(),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_count"),
        F.count_if(F.coalesce(F.col("is_on_time"), F.lit(False))).alias("on_time_count"),
    )


def status_daily(orders_fact: DataFrame) -> DataFrame:
    """Distinct orders per purchase date and status."""
    return orders_fact.groupBy("order_date", "order_status").agg(
        F.count("order_id").alias("order_count")
    )


def dow_hour_daily(orders_fact: DataFrame) -> DataFrame:
    """Order revenue per purchase date, weekday and hour."""
    return orders_fact.groupBy("order_date", "purchase_dow", "purchase_hour").agg(
        F.sum("total_order_value").alias("revenue_sum")
    )


def category_daily(order_items_fact: DataFrame) -> DataFrame:
    """Line revenue per purchase date and display category."""
    return order_items_fact.groupBy("order_date", "category_display").agg(
        F.sum("line_total").alias("revenue_sum")
    )


def state_daily(orders_fact: DataFrame) -> DataFrame:
    """Revenue, orders and review sums per purchase date and buyer state."""
    return (
        orders_fact.where(F.col("customer_state").isNotNull())
        .groupBy("order_date", "customer_state")
        .agg(
            F.sum("total_order_value").alias("revenue_sum"),
            F.count(F.lit(1)).alias("order_count"),
            *_review_measures(),
        )
    )


def city_daily(orders_fact: DataFrame) -> DataFrame:
    """The state measures per purchase date, stored city text and state."""
    return (
        orders_fact.where(F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("order_date", "customer_city", "customer_state")
        .agg(
            F.sum("total_order_value").alias("revenue_sum"),
            F.count(F.lit(1)).alias("order_count"),
            *_review_measures(),
        )
    )


def payments_daily(payments_fact: DataFrame) -> DataFrame:
    """Payment value per purchase date of the paid order and payment type."""
    return payments_fact.groupBy("order_date", "payment_type").agg(
        F.sum("payment_value").alias("payment_value_sum")
    )


def delivery_state_daily(orders_fact: DataFrame) -> DataFrame:
    """Delivered orders and summed delivery days (NULL as 0) per date and state."""
    return (
        orders_fact.where((F.col("order_status") == "delivered") & F.col("customer_state").isNotNull())
        .groupBy("order_date", "customer_state")
        .agg(
            F.sum(F.coalesce(F.col("delivery_days"), F.lit(0.0))).alias("delivery_days_sum"),
            F.count(F.lit(1)).alias("delivered_count"),
        )
    )


def cancellations_daily(orders_fact: DataFrame) -> DataFrame:
    """Cancelled orders per purchase date; days without one have no row."""
    return (
        orders_fact.where(F.col("order_status") == "canceled")
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("canceled_orders"))
    )


def orders_sample(orders_fact: DataFrame, n: int = 12000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most ``n`` orders with a value and delivery days.

    The ``n`` orders with the smallest hash of (id, seed) are kept, so the same
    input gives the same rows on any partitioning (see ``hash_sample``, which
    filters by a hash threshold before the final top-n).
    """
    eligible = orders_fact.where(F.col("total_order_value").isNotNull() & F.col("delivery_days").isNotNull())
    cols = eligible.select("order_id", "order_purchase_timestamp", "total_order_value", "delivery_days", "review_score")
    return hash_sample(cols, "order_id", n, seed)
