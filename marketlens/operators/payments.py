"""Payments and delivery: headline figures, payment mix, delivery time by
state, the value-versus-delivery sample and monthly cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import as_date, in_date_range, rank_top
from marketlens.operators.sales import DEFAULT_RANGE


def _dates(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def payment_delivery_kpis(
    orders_fact: DataFrame, payments_daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]
) -> DataFrame:
    """One row: on-time rate, delivery days, payment volume, instalments, cancellation rate.

    The payment volume comes from the payments mart as a scalar subquery, so
    the two one-row aggregates combine without a join.
    """
    f = orders_fact.where(in_date_range("order_purchase_timestamp", start, end))
    delivered = F.col("order_status") == "delivered"
    volume = _dates(payments_daily, start, end).agg(
        F.coalesce(F.sum("payment_value_sum"), F.lit(0).cast("decimal(32,2)"))
    )
    return f.agg(
        F.avg(F.when(delivered, F.col("is_on_time").cast("double"))).alias("on_time_rate"),
        F.avg(F.when(delivered, F.col("delivery_days"))).alias("avg_delivery_days"),
        F.avg(F.col("payment_installments_max").cast("double")).alias("avg_installments"),
        (F.count_if(F.col("order_status") == "canceled") / F.greatest(F.count("order_id"), F.lit(1))).alias(
            "cancellation_rate"
        ),
    ).select(
        "on_time_rate",
        "avg_delivery_days",
        volume.scalar().cast("decimal(32,2)").alias("payment_volume"),
        "avg_installments",
        "cancellation_rate",
    )


def payment_mix(payments_daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Payment value and share per type in range, largest first."""
    agg = _dates(payments_daily, start, end).groupBy("payment_type").agg(
        F.sum("payment_value_sum").alias("payment_value")
    )
    total = F.sum("payment_value").over(Window.partitionBy())
    with_share = agg.withColumn(
        "share", F.when(total != 0, F.col("payment_value").cast("double") / total.cast("double"))
    )
    return rank_top(with_share, [F.desc("payment_value"), F.asc("payment_type")], None).select(
        "rank", "payment_type", "payment_value", "share"
    )


def delivery_days_by_state(
    delivery_state_daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1], n: int = 15
) -> DataFrame:
    """The ``n`` fastest states by mean delivery days (undated deliveries count 0)."""
    agg = _dates(delivery_state_daily, start, end).groupBy("customer_state").agg(
        (F.sum("delivery_days_sum") / F.greatest(F.sum("delivered_count"), F.lit(1))).alias("avg_delivery_days"),
        F.sum("delivered_count").alias("delivered_count"),
    )
    return rank_top(agg, [F.asc("avg_delivery_days"), F.asc("customer_state")], n).select(
        "rank", "customer_state", "avg_delivery_days", "delivered_count"
    )


def value_vs_delivery(orders_sample: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Sampled orders purchased in range; the sample is drawn before the range."""
    return orders_sample.where(in_date_range("order_purchase_timestamp", start, end)).select(
        "order_id", "total_order_value", "delivery_days", "review_score"
    )


def monthly_cancellations(
    cancellations_daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]
) -> DataFrame:
    """Cancelled orders per ``yyyy-MM`` month in range; empty months absent."""
    return (
        _dates(cancellations_daily, start, end)
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("canceled_orders").alias("canceled_orders"))
        .orderBy("month")
    )


def state_delivery_trend(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Per buyer state and purchase month: delivered orders, mean delivery days, on-time rate.

    Delivered orders in range with a state; the means skip orders without a
    delivery time, so they show whether a region's deliveries are speeding up.
    """
    f = orders_fact.where(
        in_date_range("order_purchase_timestamp", start, end)
        & (F.col("order_status") == "delivered")
        & F.col("customer_state").isNotNull()
    )
    return f.groupBy("customer_state", "month_year").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("is_on_time").cast("double")).alias("on_time_rate"),
    )


def payment_reconciliation(shop_orders: DataFrame, order_lines: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose payments and lines differ, and orders that only lines or payments know.

    Every status and date counts. The three tables are stacked and summed per
    order, so that one shuffle of partly summed rows does the work of two full
    joins and no line meets a payment. ``issue`` is the first that applies of
    ``unknown_order``, ``no_payment``, ``no_lines``, ``underpaid`` and
    ``overpaid``. Rows without an order_id belong to no order and are left out.
    """
    status, money = F.lit(None).cast("string"), F.lit(None).cast("decimal(12,2)")
    stacked = (
        shop_orders.select("order_id", F.lit(True).alias("known"), "order_status", money.alias("owed"), money.alias("paid"))
        .unionByName(order_lines.select("order_id", F.lit(False).alias("known"), status.alias("order_status"), (F.col("price") + F.col("freight_value")).alias("owed"), money.alias("paid")))
        .unionByName(order_payments.select("order_id", F.lit(False).alias("known"), status.alias("order_status"), money.alias("owed"), F.col("payment_value").alias("paid")))
    )
    per_order = stacked.where("order_id is not null").groupBy("order_id").agg(
        F.max("known").alias("known"), F.max("order_status").alias("order_status"), F.sum("owed").alias("owed"), F.sum("paid").alias("paid")
    )
    value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)")
    found = per_order.withColumn("difference", (value("paid") - value("owed")).cast("decimal(23,2)"))
    issue = (
        F.when(~F.col("known"), "unknown_order")
        .when(F.col("paid").isNull(), "no_payment")
        .when(F.col("owed").isNull(), "no_lines")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return found.where("not known or difference <> 0").select(
        "order_id", issue.alias("issue"), "order_status", value("owed").alias("order_value"), value("paid").alias("paid_value"), "difference"
    )
