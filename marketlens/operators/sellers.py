"""Seller scorecards and the rankings built on them.

The scorecard aggregates the (order, seller) fact, so each order weighs once
per seller however many lines it has. All seller aggregates are partial, so a
seller holding a large share of the orders is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import hash_sample, in_date_range, rank_top
from marketlens.operators.facts import with_seller_location
from marketlens.operators.sales import DEFAULT_RANGE

ELLIPSIS = "…"


def seller_scorecard(
    seller_orders: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1], merchants: DataFrame | None = None
) -> DataFrame:
    """Per seller in range: revenue, orders, rating, delivery days, on-time rate, location.

    The input has one row per (order, seller), so counting rows counts the
    seller's distinct orders. With ``merchants`` the location is looked up for
    the finished row of each seller; otherwise the input must hold it, as the
    stored ``seller_orders_fact`` does.
    """
    f = seller_orders.where(
        in_date_range("order_purchase_timestamp", start, end) & F.col("seller_id").isNotNull()
    )
    place = ["seller_state", "seller_city"]
    scores = f.groupBy("seller_id").agg(
        F.sum("seller_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_rating"),
        F.avg("delivery_days").alias("avg_delivery"),
        F.avg(F.col("is_on_time").cast("double")).alias("on_time_rate"),
        *[F.max(c).alias(c) for c in place if merchants is None],
    )
    if merchants is None:
        return scores
    return with_seller_location(scores, merchants).select(*scores.columns, *place)


def seller_kpis(scorecard: DataFrame) -> DataFrame:
    """Seller count and unweighted means of revenue, rating and delivery days."""
    agg = scorecard.agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("avg_delivery").alias("avg_delivery"),
    )
    none = F.col("seller_count") == 0
    return agg.select(
        "seller_count",
        *[F.when(none, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ("avg_revenue", "avg_rating", "avg_delivery")],
    )


def _top_by_revenue(scorecard: DataFrame, n: int) -> DataFrame:
    return rank_top(scorecard, [F.desc("revenue"), F.asc("seller_id")], n)


def top_sellers(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest revenue and a short label."""
    return _top_by_revenue(scorecard, n).select(
        "rank",
        "seller_id",
        F.concat(F.substring("seller_id", 1, 8), F.lit(ELLIPSIS)).alias("label"),
        "revenue",
        "orders",
        "avg_rating",
    )


def sellers_by_state(scorecard: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` seller states with the most active sellers."""
    agg = scorecard.where(F.col("seller_state").isNotNull()).groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers")
    )
    return rank_top(agg, [F.desc("sellers"), F.asc("seller_state")], n).select("rank", "seller_state", "sellers")


def seller_rating_vs_speed(scorecard: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most ``n`` sellers with all three measures."""
    eligible = scorecard.where(
        F.col("avg_delivery").isNotNull() & F.col("avg_rating").isNotNull() & F.col("on_time_rate").isNotNull()
    )
    cols = eligible.select("seller_id", "avg_delivery", "avg_rating", "on_time_rate", "revenue")
    return hash_sample(cols, "seller_id", n, seed)


def seller_on_time_by_state(scorecard: DataFrame, n: int = 15, worst_first: bool = True) -> DataFrame:
    """The ``n`` seller states with the lowest mean seller on-time rate
    (``worst_first=False`` lists the best states instead)."""
    agg = scorecard.where(F.col("seller_state").isNotNull()).groupBy("seller_state").agg(
        F.avg("on_time_rate").alias("on_time_rate"), F.count(F.lit(1)).alias("sellers")
    )
    rate = F.asc_nulls_last("on_time_rate") if worst_first else F.desc_nulls_last("on_time_rate")
    return rank_top(agg, [rate, F.asc("seller_state")], n).select("rank", "seller_state", "on_time_rate", "sellers")


def _tier(value: str, green: float, amber: float):
    v = F.col(value)
    return F.when(v >= green, F.lit("green")).when(v >= amber, F.lit("amber")).otherwise(F.lit("red"))


def seller_leaderboard(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Top sellers by revenue with traffic-light tiers (NULL is red)."""
    return _top_by_revenue(scorecard, n).select(
        "rank", "seller_id", "revenue", "orders", "avg_rating", "avg_delivery", "on_time_rate",
        "seller_city", "seller_state",
        _tier("avg_rating", 4, 3).alias("rating_tier"),
        _tier("on_time_rate", 0.9, 0.75).alias("on_time_tier"),
    )
