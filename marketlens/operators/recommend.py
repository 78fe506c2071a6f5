"""Product recommendations: popularity and rating rankings.

``product_stats`` summarises each sold product; the recommenders rank those
rows. Per-category bounds are grouped aggregates joined back, and the per-
category top-n uses a ranking window that Spark limits before the shuffle, so
a category holding many products stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import rank_top
from marketlens.operators.facts import NOT_DEFINED_DISPLAY


def product_stats(sold_lines: DataFrame, product_dim: DataFrame | None = None) -> DataFrame:
    """Per product: category, mean price, mean rating (0 if none), distinct orders, last purchase.

    Lines are first summed per order and product, which also counts distinct
    orders, and a product that many orders hold is combined before it is
    shuffled. With ``product_dim`` the category is looked up for the finished
    row of each product; otherwise the lines must hold it, as the stored
    ``order_items_fact`` does.
    """
    held = [F.max("category_display").alias("category_display")] if product_dim is None else []
    per_order = sold_lines.groupBy("order_id", "product_id").agg(
        F.sum("price").alias("price"),
        F.count("price").alias("prices"),
        F.sum("review_score").alias("score"),
        F.count("review_score").alias("scores"),
        F.max("order_purchase_timestamp").alias("purchase"),
        *held,
    )
    stats = per_order.groupBy("product_id").agg(
        (F.sum("price").cast("double") / F.sum("prices")).alias("avg_price"),
        F.coalesce(F.try_divide(F.sum("score"), F.sum("scores")), F.lit(0.0)).alias("avg_rating"),
        F.count("order_id").alias("total_sales"),
        F.max("purchase").alias("last_purchase"),
        *held,
    )
    if product_dim is not None:
        names = product_dim.dropDuplicates(["product_id"]).select("product_id", "category_display")
        stats = stats.join(names, "product_id", "left")
    category = F.coalesce("category_display", F.lit(NOT_DEFINED_DISPLAY)).alias("category_display")
    return stats.select("product_id", category, "avg_price", "avg_rating", "total_sales", "last_purchase")


def _scaled(col: str, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(1.0)).otherwise((F.col(col) - lo) / (hi - lo))


def category_recommendations_all(
    stats: DataFrame, min_price: float = 0, max_price: float = 500, top_n: int = 5
) -> DataFrame:
    """The top products of every category within an average-price band.

    Sales are min-max scaled within each category's candidates (1.0 when all
    are equal); score = 0.6 * rating / 5 + 0.4 * scaled sales.
    """
    cands = stats.where(F.col("avg_price").between(float(min_price), float(max_price)))
    bounds = cands.groupBy("category_display").agg(
        F.min("total_sales").alias("_lo"), F.max("total_sales").alias("_hi")
    )
    scored = cands.join(bounds, "category_display").withColumn(
        "score",
        0.6 * F.col("avg_rating") / 5.0
        + 0.4 * _scaled("total_sales", F.col("_lo").cast("double"), F.col("_hi").cast("double")),
    )
    w = Window.partitionBy("category_display").orderBy(F.desc("score"), F.asc("product_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= int(top_n))
    return ranked.select("category_display", "rank", "product_id", "avg_price", "avg_rating", "total_sales", "score")


def category_recommendations(
    stats: DataFrame,
    category: str | Column,
    min_price: float = 0,
    max_price: float = 500,
    top_n: int = 5,
) -> DataFrame:
    """The top products of one category (matched ignoring case) in a price band."""
    c = category if isinstance(category, Column) else F.lit(category)
    one = stats.where(F.lower(F.col("category_display")) == F.lower(c))
    return category_recommendations_all(one, min_price, max_price, top_n).select(
        "rank", "product_id", "category_display", "avg_price", "avg_rating", "total_sales", "score"
    )


def trending_products(
    sold_lines: DataFrame, days: int = 90, top_n: int = 5, product_dim: DataFrame | None = None
) -> DataFrame:
    """Products with the most distinct orders since ``days`` before the latest purchase.

    ``product_dim`` is used as in ``product_stats``.
    """
    latest = sold_lines.agg(F.max("order_purchase_timestamp")).scalar()
    cutoff = latest - F.make_dt_interval(F.lit(int(days)))
    recent = sold_lines.where(F.col("order_purchase_timestamp") >= cutoff)
    stats = product_stats(recent, product_dim)
    lo = stats.agg(F.min("total_sales").cast("double")).scalar()
    hi = stats.agg(F.max("total_sales").cast("double")).scalar()
    top = rank_top(stats, [F.desc("total_sales"), F.asc("product_id")], top_n)
    return top.select(
        "rank", "product_id", "category_display", "avg_price", "avg_rating", "total_sales",
        _scaled("total_sales", lo, hi).alias("trend_score"),
    )
