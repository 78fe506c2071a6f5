"""Sales overview: headline KPIs, period comparison, monthly revenue,
status mix, top categories and the weekday-by-hour heatmap.

``start`` and ``end`` are inclusive report dates; an order is in range when
``start 00:00 <= purchase < end + 1 day``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import as_date, in_date_range, in_window, rank_top

DEFAULT_RANGE = ("2017-01-01", "2018-08-31")
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return df.where(in_date_range("order_purchase_timestamp", start, end))


def sales_kpis(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """One row: revenue, orders, mean score, on-time rate and average order value.

    ``orders_fact`` has one row per order, so counting rows counts distinct
    orders without a distinct aggregation.
    """
    f = _in_range(orders_fact, start, end)
    agg = f.agg(
        F.coalesce(F.sum("total_order_value"), F.lit(0).cast("decimal(32,2)")).alias("revenue"),
        F.count("order_id").alias("orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg(F.when(F.col("order_status") == "delivered", F.col("is_on_time").cast("double"))).alias(
            "on_time_rate"
        ),
    )
    return agg.withColumn(
        "avg_order_value", F.col("revenue").cast("double") / F.greatest(F.col("orders"), F.lit(1))
    )


def period_over_period(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Revenue and orders of ``[start, end]`` against the equally long period before.

    Both periods come from one scan: the predicate covers
    ``[start - N days, end + 1 day)`` and conditional sums split it.
    """
    s, e = as_date(start), as_date(end)
    n_days = (e - s).days + 1
    prev_start = s - dt.timedelta(days=n_days)
    ts = F.col("order_purchase_timestamp")
    f = orders_fact.where(in_window(ts, prev_start, e + dt.timedelta(days=1)))
    current = ts >= F.lit(s.isoformat() + " 00:00:00").cast("timestamp_ntz")
    agg = f.agg(
        F.sum(F.when(current, F.col("total_order_value"))).cast("double").alias("cur_rev"),
        F.sum(F.when(~current, F.col("total_order_value"))).cast("double").alias("prev_rev"),
        F.count_if(current).cast("double").alias("cur_orders"),
        F.count_if(~current).cast("double").alias("prev_orders"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("revenue").alias("metric"),
                    F.coalesce("cur_rev", F.lit(0.0)).alias("current_value"),
                    F.coalesce("prev_rev", F.lit(0.0)).alias("previous_value"),
                ),
                F.struct(
                    F.lit("orders").alias("metric"),
                    F.col("cur_orders").alias("current_value"),
                    F.col("prev_orders").alias("previous_value"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    change = F.when(
        F.col("previous_value") != 0,
        (F.col("current_value") - F.col("previous_value")) / F.col("previous_value") * 100.0,
    )
    return rows.withColumn("change_pct", change).withColumn(
        "direction",
        F.when(F.col("change_pct") > 0, F.lit("up")).when(F.col("change_pct").isNotNull(), F.lit("down")),
    )


def monthly_revenue(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Revenue per ``yyyy-MM`` purchase month in range, ascending."""
    return (
        _in_range(orders_fact, start, end)
        .groupBy("month_year")
        .agg(F.sum("total_order_value").alias("revenue"))
        .orderBy("month_year")
    )


def orders_by_status(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Orders per status in range with each status's share and rank.

    The share's denominator is a window over the handful of status rows,
    computed after the aggregate.
    """
    counts = _in_range(orders_fact, start, end).groupBy("order_status").agg(
        F.count("order_id").alias("order_count")
    )
    with_share = counts.withColumn(
        "share", F.col("order_count") / F.sum("order_count").over(Window.partitionBy())
    )
    return rank_top(with_share, [F.desc("order_count"), F.asc("order_status")], None).select(
        "order_status", "order_count", "share", "rank"
    )


def top_categories(
    order_items_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1], n: int = 10
) -> DataFrame:
    """The ``n`` display categories with the largest line revenue in range."""
    agg = _in_range(order_items_fact, start, end).groupBy("category_display").agg(
        F.sum("line_total").alias("revenue")
    )
    return rank_top(agg, [F.desc("revenue"), F.asc("category_display")], n).select(
        "rank", "category_display", "revenue"
    )


def revenue_heatmap(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Revenue for all 168 weekday-hour cells in range, empty cells 0."""
    spark = orders_fact.sparkSession
    agg = _in_range(orders_fact, start, end).groupBy("purchase_dow", "purchase_hour").agg(
        F.sum("total_order_value").alias("revenue")
    )
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("purchase_dow"),
    ).select("purchase_dow", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("purchase_hour"))
    return grid.join(agg, ["purchase_dow", "purchase_hour"], "left").select(
        "purchase_dow",
        "purchase_hour",
        F.coalesce("revenue", F.lit(0).cast("decimal(32,2)")).alias("revenue"),
    )


def pivot_heatmap(heatmap: DataFrame) -> DataFrame:
    """Wide form of the heatmap: one row per weekday, one column per hour."""
    return heatmap.groupBy("purchase_dow").pivot("purchase_hour", list(range(24))).agg(F.first("revenue"))


def category_list(order_items_fact: DataFrame) -> DataFrame:
    """Sorted distinct display categories that have a sold line."""
    cats = order_items_fact.where(F.col("category_display").isNotNull()).select("category_display").distinct()
    return rank_top(cats, [F.asc("category_display")], None).select("category_display", "rank")


def date_bounds(orders_fact: DataFrame) -> DataFrame:
    """First and last purchase date of the facts (the default report range)."""
    return orders_fact.agg(F.min("order_date").alias("date_min"), F.max("order_date").alias("date_max"))


def category_period_over_period(
    order_items_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]
) -> DataFrame:
    """Line revenue per display category in ``[start, end]`` against the equally long period before.

    One scan covers both periods; change_pct is NULL when the previous
    revenue is 0, direction is 'up' only for a positive change.
    """
    s, e = as_date(start), as_date(end)
    prev_start = s - dt.timedelta(days=(e - s).days + 1)
    ts = F.col("order_purchase_timestamp")
    current = ts >= F.lit(s.isoformat() + " 00:00:00").cast("timestamp_ntz")
    f = order_items_fact.where(in_window(ts, prev_start, e + dt.timedelta(days=1)))
    agg = f.groupBy("category_display").agg(
        F.coalesce(F.sum(F.when(current, F.col("line_total"))), F.lit(0)).cast("double").alias("current_value"),
        F.coalesce(F.sum(F.when(~current, F.col("line_total"))), F.lit(0)).cast("double").alias("previous_value"),
    )
    change = F.when(
        F.col("previous_value") != 0,
        (F.col("current_value") - F.col("previous_value")) / F.col("previous_value") * 100.0,
    )
    return agg.withColumn("change_pct", change).withColumn(
        "direction",
        F.when(F.col("change_pct") > 0, F.lit("up")).when(F.col("change_pct").isNotNull(), F.lit("down")),
    )
