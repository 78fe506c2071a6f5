"""Price changes of products from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_price_changes(sold_lines: DataFrame) -> DataFrame:
    """Every sale (product and order) with the product's latest sale before it.

    A sale's price is the lowest of its lines. Sales at the same moment do not
    precede each other; of several at the previous moment the largest order_id
    counts. Sales are compared within a product and day. What came before that
    day is looked up in one row per product and day, so a product with a large
    share of all sales is spread over its days.
    """
    sales = sold_lines.groupBy("product_id", "order_id").agg(
        F.min("price").alias("price"), F.min("order_purchase_timestamp").alias("order_purchase_timestamp")
    )
    sales = sales.withColumns(
        {
            "day": F.to_date("order_purchase_timestamp"),
            "at": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("order_purchase_timestamp")),
        }
    )
    sale = F.struct("at", "order_id", "price")
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = sales.groupBy("product_id", "day").agg(F.max(sale).alias("last"))
    days = days.select("product_id", "day", F.max("last").over(earlier_days).alias("before"))
    same_day = Window.partitionBy("product_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = sales.withColumn("earlier", F.max(sale).over(same_day)).join(days, ["product_id", "day"])
    previous = F.coalesce("earlier", "before")
    change = (F.col("price") - F.col("previous_price")).cast("decimal(13,2)")
    return found.select(
        "product_id", "order_id", "order_purchase_timestamp", "price",
        previous["order_id"].alias("previous_order_id"), previous["price"].alias("previous_price"),
    ).withColumn("price_change", change).withColumn(
        "change_pct", F.try_divide(100 * F.col("price_change").cast("double"), F.col("previous_price").cast("double"))
    )
