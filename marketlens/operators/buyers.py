"""How many different persons bought in a date range.

Persons who order on several days must not count twice, so daily counts cannot
be added up. Each day and state keeps a small sketch of its persons instead;
sketches of any days can be merged, and the merged one estimates their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_date
from marketlens.operators.sales import DEFAULT_RANGE

# 2 ** 15 registers: a standard error of about 0.6 %
PRECISION = 15


def buyers_daily(orders_fact: DataFrame) -> DataFrame:
    """Per purchase date and buyer state: orders of known persons, and a sketch of these persons."""
    known = orders_fact.where("customer_unique_id is not null")
    return known.groupBy("order_date", "customer_state").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", PRECISION).alias("persons")
    )


def distinct_buyers(daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Estimated persons and exact orders in range, per state and for all of them, from ``buyers_daily`` alone.

    A sketch merged with itself is estimated from its registers only, so the
    order in which days were merged does not show.
    """
    days = daily.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    merged = F.hll_union_agg("persons")
    figures = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union(merged, merged)), F.lit(0)).cast("double").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
    ]
    by_state = days.where("customer_state is not null").groupBy("customer_state").agg(*figures)
    return by_state.unionByName(days.agg(*figures).withColumn("customer_state", F.lit("all")))
