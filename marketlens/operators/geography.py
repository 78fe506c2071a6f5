"""Geography: per-state and per-city revenue, orders and rating.

These re-aggregate the state and city daily marts over a date range, so a
map request reads a small mart instead of the order fact.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import as_date, rank_top, title_case
from marketlens.operators.sales import DEFAULT_RANGE

METRICS = ("revenue", "orders", "avg_rating")


def _dates(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def _measures():
    return [
        F.sum("revenue_sum").alias("revenue"),
        F.sum("order_count").alias("orders"),
        (F.sum("review_sum") / F.greatest(F.sum("review_count"), F.lit(1))).alias("avg_rating"),
    ]


def _check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")


def state_metric(state_daily: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Per buyer state: revenue, orders and rating (0 when nothing was reviewed)."""
    return _dates(state_daily, start, end).groupBy("customer_state").agg(*_measures())


def top_states(state_metric_df: DataFrame, metric: str = "revenue", n: int = 20) -> DataFrame:
    """The ``n`` states with the highest value of ``metric``."""
    _check_metric(metric)
    v = state_metric_df.select("customer_state", F.col(metric).cast("double").alias("value"))
    return rank_top(v, [F.desc("value"), F.asc("customer_state")], n).select("rank", "customer_state", "value")


def top_cities(
    city_daily: DataFrame, metric: str = "revenue", start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1], n: int = 10
) -> DataFrame:
    """The ``n`` (city, state) pairs with the highest ``metric``, with display names."""
    _check_metric(metric)
    agg = _dates(city_daily, start, end).groupBy("customer_city", "customer_state").agg(*_measures())
    v = agg.select("customer_city", "customer_state", F.col(metric).cast("double").alias("value"))
    top = rank_top(v, [F.desc("value"), F.asc("customer_city"), F.asc("customer_state")], n)
    return top.select("rank", "customer_city", "customer_state", title_case("customer_city").alias("city_display"), "value")


@F.pandas_udf(T.StructType().add("clean", T.StringType()).add("match", T.StringType()))
def _city_forms(city: pd.Series) -> pd.DataFrame:
    """A city in lower case with single spaces, and that form without accents."""
    clean = [None if c is None else " ".join(c.lower().split()) for c in city]
    plain = [c and "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x)[0] != "M") for c in clean]
    return pd.DataFrame({"clean": clean, "match": plain}, dtype=object)


def canonical_cities(buyers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every stored spelling of a city with the one name of that city.

    Spellings of one state that differ only in case, accents and white space
    are one city. Its name is the spelling most of its rows have, without outer
    and double spaces and in title case; of equally common ones the first by
    code point. Rows are counted per spelling first, so only distinct spellings
    are compared. A null city or state is a value of its own.
    """
    rows = buyers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).unionByName(
        merchants.select(F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))
    )
    spelled = rows.groupBy("city", "state").agg(F.count("*").alias("row_count"))
    spelled = spelled.withColumn("form", _city_forms("city")).select("*", "form.*").drop("form")
    common = spelled.groupBy("state", "match", "clean").agg(F.sum("row_count").alias("n"))
    names = common.groupBy("state", "match").agg(F.min(F.struct(-F.col("n"), "clean"))["clean"].alias("name"))
    same = F.col("s.state").eqNullSafe(F.col("n.state")) & F.col("s.match").eqNullSafe(F.col("n.match"))
    return spelled.alias("s").join(names.alias("n"), same).select(
        "s.city", "s.state", title_case(F.col("n.name")).alias("canonical_city"), "s.row_count"
    )
