"""How long deliveries take between regions, and which sellers are near a buyer."""

from __future__ import annotations

from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import in_date_range
from marketlens.operators.facts import delivery_features, with_seller_location
from marketlens.operators.sales import DEFAULT_RANGE
from marketlens.sources.store import reliable_checkpoint

EARTH_KM = 6371.0


def _days(start: str, end: str) -> Column:
    """Days from one column to another; 0 if they are the wrong way round, null without one of them."""
    days = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 86_400_000_000
    return F.when(days < 0, 0.0).otherwise(days)


def shipping_lane_performance(
    orders: DataFrame, order_lines: DataFrame, buyers: DataFrame, merchants: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]
) -> DataFrame:
    """Per seller state and buyer state: shipments, handling and transit days, late handovers and punctual deliveries.

    A shipment is what one seller sent for one delivered order. ``orders`` has
    one row per order. Means and shares leave out shipments without the dates they need.
    """
    delivered = orders.where(in_date_range("order_purchase_timestamp", start, end) & (F.col("order_status") == "delivered"))
    states = buyers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state").where("customer_state is not null")
    per_seller = order_lines.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    shipments = per_seller.join(delivery_features(delivered), "order_id").join(states, "customer_id")
    carrier = F.col("order_delivered_carrier_date")
    return with_seller_location(shipments, merchants).where("seller_state is not null").groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("shipments"),
        F.avg(_days("order_purchase_timestamp", "order_delivered_carrier_date")).alias("avg_handling_days"),
        F.avg(_days("order_delivered_carrier_date", "order_delivered_customer_date")).alias("avg_transit_days"),
        F.avg((carrier > F.col("limit")).cast("double")).alias("late_handover_rate"),
        F.avg(F.col("is_on_time").cast("double")).alias("on_time_rate"),
    )


def _distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Great-circle distance; exactly 0 between equal coordinates."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    h = half(lat, other_lat) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cell(lat: str, lng: str, size: float) -> list[Column]:
    """The cell of a place in a grid of cubes through the globe of radius 1, which has no poles or date line."""
    la, ln = F.radians(lat), F.radians(lng)
    return [F.floor(x / size) for x in (F.cos(la) * F.cos(ln), F.cos(la) * F.sin(ln), F.sin(la))]


def nearest_sellers(buyers: DataFrame, merchants: DataFrame, zip_geo: DataFrame, n: int = 5) -> DataFrame:
    """For each buyer zip, the ``n`` sellers with the smallest great-circle distance, ties by seller_id.

    ``zip_geo`` has one coordinate per zip; zips without one are left out.
    Sellers of one zip are equally far, so ``n`` of them stand for all. A buyer
    zip looks in its own grid cell and those around it, which hold every place
    nearer than the size of a cell. Zips with too few sellers that near look
    again in cells twice as large, so the result is exact at any distance.
    """
    places = reliable_checkpoint(
        zip_geo.where("geolocation_lat is not null and geolocation_lng is not null").select(
            F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
        )
    )
    in_zip = Window.partitionBy("zip").orderBy("seller_id")
    sellers = merchants.select(F.col("seller_zip_code_prefix").alias("zip"), "seller_id").withColumn("r", F.row_number().over(in_zip))
    sellers = reliable_checkpoint(sellers.where(F.col("r") <= n).join(places, "zip").select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    left = reliable_checkpoint(buyers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(places, "zip"))
    wanted = min(n, sellers.count())
    nearest = Window.partitionBy("zip").orderBy("distance_km", "seller_id")
    done, size = [], 1 / 512
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while wanted:
        x, y, z = _cell("lat", "lng", size)
        near = left.select("*", F.explode(F.transform(around, lambda i: i + x)).alias("x"), y.alias("y0"), z.alias("z0"))
        near = near.select("*", F.explode(F.transform(around, lambda i: i + F.col("y0"))).alias("y"))
        near = near.select("*", F.explode(F.transform(around, lambda i: i + F.col("z0"))).alias("z"))
        cells = sellers.select("*", *[c.alias(a) for a, c in zip("xyz", _cell("s_lat", "s_lng", size))])
        met = near.join(cells, ["x", "y", "z"]).select("zip", "seller_id", _distance_km("lat", "lng", "s_lat", "s_lng").alias("distance_km"))
        best = met.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= n)
        # a margin keeps rounding at the edge of a cell from hiding a seller
        sure = 2 * EARTH_KM * asin(min(size, 2) / 2) * (1 - 1e-9) if size <= 2 else float("inf")
        whole = best.where((F.col("rank") == wanted) & (F.col("distance_km") < sure)).select("zip")
        best = reliable_checkpoint(best.join(whole, "zip", "left_semi"))
        done.append(best)
        left = reliable_checkpoint(left.join(best.select("zip").distinct(), "zip", "left_anti"))
        if left.isEmpty():
            break
        size *= 4
    out = left.select("zip", F.lit(0).alias("rank"), F.lit("").alias("seller_id"), F.lit(0.0).alias("distance_km")).limit(0)
    for best in done:
        out = out.unionByName(best)
    return out.select(F.col("zip").alias("customer_zip_code_prefix"), "rank", "seller_id", "distance_km")
