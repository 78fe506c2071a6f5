"""A tiny hand-made marketplace whose expected figures are worked out by hand.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.sources.readers import Sources
from marketlens.sources.schemas import SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


ORDERS = [
    # order_id, customer_id, status, purchase, delivered, estimate
    ("o1", "c1", "delivered", "2017-01-10 10:00:00", "2017-01-15 22:00:00", "2017-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-02-28 23:30:00", "2017-03-10 11:30:00", "2017-03-10 00:00:00"),
    ("o3", "c3", "canceled", "2017-02-01 09:00:00", None, "2017-02-10 00:00:00"),
    ("o4", "c4", "delivered", "2017-02-05 12:00:00", None, "2017-02-20 00:00:00"),
    ("o5", "c5", "delivered", "2017-01-20 08:00:00", "2017-01-19 08:00:00", "2017-01-30 00:00:00"),
    ("o6", "c1", "delivered", "2018-09-01 00:00:00", "2018-09-03 00:00:00", "2018-09-10 00:00:00"),
]
BUYERS = [
    ("c1", "u1", 100, "mogi-mirim", "SP"),
    ("c2", "u1", 100, "mogi-mirim", "SP"),
    ("c3", "u2", 200, "niteroi", "RJ"),
    ("c4", "u3", 300, "santos", "SP"),
    ("c5", "u4", 200, "niteroi", "RJ"),
]
LINES = [
    ("o1", 1, "p1", "s1", 100, 10),
    ("o1", 2, "p1", "s1", 100, 10),
    ("o1", 3, "p2", "s2", 50, 5),
    ("o2", 1, "p2", "s2", 60, 6),
    ("o4", 1, "p3", "s1", 20, 2),
    ("o5", 1, "p1", "s1", 90, 9),
    ("o6", 1, "p1", "s1", 999, 1),
]
REVIEWS = [
    ("r1", "o1", 2, None),
    ("r2", "o1", 3, "não chegou"),
    ("r3", "o2", 5, "ótimo"),
    ("r4", "o5", 4, 'caixa "amassada"\r\nmas chegou, ok'),
]
PAYMENTS = [
    ("o1", "voucher", 1, 75),
    ("o1", "credit_card", 3, 200),
    ("o2", "boleto", 1, 66),
    ("o4", "credit_card", 2, 22),
    ("o5", "credit_card", 1, 99),
]


def fixture_sources(spark: SparkSession) -> Sources:
    s = SCHEMAS
    orders = spark.createDataFrame(
        [(o, c, st, ts(p), None, None, ts(d), ts(e)) for o, c, st, p, d, e in ORDERS], s["shop_orders"]
    )
    lines = spark.createDataFrame(
        [(o, i, p, sl, ts("2017-01-01 00:00:00"), money(pr), money(fr)) for o, i, p, sl, pr, fr in LINES],
        s["order_lines"],
    )
    reviews = spark.createDataFrame(
        [(r, o, sc, None, msg, ts("2017-03-01 00:00:00"), ts("2017-03-02 00:00:00"), n)
         for n, (r, o, sc, msg) in enumerate(REVIEWS)],
        s["order_reviews"],
    )
    payments = spark.createDataFrame(
        [(o, n + 1, t, inst, money(v), n) for n, (o, t, inst, v) in enumerate(PAYMENTS)], s["order_payments"]
    )
    buyers = spark.createDataFrame(BUYERS, s["buyers"])
    products = spark.createDataFrame(
        [("p1", "casa_jardim", 1, 1.0, 1.0, 1.0, 1.0), ("p2", "pc_gamer", 1, 2.0, 2.0, 2.0, 2.0),
         ("p3", None, None, None, None, None, None)],
        s["products"],
    )
    merchants = spark.createDataFrame([("s1", 1, "sao paulo", "SP"), ("s2", 2, "curitiba", "PR")], s["merchants"])
    names = spark.createDataFrame([("casa_jardim", "home_garden"), ("unused_cat", "unused")], s["category_names"])
    zips = spark.createDataFrame(
        [(100, None, -46.0, "mogi mirim", "SP", 1), (100, -22.0, -47.0, "mogi mirim", "SP", 2)], s["zip_points"]
    )
    return Sources(
        spark,
        tables={
            "shop_orders": orders, "order_lines": lines, "order_reviews": reviews, "order_payments": payments,
            "buyers": buyers, "products": products, "merchants": merchants, "category_names": names,
            "zip_points": zips,
        },
    )
