"""Distinct buyers from daily sketches, price changes, distances and ranked forecasts on small tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D
from math import asin, cos, radians, sin, sqrt

import pytest

from marketlens.operators import buyers, forecast, prices, shipping


def test_buyers_of_any_range_are_close_to_exact(spark):
    r = random.Random(3)
    start = dt.date(2018, 1, 1)
    rows = [(f"p{int(r.random() ** 2 * 60_000)}" if r.random() > 0.02 else None, r.choice(["SP", "SP", "RJ", None]), start + dt.timedelta(days=r.randrange(90))) for _ in range(80_000)]
    orders = spark.createDataFrame(rows, "customer_unique_id string, customer_state string, order_date date")
    daily = buyers.buyers_daily(orders.repartition(7)).cache()
    again = buyers.buyers_daily(orders.repartition(3, "order_date"))
    for days in ((0, 89), (10, 10), (30, 60)):
        ends = [start + dt.timedelta(days=d) for d in days]
        exact, count = defaultdict(set), defaultdict(int)
        for person, state, day in rows:
            if person and ends[0] <= day <= ends[1]:
                for s in {"all", state} - {None}:
                    exact[s].add(person)
                    count[s] += 1
        found = {r.customer_state: r for r in buyers.distinct_buyers(daily, *ends).collect()}
        assert set(found) == {"all", "SP", "RJ"}
        for s, row in found.items():
            assert row.orders == count[s] and row.buyers == pytest.approx(len(exact[s]), rel=0.03)
        assert {r.customer_state: r for r in buyers.distinct_buyers(again, *ends).collect()} == found
    nothing = buyers.distinct_buyers(daily, "2020-01-01", "2020-01-02").collect()
    assert [tuple(r) for r in nothing] == [("all", 0.0, 0)]


def test_price_changes_by_hand(spark):
    at = lambda day, hour: dt.datetime(2018, 3, day, hour)
    lines = [
        ("x", "a", at(1, 9), D("10.00")), ("x", "a", at(1, 9), D("8.00")),
        ("x", "b", at(1, 12), D("12.00")), ("x", "c", at(1, 12), D("9.00")),
        ("x", "d", at(5, 1), D("0.00")), ("x", "e", at(9, 1), D("3.00")), ("y", "a", at(1, 9), D("1.00")),
    ]
    df = spark.createDataFrame(lines, "product_id string, order_id string, order_purchase_timestamp timestamp_ntz, price decimal(12,2)")
    found = {(r.product_id, r.order_id): tuple(r)[3:] for r in prices.product_price_changes(df).collect()}
    assert found == {
        ("x", "a"): (D("8.00"), None, None, None, None),
        ("x", "b"): (D("12.00"), "a", D("8.00"), D("4.00"), 50.0),
        ("x", "c"): (D("9.00"), "a", D("8.00"), D("1.00"), 12.5),
        ("x", "d"): (D("0.00"), "c", D("9.00"), D("-9.00"), -100.0),
        ("x", "e"): (D("3.00"), "d", D("0.00"), D("3.00"), None),
        ("y", "a"): (D("1.00"), None, None, None, None),
    }


def test_nearest_sellers_across_cells_poles_and_the_date_line(spark):
    r = random.Random(9)
    spots = [(r.gauss(-23, 0.3), r.gauss(-46, 0.3)) for _ in range(60)] + [(0.0, 179.99), (0.0, -179.99), (89.9, 10.0), (89.9, -170.0), (60.0, 100.0)]
    geo = [(i, *s) for i, s in enumerate(spots)] + [(98, None, 1.0)]
    sellers = [(f"s{i:03}", z) for i, z in enumerate([*range(0, 65, 2), *[4] * 7, 61, 98, 99])]
    found = shipping.nearest_sellers(
        spark.createDataFrame([(z % 100,) for z in range(150)], "customer_zip_code_prefix int"),
        spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix int"),
        spark.createDataFrame(geo, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double"),
    ).collect()

    def km(a, b):
        (la, lo), (lb, lp) = ([radians(x) for x in s] for s in (a, b))
        return 2 * 6371 * asin(min(1, sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((lp - lo) / 2) ** 2)))

    got = defaultdict(list)
    for row in sorted(found, key=lambda r: r["rank"]):
        got[row.customer_zip_code_prefix].append((row.seller_id, row.distance_km))
    assert set(got) == set(range(65))
    for zip_code, near in got.items():
        want = sorted((round(km(spots[zip_code], spots[z]), 6), s) for s, z in sellers if z < 65)[:5]
        assert [(round(d, 6), s) for s, d in near] == want


def test_forecasts_rank_by_error(spark):
    mapes = [0.5, 0.1004, 0.1001, None, 0.1001, 5000.0, 2000.0, 0.0]
    rows = [(f"k{i}", 70, "ok", 30, 0.1, 1.0, m) for i, m in enumerate(mapes)] + [("short", 20, "too_short", None, None, None, None)]
    df = spark.createDataFrame(rows, "series_key string, days int, status string, backtest_days int, r2 double, mae double, mape double")
    ranked = [r.series_key for r in forecast.forecast_accuracy(df).orderBy("rank").collect()]
    assert ranked == ["k7", "k2", "k4", "k1", "k0", "k6", "k5", "k3"]
