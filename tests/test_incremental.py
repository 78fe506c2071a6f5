"""Incremental and streaming daily marts equal a full rebuild, and batches are idempotent."""

import pytest

from compare import compare_rows
from fixture_tables import fixture_sources
from marketlens.operators import marts as mt
from marketlens.plans.catalog import Marketplace
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.daily import current_mart, raw_stream, start_daily_mart_stream
from marketlens.streaming.incremental import DailyMartMaintainer


def halves(df):
    rows = df.collect()
    mid = len(rows) // 2
    spark = df.sparkSession
    return [spark.createDataFrame(rows[:mid], df.schema), spark.createDataFrame(rows[mid:], df.schema)]


def test_batches_in_any_order_equal_full_rebuild(spark, tmp_path):
    src = fixture_sources(spark)
    expected = mt.orders_daily(Marketplace(src).orders_fact)
    m = DailyMartMaintainer(spark, "orders_daily", str(tmp_path / "store"))
    lines, reviews, orders = halves(src["order_lines"]), halves(src["order_reviews"]), halves(src["shop_orders"])
    # lines and reviews arrive before their orders; the last batch repeats an order row
    m.apply("b0", {"order_lines": lines[0], "order_reviews": reviews[0]})
    m.apply("b1", {"shop_orders": orders[0], "order_lines": lines[1]})
    m.apply("b2", {"shop_orders": orders[1], "order_reviews": reviews[1]})
    m.apply("b3", {"shop_orders": orders[1].limit(1)})
    assert m.apply("b2", {"shop_orders": orders[1]}) is False
    got = m.current()
    assert got.columns == expected.columns
    assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)


def test_stream_resumes_from_its_checkpoint(spark, tmp_path):
    src = fixture_sources(spark)
    expected = mt.orders_daily(Marketplace(src).orders_fact)
    inputs = {t: tmp_path / "in" / t for t in ("shop_orders", "order_lines", "order_reviews")}
    first = {t: halves(src[t])[0] for t in inputs}
    second = {t: halves(src[t])[1] for t in inputs}
    store, ckpt = str(tmp_path / "mart"), str(tmp_path / "ckpt")

    def run():
        streams = {t: raw_stream(spark, t, str(p)) for t, p in inputs.items()}
        q = start_daily_mart_stream(spark, "orders_daily", streams, store, ckpt, available_now=True)
        q.awaitTermination()

    for t, p in inputs.items():
        first[t].write.parquet(str(p / "arrival=a"))
    run()
    for t, p in inputs.items():
        second[t].write.parquet(str(p / "arrival=b"))
    run()
    run()  # nothing new: the result stays the same
    got = current_mart(spark, "orders_daily", store)
    assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)


def test_unknown_mart_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        DailyMartMaintainer(spark, "no_such_mart", str(tmp_path))
    assert set(SCHEMAS) >= {"shop_orders", "order_lines"}


def test_a_late_line_renews_a_day_without_new_orders(spark, tmp_path):
    src = fixture_sources(spark)
    expected = mt.orders_daily(Marketplace(src).orders_fact)
    m = DailyMartMaintainer(spark, "orders_daily", str(tmp_path / "store"))
    orders, lines = src["shop_orders"], src["order_lines"]
    m.apply(0, {"shop_orders": orders.where("order_id <> 'o2'"), "order_lines": lines.where("order_id = 'o5'"), "order_reviews": src["order_reviews"]})
    m.apply(1, {"shop_orders": orders.where("order_id = 'o2'"), "order_lines": lines.where("order_id <> 'o5'")})
    got = m.current()
    assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)
