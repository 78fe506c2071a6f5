"""Overdue orders: each alert once, when due, whatever arrives late, twice or again after a failure."""

import random

from pyspark.sql import functions as F

from marketlens.sources.readers import Sources
from marketlens.streaming.alerts import OverdueAlerts, start_overdue_alerts
from marketlens.streaming.daily import raw_stream


def _expected(orders):
    now = max(o.order_purchase_timestamp for o in orders)
    open_ = {"created", "approved", "invoiced", "processing", "shipped"}
    return {
        o.order_id for o in orders
        if o.order_estimated_delivery_date < now
        and (o.order_status in open_ or o.order_status == "delivered")
        and (o.order_delivered_customer_date > o.order_estimated_delivery_date if o.order_delivered_customer_date else o.order_status in open_)
    }


def _parts(spark, root, seed):
    """The orders in four shuffled parts, some rows in two of them."""
    table = Sources(spark, root)["shop_orders"]
    rows = table.collect()
    random.Random(seed).shuffle(rows)
    rows += rows[:40]
    size = -(-len(rows) // 4)
    return rows, [spark.createDataFrame(rows[i * size : (i + 1) * size], table.schema) for i in range(4)]


def test_each_alert_once_when_it_is_due(spark, sf0001, tmp_path):
    rows, parts = _parts(spark, sf0001, 1)
    keeper = OverdueAlerts(spark, str(tmp_path))
    seen = 0
    for i, part in enumerate(parts):
        keeper.apply(i, part)
        seen += part.count()
        if i == 2:  # a failure after this batch was written repeats it
            keeper.apply(i, part)
        given = [r.order_id for r in keeper.alerts().collect()]
        assert len(given) == len(set(given)) and set(given) == _expected(rows[:seen])
    assert given


def test_a_restarted_stream_goes_on(spark, sf0001, tmp_path):
    rows, parts = _parts(spark, sf0001, 2)
    folder = str(tmp_path / "input")
    for half in (parts[:2], parts[2:]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(folder)
        stream = raw_stream(spark, "shop_orders", folder, files_per_batch=1)
        start_overdue_alerts(stream, str(tmp_path / "store"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    found = OverdueAlerts(spark, str(tmp_path / "store")).alerts()
    assert sorted(r.order_id for r in found.collect()) == sorted(_expected(rows))
    assert found.where(F.col("order_estimated_delivery_date").isNull()).count() == 0
