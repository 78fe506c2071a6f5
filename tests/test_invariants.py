"""Invariants over the given tables: conservation, unique grains, partition independence."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import marts as mt
from marketlens.operators import sellers as se
from marketlens.plans.catalog import Marketplace


@pytest.fixture(scope="module")
def m(spark, sf001):
    return Marketplace.open(spark, sf001)


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_is_conserved_across_facts_and_marts(m):
    revenue = total(m.orders_fact, "total_order_value")
    assert total(m.order_items_fact, "line_total") == revenue
    assert total(m.seller_orders_fact, "seller_revenue") == revenue
    assert total(mt.orders_daily(m.orders_fact), "revenue_sum") == revenue
    assert total(mt.category_daily(m.order_items_fact), "revenue_sum") == revenue
    assert total(mt.dow_hour_daily(m.orders_fact), "revenue_sum") == revenue
    assert total(se.seller_scorecard(m.seller_orders_fact), "revenue") == revenue


def test_payments_per_type_equal_the_kept_raw_rows(m):
    raw = m.sources["order_payments"].join(m.orders_fact.select("order_id"), "order_id", "left_semi")
    want = {r[0]: r[1] for r in raw.groupBy("payment_type").agg(F.sum("payment_value")).collect()}
    got = {r[0]: r[1] for r in mt.payments_daily(m.payments_fact).groupBy("payment_type").agg(F.sum("payment_value_sum")).collect()}
    assert got == want


@pytest.mark.parametrize(
    "fact,key",
    [
        ("orders_fact", ["order_id"]),
        ("order_items_fact", ["order_id", "order_item_id"]),
        ("payments_fact", ["order_id", "payment_sequential"]),
        ("seller_orders_fact", ["order_id", "seller_id"]),
    ],
)
def test_fact_grains_are_unique(m, fact, key):
    df = getattr(m, fact)
    assert df.count() == df.select(*key).distinct().count()


def test_multi_product_orders_keep_their_products(m):
    multi = m.orders_fact.where("num_products > 1").select("order_id", "num_products")
    per = m.order_items_fact.groupBy("order_id").agg(F.countDistinct("product_id").alias("n"))
    assert multi.join(per, "order_id").where("n != num_products").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def snapshot():
        mm = Marketplace.open(spark, sf001)
        return sorted(map(tuple, mt.orders_daily(mm.orders_fact).collect())), sorted(
            map(tuple, mt.orders_sample(mm.orders_fact, n=500).collect())
        )

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
