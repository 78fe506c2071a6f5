"""Publication, freshness and loading of the stored facts and marts."""

import shutil

from pyspark.sql import functions as F

from marketlens.plans import publish as pub
from marketlens.sources.schemas import RAW_TABLES


def copy_raw(src, dst):
    for name in RAW_TABLES:
        shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")


def test_publish_then_fresh_then_stale_after_change(spark, sf0001, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    copy_raw(sf0001, raw)
    store = str(tmp_path / "store")
    report = {r.table_name: r.row_count for r in pub.publish_marts(spark, str(raw), store).collect()}
    assert set(report) == set(pub.PUBLISHED)
    fresh = pub.source_freshness(spark, str(raw), store)
    assert fresh.first().stale is False
    tables, served = pub.load_marts(spark, str(raw), store)
    assert served.first().rebuilt is False
    assert tables["orders_fact"].count() == report["orders_fact"]
    assert spark.table("orders_daily").count() == report["orders_daily"]
    # a new export of one table makes the publication stale, and loading rebuilds
    orders = spark.read.parquet(str(raw / "shop_orders.parquet"))
    orders.limit(10).write.parquet(str(tmp_path / "cut"))
    for f in (tmp_path / "cut").glob("*.parquet"):
        shutil.copyfile(f, raw / "shop_orders.parquet")
    stale = pub.source_freshness(spark, str(raw), store)
    assert stale.first().stale is True
    assert stale.where("check = 'source:shop_orders'").first().ok is False
    tables, served = pub.load_marts(spark, str(raw), store)
    assert served.first().rebuilt is True
    assert tables["orders_fact"].count() <= 10


def test_a_lost_file_makes_the_publication_stale(spark, sf0001, tmp_path):
    store = tmp_path / "store"
    rows = {r.table_name: r.row_count for r in pub.publish_marts(spark, sf0001, str(store)).collect()}
    next(store.glob("publications/*/orders_fact/*/*.parquet")).unlink()
    fresh = pub.source_freshness(spark, sf0001, str(store))
    assert fresh.first().stale is True
    assert fresh.where("check = 'table:orders_fact'").first().ok is False
    tables, served = pub.load_marts(spark, sf0001, str(store))
    assert served.first().rebuilt is True
    assert tables["orders_fact"].count() == rows["orders_fact"]


def test_published_tables_equal_the_jobs(spark, sf0001, tmp_path):
    from marketlens.plans.catalog import Marketplace

    store = str(tmp_path / "store")
    pub.publish_marts(spark, sf0001, store)
    tables, _ = pub.load_marts(spark, sf0001, store)
    m = Marketplace.open(spark, sf0001)
    assert tables["orders_fact"].columns == m.orders_fact.columns
    assert tables["orders_fact"].exceptAll(m.orders_fact.select(*tables["orders_fact"].columns)).count() == 0
    total = tables["orders_daily"].agg(F.sum("revenue_sum")).first()[0]
    assert total == m.orders_fact.agg(F.sum("total_order_value")).first()[0]


def test_only_the_order_fact_is_built_from_raw_orders(spark, sf0001, tmp_path, monkeypatch):
    from marketlens.plans.catalog import Marketplace

    read, write = {}, pub._write_by_year

    def noted(df, path):
        read[path.rsplit("/", 1)[1]] = " ".join(df.inputFiles())
        return write(df, path)

    monkeypatch.setattr(pub, "_write_by_year", noted)
    store = str(tmp_path / "store")
    pub.publish_marts(spark, sf0001, store)
    assert [name for name, files in read.items() if "/shop_orders.parquet" in files] == ["orders_fact"]
    tables, _ = pub.load_marts(spark, sf0001, store)
    m = Marketplace.open(spark, sf0001)
    for name in ("order_items_fact", "payments_fact", "seller_orders_fact"):
        want = getattr(m, name)
        assert tables[name].columns == want.columns
        assert tables[name].count() == want.count() and tables[name].exceptAll(want).count() == 0
