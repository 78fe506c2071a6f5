"""Hand-computed expectations on a six-order marketplace."""

import pytest
from pyspark.sql import functions as F

from fixture_tables import fixture_sources
from marketlens.operators import cohorts as co
from marketlens.operators import marts as mt
from marketlens.operators import payments as pay
from marketlens.operators import recommend as rec
from marketlens.operators import reviews as rv
from marketlens.operators import sales as sa
from marketlens.operators import sellers as se
from marketlens.operators.facts import order_category_reviews
from marketlens.plans.catalog import Marketplace


@pytest.fixture(scope="module")
def m(spark):
    return Marketplace(fixture_sources(spark))


def by_order(df, *cols):
    return {r["order_id"]: tuple(r[c] for c in cols) for r in df.select("order_id", *cols).collect()}


def test_window_keeps_five_orders_and_end_day(m):
    ids = {r.order_id for r in m.orders_fact.select("order_id").collect()}
    assert ids == {"o1", "o2", "o3", "o4", "o5"}
    k = sa.sales_kpis(m.orders_fact, "2017-01-01", "2017-02-28").first()
    assert k["orders"] == 5  # o2 is bought at 23:30 on the last day and still counts


def test_delivery_features(m):
    got = by_order(m.orders_fact, "delivery_days", "is_on_time")
    assert got["o1"] == (5.5, True)
    assert got["o2"] == (9.5, False)
    assert got["o3"] == (None, None)
    assert got["o4"] == (None, None)
    assert got["o5"] == (0.0, True)


def test_product_display_names(m):
    got = {r.product_id: r.category_display for r in m.product_dimension.collect()}
    assert got == {"p1": "Home Garden", "p2": "Pc Gamer", "p3": "Not Defined"}


def test_first_non_null_per_field(m):
    z = m.zip_geolocation.first()
    assert (z.geolocation_lat, z.geolocation_lng) == (-22.0, -46.0)


def test_review_and_payment_rollups(m):
    o1 = m.orders_fact.where("order_id = 'o1'").first()
    assert o1.review_score == 2.5
    assert o1.review_comment == "não chegou"
    assert o1.payment_type_primary == "voucher"
    assert o1.payment_types_label == "credit_card, voucher"
    assert o1.payment_types == ["credit_card", "voucher"]


def test_order_values_without_fan_out(m):
    got = {k: float(v[0]) for k, v in by_order(m.orders_fact, "total_order_value").items()}
    assert got == {"o1": 275.0, "o2": 66.0, "o3": 0.0, "o4": 22.0, "o5": 99.0}
    o3 = m.orders_fact.where("order_id = 'o3'").first()
    assert (o3.payment_type_primary, o3.payment_types_label, o3.review_comment) == ("not_defined", "not_defined", "")


def test_sales_kpis(m):
    k = sa.sales_kpis(m.orders_fact).first()
    assert float(k.revenue) == 462.0 and k.orders == 5
    assert k.avg_order_value == pytest.approx(92.4)
    assert k.avg_review_score == pytest.approx(11.5 / 3)
    assert k.on_time_rate == pytest.approx(2 / 3)


def test_review_histogram_rounds_half_to_even(m):
    scope = rv.review_scope(m.orders_fact, order_category_reviews(m.order_items_fact))
    got = {r.score: r.order_count for r in rv.review_histogram(scope).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 1, 5: 1}


def test_payment_delivery_kpis(m):
    k = pay.payment_delivery_kpis(m.orders_fact, mt.payments_daily(m.payments_fact)).first()
    assert k.avg_delivery_days == pytest.approx(5.0)
    assert float(k.payment_volume) == 462.0
    assert k.avg_installments == pytest.approx(1.4)
    assert k.cancellation_rate == pytest.approx(0.2)


def test_state_delivery_counts_undated_as_zero(m):
    got = {r.customer_state: r.avg_delivery_days for r in pay.delivery_days_by_state(mt.delivery_state_daily(m.orders_fact)).collect()}
    assert got == {"RJ": 0.0, "SP": 5.0}


def test_seller_scorecard_weighs_orders_once(m):
    got = {r.seller_id: (float(r.revenue), r.orders, r.avg_rating) for r in se.seller_scorecard(m.seller_orders_fact).collect()}
    assert got["s1"] == (341.0, 3, 3.25)
    assert got["s2"] == (121.0, 2, 3.75)


def test_product_stats_weigh_lines(m):
    got = {r.product_id: r for r in rec.product_stats(m.order_items_fact).collect()}
    assert got["p1"].total_sales == 2 and got["p1"].avg_rating == pytest.approx(3.0)
    assert got["p1"].avg_price == pytest.approx(290 / 3)
    assert got["p3"].avg_rating == 0.0


def test_cohorts(m):
    a = co.cohort_assignments(m.orders_fact)
    matrix = co.retention_matrix(co.cohort_retention(a))
    cells = {(str(r.cohort_month), r.month_number): r.retention_pct for r in matrix.collect()}
    assert cells == {("2017-01-01", 0): 100.0, ("2017-01-01", 1): 50.0, ("2017-02-01", 0): 100.0, ("2017-02-01", 1): 0.0}
    curve = {r.month_number: r.avg_retention_pct for r in co.retention_curve(matrix).collect()}
    assert curve == {0: 100.0, 1: 25.0}
    k = co.retention_kpis(a, co.cohort_retention(a)).first()
    assert k == co.retention_kpis(a, matrix).first()
    assert k.repeat_rate_pct == pytest.approx(100 / 3)
    assert k.latest_month_1_retention_pct == 0.0


def test_empty_range(m):
    k = sa.sales_kpis(m.orders_fact, "2010-01-01", "2010-01-31").first()
    assert float(k.revenue) == 0.0 and k.orders == 0 and k.avg_review_score is None
    heat = sa.revenue_heatmap(m.orders_fact, "2010-01-01", "2010-01-31")
    assert heat.count() == 168
    assert heat.agg(F.sum("revenue")).first()[0] == 0


def test_observable_cells_and_curve(m):
    a = co.cohort_assignments(m.orders_fact)
    matrix = co.retention_matrix(co.cohort_retention(a), with_observable=True)
    flags = {(str(r.cohort_month), r.month_number): r.observable for r in matrix.collect()}
    assert flags[("2017-02-01", 1)] is False and flags[("2017-01-01", 1)] is True
    curve = {r.month_number: r.avg_retention_pct for r in co.retention_curve(matrix, observable_only=True).collect()}
    assert curve == {0: 100.0, 1: 50.0}


def test_named_helpers(m):
    from marketlens.operators.facts import delivered_orders

    assert delivered_orders(m.orders_fact).count() == 4
    assert delivered_orders(m.orders_fact, "2017-01-01", "2017-01-31").count() == 2


def test_hash_sample_is_exact_and_partition_independent(spark):
    from marketlens.functions import hash_sample, sample_key

    df = spark.range(20000).selectExpr("concat('id', cast(id as string)) AS pid", "id")
    want = [r.pid for r in df.withColumn("k", sample_key("pid", 42)).orderBy("k", "pid").limit(500).collect()]
    for parts in (1, 7, 32):
        got = hash_sample(df.repartition(parts), "pid", 500, 42)
        assert sorted(r.pid for r in got.collect()) == sorted(want)
    assert hash_sample(df, "pid", 50000, 42).count() == 20000


def test_box_stats_for_one_category(m):
    rows = order_category_reviews(m.order_items_fact)
    exact = rv.review_box_stats(rows, category="Home Garden").collect()
    assert len(exact) == 1
    b = exact[0]
    assert (b.scored_orders, b.q1, b.median, b.q3) == (2, 2.875, 3.25, 3.625)
    assert (b.lower_whisker, b.upper_whisker, b.outlier_count) == (2.5, 4.0, 0)
    approx = rv.approx_review_box_stats(rows, category="Home Garden").first()
    assert approx.scored_orders == 2 and approx.q1 in (2.5, 4.0)
    assert rv.review_box_stats(rows, category="No Such Category").count() == 0
