"""Runnable jobs: one function of ``(spark, root)`` per question.

``root`` is the folder holding the raw tables (``<root>/<table>.parquet``).
Each job builds the catalog, runs the operators with their default
parameters and returns a lazy DataFrame. Jobs that produce facts, marts or
samples also store them as tables in the shared folder (see
``marketlens.sources.store``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import ts_literal
from marketlens.operators import baskets as ba
from marketlens.operators import buyers as buy
from marketlens.operators import cohorts as co
from marketlens.operators import delivery_risk as risk
from marketlens.operators import facts as fx
from marketlens.operators import forecast as fc
from marketlens.operators import geography as geo
from marketlens.operators import marts as mt
from marketlens.operators import migration as mig
from marketlens.operators import payments as pay
from marketlens.operators import prices
from marketlens.operators import recommend as rec
from marketlens.operators import reporting as rep
from marketlens.operators import reviews as rv
from marketlens.operators import sales as sa
from marketlens.operators import segment as seg
from marketlens.operators import sellers as se
from marketlens.operators import shipping as ship
from marketlens.plans.catalog import Marketplace
from marketlens.sources.readers import Sources
from marketlens.plans import publish as pub
from marketlens.plans import serving
from marketlens.sources.store import new_run_location, reliable_checkpoint, save_named, shared_dir
from marketlens.sources.validation import validate_sources

START, END = sa.DEFAULT_RANGE


def _m(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace.open(spark, root)


# ---------------------------------------------------------------- dimensions and facts

def zip_geolocation(spark, root):
    return _m(spark, root).zip_geolocation


def product_dimension(spark, root):
    return _m(spark, root).product_dimension


def order_review_rollup(spark, root):
    return _m(spark, root).review_rollup


def order_payment_rollup(spark, root):
    return _m(spark, root).payment_rollup


def order_item_rollup(spark, root):
    return _m(spark, root).item_rollup


def orders_fact(spark, root):
    return save_named(_m(spark, root).orders_fact, "orders_fact")


def order_items_fact(spark, root):
    return save_named(_m(spark, root).order_items_fact, "order_items_fact")


def payments_fact(spark, root):
    return save_named(_m(spark, root).payments_fact, "payments_fact")


def seller_orders_fact(spark, root):
    return save_named(_m(spark, root).seller_orders_fact, "seller_orders_fact")


def order_category_reviews(spark, root, start=START, end=END):
    m = _m(spark, root)
    rows = fx.order_category_reviews(m.order_items_fact)
    return rv.order_categories_in_range(rows, start, end)


def category_list(spark, root):
    return sa.category_list(_m(spark, root).order_items_fact)


def date_bounds(spark, root):
    return sa.date_bounds(_m(spark, root).orders_fact)


# ---------------------------------------------------------------- marts

def orders_daily(spark, root):
    return save_named(mt.orders_daily(_m(spark, root).orders_fact), "orders_daily")


def status_daily(spark, root):
    return save_named(mt.status_daily(_m(spark, root).orders_fact), "status_daily")


def dow_hour_daily(spark, root):
    return save_named(mt.dow_hour_daily(_m(spark, root).orders_fact), "dow_hour_daily")


def category_daily(spark, root):
    return save_named(mt.category_daily(_m(spark, root).order_items_fact), "category_daily")


def state_daily(spark, root):
    return save_named(mt.state_daily(_m(spark, root).orders_fact), "state_daily")


def city_daily(spark, root):
    return save_named(mt.city_daily(_m(spark, root).orders_fact), "city_daily")


def payments_daily(spark, root):
    return save_named(mt.payments_daily(_m(spark, root).payments_fact), "payments_daily")


def delivery_state_daily(spark, root):
    return save_named(mt.delivery_state_daily(_m(spark, root).orders_fact), "delivery_state_daily")


def cancellations_daily(spark, root):
    return save_named(mt.cancellations_daily(_m(spark, root).orders_fact), "cancellations_daily")


def orders_sample(spark, root):
    return save_named(mt.orders_sample(_m(spark, root).orders_fact), "orders_sample")


# ---------------------------------------------------------------- sales overview

def sales_kpis(spark, root):
    return sa.sales_kpis(_m(spark, root).orders_fact)


def period_over_period(spark, root):
    return sa.period_over_period(_m(spark, root).orders_fact)


def monthly_revenue(spark, root):
    return sa.monthly_revenue(_m(spark, root).orders_fact)


def orders_by_status(spark, root):
    return sa.orders_by_status(_m(spark, root).orders_fact)


def top_categories(spark, root):
    return sa.top_categories(_m(spark, root).order_items_fact)


def revenue_heatmap(spark, root):
    return sa.revenue_heatmap(_m(spark, root).orders_fact)


def category_period_over_period(spark, root):
    return sa.category_period_over_period(_m(spark, root).order_items_fact)


# ---------------------------------------------------------------- geography

def state_metric(spark, root):
    return geo.state_metric(mt.state_daily(_m(spark, root).orders_fact))


def top_states(spark, root):
    return geo.top_states(geo.state_metric(mt.state_daily(_m(spark, root).orders_fact)))


def canonical_cities(spark, root):
    src = Sources(spark, root)
    return geo.canonical_cities(src["buyers"], src["merchants"])


def top_cities(spark, root):
    return geo.top_cities(mt.city_daily(_m(spark, root).orders_fact))


# ---------------------------------------------------------------- reviews

def _order_categories(m: Marketplace) -> DataFrame:
    return fx.order_category_reviews(m.order_items_fact)


def review_kpis(spark, root):
    m = _m(spark, root)
    return rv.review_kpis(rv.review_scope(m.orders_fact, _order_categories(m)))


def review_histogram(spark, root):
    m = _m(spark, root)
    return rv.review_histogram(rv.review_scope(m.orders_fact, _order_categories(m)))


def most_ordered_categories(spark, root):
    return rv.most_ordered_categories(_order_categories(_m(spark, root)))


def category_review_trend(spark, root):
    return rv.category_review_trend(_order_categories(_m(spark, root)))


def review_box_stats(spark, root):
    return rv.review_box_stats(_order_categories(_m(spark, root)))


def approx_review_box_stats(spark, root):
    return rv.approx_review_box_stats(_order_categories(_m(spark, root)))


def review_term_frequencies(spark, root):
    m = _m(spark, root)
    return rv.review_term_frequencies(rv.review_scope(m.orders_fact, _order_categories(m)), m.orders_fact)


# ---------------------------------------------------------------- payments and delivery

def payment_delivery_kpis(spark, root):
    m = _m(spark, root)
    return pay.payment_delivery_kpis(m.orders_fact, mt.payments_daily(m.payments_fact))


def payment_mix(spark, root):
    return pay.payment_mix(mt.payments_daily(_m(spark, root).payments_fact))


def delivery_days_by_state(spark, root):
    return pay.delivery_days_by_state(mt.delivery_state_daily(_m(spark, root).orders_fact))


def value_vs_delivery(spark, root):
    return pay.value_vs_delivery(mt.orders_sample(_m(spark, root).orders_fact))


def distinct_buyers(spark, root, start=START, end=END):
    return buy.distinct_buyers(save_named(buy.buyers_daily(_m(spark, root).orders_fact), "buyers_daily"), start, end)


def product_price_changes(spark, root):
    return prices.product_price_changes(_m(spark, root).sold_lines)


def shipping_lane_performance(spark, root):
    m = _m(spark, root)
    return ship.shipping_lane_performance(m.orders, m.lines, m.sources["buyers"], m.sources["merchants"])


def nearest_sellers(spark, root):
    m = _m(spark, root)
    return ship.nearest_sellers(m.sources["buyers"], m.sources["merchants"], m.zip_geolocation)


def seller_forecast_accuracy(spark, root):
    return fc.forecast_accuracy(_keyed(spark, root, "seller_id").series_status()).withColumnRenamed(fc.KEY, "seller_id")


def late_delivery_risk(spark, root):
    """Scores the open orders; a backtest is stored as the table ``late_delivery_backtest``."""
    features = reliable_checkpoint(risk.risk_features(_m(spark, root).orders_fact))
    save_named(risk.backtest_late_risk(features), "late_delivery_backtest")
    return risk.late_delivery_risk(features, risk.fit_late_risk(features))


def payment_reconciliation(spark, root):
    src = Sources(spark, root)
    return pay.payment_reconciliation(src["shop_orders"], src["order_lines"], src["order_payments"])


def monthly_cancellations(spark, root):
    return pay.monthly_cancellations(mt.cancellations_daily(_m(spark, root).orders_fact))


def state_delivery_trend(spark, root):
    return pay.state_delivery_trend(_m(spark, root).orders_fact)


# ---------------------------------------------------------------- sellers

def _scorecard(spark, root) -> DataFrame:
    m = _m(spark, root)
    return se.seller_scorecard(m.seller_orders, START, END, m.sources["merchants"])


def seller_scorecard(spark, root):
    return _scorecard(spark, root)


def seller_kpis(spark, root):
    return se.seller_kpis(_scorecard(spark, root))


def top_sellers(spark, root):
    return se.top_sellers(_scorecard(spark, root))


def sellers_by_state(spark, root):
    return se.sellers_by_state(_scorecard(spark, root))


def seller_rating_vs_speed(spark, root):
    return se.seller_rating_vs_speed(_scorecard(spark, root))


def seller_on_time_by_state(spark, root):
    return se.seller_on_time_by_state(_scorecard(spark, root))


def seller_leaderboard(spark, root):
    return se.seller_leaderboard(_scorecard(spark, root))


# ---------------------------------------------------------------- cohorts

def _assignments(spark, root):
    return co.cohort_assignments(_m(spark, root).orders_fact)


def cohort_assignments(spark, root):
    return _assignments(spark, root)


def cohort_retention(spark, root):
    return co.cohort_retention(_assignments(spark, root))


def retention_matrix(spark, root):
    return co.retention_matrix(co.cohort_retention(_assignments(spark, root)))


def retention_kpis(spark, root):
    a = _assignments(spark, root)
    return co.retention_kpis(a, co.cohort_retention(a))


def retention_curve(spark, root):
    return co.retention_curve(co.retention_matrix(co.cohort_retention(_assignments(spark, root))))


def cohort_detail(spark, root):
    return co.cohort_detail(co.retention_matrix(co.cohort_retention(_assignments(spark, root))))


# ---------------------------------------------------------------- recommendations

def product_stats(spark, root):
    m = _m(spark, root)
    return rec.product_stats(m.sold_lines, m.product_dimension)


def also_bought_products(spark, root):
    return ba.also_bought_products(ba.persons_products(_m(spark, root).sold_lines))


def category_recommendations(spark, root, category=None):
    m = _m(spark, root)
    if category is None:
        first = sa.category_list(m.order_items_fact).where(F.col("rank") == 1).select("category_display")
        category = first.scalar()
    return rec.category_recommendations(rec.product_stats(m.sold_lines, m.product_dimension), category)


def category_recommendations_all(spark, root):
    return rec.category_recommendations_all(product_stats(spark, root))


def trending_products(spark, root):
    m = _m(spark, root)
    return rec.trending_products(m.sold_lines, product_dim=m.product_dimension)


# ---------------------------------------------------------------- segmentation

def _rfm(spark, root):
    return seg.rfm_features(_m(spark, root).orders_fact)


def rfm_features(spark, root):
    return _rfm(spark, root)


def _stored_rfm(spark, root):
    # The quantile caps and z-score moments are scalar subqueries over the
    # RFM table; storing it once keeps them from re-running the fact joins.
    return reliable_checkpoint(_rfm(spark, root))


def rfm_capped(spark, root):
    return seg.rfm_capped(_stored_rfm(spark, root))


def approx_rfm_capped(spark, root):
    return seg.approx_rfm_capped(_stored_rfm(spark, root))


def rfm_standardized(spark, root):
    return seg.rfm_standardized(seg.rfm_capped(_stored_rfm(spark, root)))


class _Segmentation:
    """Capped features, z-scores and clusters of one run, computed once.

    The capped features and z-scores are checkpointed so that the clustering
    passes and the quality scores read them instead of recomputing the facts.
    """

    def __init__(self, spark, root, k: int | None = 4):
        rfm = _stored_rfm(spark, root)
        self.capped = seg.rfm_capped(rfm)
        self.z = reliable_checkpoint(seg.rfm_standardized(self.capped))
        self.clusters = None if k is None else seg.customer_clusters(self.z, k=k, checkpoint=False)

    @classmethod
    def features(cls, spark, root) -> _Segmentation:
        return cls(spark, root, k=None)


def customer_clusters(spark, root):
    return _Segmentation(spark, root).clusters


def deterministic_customer_clusters(spark, root):
    s = _Segmentation.features(spark, root)
    return seg.deterministic_customer_clusters(s.z, checkpoint=False)


def cluster_silhouette(spark, root):
    s = _Segmentation(spark, root)
    return seg.cluster_silhouette(s.clusters, s.z)


def cluster_davies_bouldin(spark, root):
    s = _Segmentation(spark, root)
    return seg.cluster_davies_bouldin(s.clusters, s.z)


def customer_segments(spark, root):
    s = _Segmentation(spark, root)
    return seg.customer_segments(s.clusters, s.capped)


def segment_migration(spark, root, earlier="2018-03-01", later="2018-09-01"):
    """Moves between two dates; each person's two segments are stored as the table ``persons_segments``."""
    orders = _m(spark, root).orders_fact
    then, now = (
        reliable_checkpoint(seg.rfm_features(orders.where(F.col("order_purchase_timestamp") < ts_literal(day)), f"{day} 00:00:00"))
        for day in (earlier, later)
    )
    persons = save_named(mig.persons_segments(then, now, mig.freeze_segments(then)), "persons_segments")
    return mig.segment_migration(persons)


def rfm_projection(spark, root):
    return seg.rfm_projection(_Segmentation.features(spark, root).z)


def segment_summary(spark, root):
    s = _Segmentation(spark, root)
    return seg.segment_summary(seg.customer_segments(s.clusters, s.capped))


def segment_kpis(spark, root):
    s = _Segmentation(spark, root)
    segments = seg.customer_segments(s.clusters, s.capped)
    return seg.segment_kpis(
        segments, seg.cluster_silhouette(s.clusters, s.z), seg.cluster_davies_bouldin(s.clusters, s.z)
    )


# ---------------------------------------------------------------- forecasting

def _daily(spark, root):
    return fc.keyed_daily_values(_m(spark, root).orders_fact, None, "total_order_value")


def _forecast(spark, root, horizon: int = 90) -> fc.RevenueForecast:
    return fc.RevenueForecast(_daily(spark, root), horizon=horizon, strict=True)


def daily_revenue_series(spark, root):
    return fc.daily_series(_daily(spark, root)).drop(fc.KEY)


def smoothed_revenue(spark, root):
    return fc.smoothed(fc.daily_series(_daily(spark, root))).drop(fc.KEY)


def seasonal_features(spark, root):
    s = fc.daily_series(_daily(spark, root))
    return fc.with_features(s).select("date", *fc.FEATURES)


def holdout_split(spark, root):
    s = fc.holdout(fc.daily_series(_daily(spark, root)), strict=True)
    return s.select("date", "t", "is_holdout", "holdout_days")


def ridge_fit(spark, root):
    return fc.ridge_fit_table(_forecast(spark, root).coefs).drop(fc.KEY)


def forecast_backtest(spark, root):
    return _forecast(spark, root).scores.select("backtest_days", "r2", "mae", "mape")


def revenue_forecast(spark, root):
    return _forecast(spark, root).forecast.drop(fc.KEY)


def forecast_kpis(spark, root):
    return _forecast(spark, root).kpis().drop(fc.KEY)


def monthly_actual_vs_forecast(spark, root):
    return _forecast(spark, root).monthly().drop(fc.KEY)


def forecast_timeline(spark, root):
    return _forecast(spark, root).timeline().drop(fc.KEY)


def _keyed(spark, root, key: str = "customer_state", horizon: int = 90) -> fc.RevenueForecast:
    m = _m(spark, root)
    if key == "customer_state":
        daily = fc.keyed_daily_values(m.orders_fact, key, "total_order_value")
    elif key in ("category_display", "seller_id"):
        daily = fc.keyed_daily_values(m.order_items_fact, key, "line_total")
    else:
        raise ValueError("series key must be customer_state, category_display or seller_id")
    return fc.RevenueForecast(daily, horizon=horizon, strict=False)


def keyed_revenue_forecast(spark, root):
    return _keyed(spark, root).forecast.select(fc.KEY, "date", "predicted", "lower", "upper")


def keyed_forecast_backtest(spark, root):
    return _keyed(spark, root).series_status()


# ---------------------------------------------------------------- reporting

def dataset_digest(spark, root):
    m = _m(spark, root)
    return rep.dataset_digest(m.orders_fact, m.order_items_fact, m.payments_fact)


def formatted_report(spark, root):
    return rep.formatted_report(_scorecard(spark, root))


def question_routing(spark, root):
    return rep.question_routing(spark.read.parquet(f"{root}/conversations.parquet"))


def executive_summaries(spark, root):
    return rep.executive_summaries(_scorecard(spark, root), START, END)


# ---------------------------------------------------------------- validation and publication

def _store(spark) -> str:
    return f"{shared_dir(spark)}/marketlens/store"


def source_validation(spark, root):
    return validate_sources(
        spark,
        Sources(spark, root, check_columns=True),
        new_run_location(spark, "quarantine"),
        new_run_location(spark, "source_validation"),
    )


def publish_marts(spark, root):
    return pub.publish_marts(spark, root, _store(spark))


def source_freshness(spark, root):
    return pub.source_freshness(spark, root, _store(spark))


def load_marts(spark, root):
    return pub.load_marts(spark, root, _store(spark))[1]


def mart_served_reports(spark, root, start=START, end=END):
    """Figures of the geography and payments reports from the publication, which is renewed first if it is stale."""
    base, manifest, _ = pub.ensure_published(spark, root, _store(spark))
    return serving.export_reports(serving.published_range(spark, base, manifest, start, end), start, end)[1]
