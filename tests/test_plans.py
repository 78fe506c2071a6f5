"""Physical plans: filters reach the scans, no row-at-a-time Python, no pair products."""

import contextlib
import io

import pytest

from marketlens.operators import sales
from marketlens.plans import jobs
from marketlens.plans.catalog import Marketplace

LAZY_JOBS = [
    "zip_geolocation", "product_dimension", "order_item_rollup", "order_payment_rollup", "order_review_rollup",
    "order_category_reviews", "category_list", "date_bounds", "sales_kpis", "period_over_period",
    "monthly_revenue", "orders_by_status", "top_categories", "revenue_heatmap", "state_metric", "top_states",
    "top_cities", "review_kpis", "review_histogram", "most_ordered_categories", "review_box_stats",
    "approx_review_box_stats", "review_term_frequencies", "payment_delivery_kpis", "payment_mix",
    "delivery_days_by_state", "monthly_cancellations", "seller_scorecard", "seller_kpis", "top_sellers",
    "sellers_by_state", "seller_on_time_by_state", "seller_leaderboard", "cohort_assignments",
    "cohort_retention", "retention_matrix", "retention_kpis", "retention_curve", "cohort_detail",
    "product_stats", "category_recommendations_all", "trending_products", "rfm_features",
    "daily_revenue_series", "smoothed_revenue", "seasonal_features", "holdout_split", "dataset_digest",
    "formatted_report", "question_routing", "executive_summaries", "category_period_over_period",
    "state_delivery_trend", "category_review_trend",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_row_udfs_and_no_pair_products(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_window_and_range_predicates_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.sales_kpis(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(order_purchase_timestamp" in s and "LessThan(order_purchase_timestamp" in s for s in scans)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.payment_mix(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "payment_type" in line]
    assert schemas and all("payment_installments" not in s for s in schemas)


def test_one_day_report_reads_one_day(spark, sf0001):
    plan = plan_text(sales.sales_kpis(Marketplace.open(spark, sf0001).orders_fact, "2018-03-01", "2018-03-01"))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("2018-03-01T00:00" in s and "2018-03-02T00:00" in s for s in scans)


@pytest.mark.parametrize(("name", "key"), [("seller_scorecard", "seller_id"), ("product_stats", "product_id")])
def test_hot_keys_are_combined_before_they_are_shuffled(spark, sf0001, name, key):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            getattr(jobs, name)(spark, sf0001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = out.getvalue().splitlines()
    below = [b for a, b in zip(lines, lines[1:]) if f"Exchange hashpartitioning({key}#" in a]
    assert below and all("Aggregate(key" in b for b in below), below


def test_orders_are_shuffled_by_id_alone(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Marketplace.open(spark, sf0001).orders_fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(order_id#" in line]
    assert keys and all("order_purchase_timestamp" not in k for k in keys)
