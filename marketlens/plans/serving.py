"""Reports for a date range, answered from published tables alone.

The raw tables are joined once per publication. A report then reads the daily
mart it needs, and of that only the years in its range.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import geography as geo
from marketlens.operators import payments as pay
from marketlens.operators.sales import DEFAULT_RANGE
from marketlens.plans.catalog import PublishedFacts
from marketlens.plans.publish import PUBLISHED, read_table
from marketlens.sources.store import new_run_location, write_table

# What each report is called, how it is computed, and which columns name its rows.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "state_metric": (lambda f, *days: geo.state_metric(f.state_daily, *days), ["customer_state"]),
    "top_cities": (lambda f, *days: geo.top_cities(f.city_daily, "revenue", *days), ["customer_city", "customer_state"]),
    "payment_mix": (lambda f, *days: pay.payment_mix(f.payments_daily, *days), ["payment_type"]),
    "delivery_days_by_state": (lambda f, *days: pay.delivery_days_by_state(f.delivery_state_daily, *days), ["customer_state"]),
    "monthly_cancellations": (lambda f, *days: pay.monthly_cancellations(f.cancellations_daily, *days), ["month"]),
    "payment_delivery_kpis": (lambda f, *days: pay.payment_delivery_kpis(f.orders_fact, f.payments_daily, *days), []),
}


def published_range(spark: SparkSession, base: str, manifest: dict, start, end) -> PublishedFacts:
    """The tables of the publication in folder ``base``, without the years outside the range."""
    return PublishedFacts({name: read_table(spark, base, name, manifest["schemas"], start, end) for name in PUBLISHED})


def _label(columns: list[str]) -> Column:
    return reduce(lambda a, b: F.concat(a, F.lit("|"), b), map(F.col, columns)) if columns else F.lit("")


def as_measures(name: str, report: DataFrame, labels: list[str]) -> DataFrame:
    """A report as one row per row and numeric column of it, rank aside: report, label, measure, value."""
    numeric = [f.name for f in report.schema if f.name != "rank" and f.dataType.simpleString().split("(")[0] in ("double", "bigint", "int", "decimal")]
    each = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric])
    return report.select(F.lit(name).alias("report"), _label(labels).alias("label"), F.explode(each).alias("m")).select("report", "label", "m.*")


def export_reports(facts: PublishedFacts, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Stores every report of the range, and the sampled orders behind the value-versus-delivery scatter.

    Returns the stored tables by name, and all reports' figures in one table as
    in ``as_measures``.
    """
    sample = pay.value_vs_delivery(facts.orders_sample, start, end)
    spark = sample.sparkSession
    reports = {name: build(facts, start, end) for name, (build, _) in REPORTS.items()} | {"value_vs_delivery": sample}
    stored = {name: write_table(df, new_run_location(spark, name, "reports")) for name, df in reports.items()}
    return stored, reduce(DataFrame.unionByName, [as_measures(name, stored[name], labels) for name, (_, labels) in REPORTS.items()])
