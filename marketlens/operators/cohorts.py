"""Monthly cohort retention of buyer persons (``customer_unique_id``).

A person's cohort is the month of their first delivered order *within the
range*. First months come from a grouped ``min`` joined back rather than a
window, so a person with a very large share of orders is pre-aggregated and
handled by skew-aware joins instead of landing whole in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.facts import delivered_orders
from marketlens.operators.sales import DEFAULT_RANGE


def cohort_assignments(orders_fact: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Delivered orders in range with order month, cohort month and month offset."""
    rows = delivered_orders(orders_fact, start, end).where(F.col("customer_unique_id").isNotNull()).select("order_id", "customer_unique_id", F.trunc("order_date", "month").alias("order_month"))
    first = rows.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    joined = rows.join(first, "customer_unique_id")
    months = (F.year("order_month") - F.year("cohort_month")) * 12 + (
        F.month("order_month") - F.month("cohort_month")
    )
    return joined.select("order_id", "customer_unique_id", "order_month", "cohort_month", months.cast("int").alias("month_number"))


def cohort_retention(assignments: DataFrame) -> DataFrame:
    """Per (cohort, offset): active persons, cohort size and retention percentage."""
    cells = assignments.groupBy("cohort_month", "month_number").agg(
        F.countDistinct("customer_unique_id").alias("customers")
    )
    sizes = cells.where(F.col("month_number") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_number",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size") * 100.0).alias("retention_pct"),
    )


def retention_matrix(retention: DataFrame, with_observable: bool = False) -> DataFrame:
    """Every cohort with every offset seen in some cohort, absent cells as 0.

    ``retention`` has at most one row per (cohort month, offset), a table
    bounded by the calendar, so the observed offsets come from one window over
    all of it and each cohort's cells are gathered into a map and exploded
    over those offsets: the retention is computed once and never joined back.
    A cell whose month lies after the last month with any order has not
    happened yet and is filled with 0 like an empty one; ``with_observable``
    adds an ``observable`` flag that tells the two apart.
    """
    everything = Window.partitionBy()
    r = retention.select(
        "cohort_month",
        "cohort_size",
        "month_number",
        F.struct("customers", "retention_pct").alias("_cell"),
        F.array_sort(F.collect_set("month_number").over(everything)).alias("_offsets"),
        F.max(F.add_months("cohort_month", F.col("month_number"))).over(everything).alias("_last"),
    )
    per_cohort = r.groupBy("cohort_month", "cohort_size").agg(
        F.first("_offsets").alias("_offsets"),
        F.first("_last").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month_number", "_cell"))).alias("_cells"),
    )
    grid = per_cohort.select(
        "cohort_month", "cohort_size", "_last", "_cells", F.explode("_offsets").alias("month_number")
    )
    cell = F.element_at(F.col("_cells"), F.col("month_number"))
    cols = [
        "cohort_month",
        "month_number",
        F.coalesce(cell["customers"], F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce(cell["retention_pct"], F.lit(0.0)).alias("retention_pct"),
        "cohort_size",
    ]
    if with_observable:
        cols.append((F.add_months("cohort_month", F.col("month_number")) <= F.col("_last")).alias("observable"))
    return grid.select(*cols)


def pivot_retention(matrix: DataFrame, value: str = "retention_pct") -> DataFrame:
    """Wide form: one row per cohort, one column per month offset."""
    return matrix.groupBy("cohort_month").pivot("month_number").agg(F.first(value)).orderBy("cohort_month")


def retention_kpis(assignments: DataFrame, retention: DataFrame) -> DataFrame:
    """Active persons, repeat rate, orders per person, latest month-one retention.

    ``retention`` is the cohort retention (or the filled matrix; both give the
    same figure): the latest cohort's offset-1 cell, 0 when it is absent or
    filled, which also covers the case of no cohort reaching offset 1.
    """
    per_person = assignments.groupBy("customer_unique_id").agg(F.count("order_id").alias("n"))
    per_cohort = retention.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month_number") == 1, F.col("retention_pct"))).alias("_m1")
    )
    latest = per_cohort.agg(F.coalesce(F.max_by(F.coalesce("_m1", F.lit(0.0)), "cohort_month"), F.lit(0.0)))
    agg = per_person.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("n") > 1).alias("_repeat"),
        F.avg("n").alias("_avg"),
    )
    return agg.select(
        "active_customers",
        F.coalesce(100.0 * F.col("_repeat") / F.nullif(F.col("active_customers"), F.lit(0)), F.lit(0.0)).alias(
            "repeat_rate_pct"
        ),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_orders_per_customer"),
        latest.scalar().alias("latest_month_1_retention_pct"),
    )


def retention_curve(matrix: DataFrame, observable_only: bool = False) -> DataFrame:
    """Unweighted mean retention per offset, filled zeros included.

    With ``observable_only`` (on a matrix built ``with_observable``) cells
    that have not happened yet are left out of the mean.
    """
    if observable_only:
        matrix = matrix.where("observable")
    return matrix.groupBy("month_number").agg(F.avg("retention_pct").alias("avg_retention_pct")).orderBy(
        "month_number"
    )


def cohort_detail(matrix: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest cohorts: size, month-one retention, active offsets."""
    per = matrix.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.max(F.when(F.col("month_number") == 1, F.col("retention_pct"))).alias("month_1_retention_pct"),
        F.count_if(F.col("retention_pct") > 0).alias("active_offsets"),
    )
    return per.orderBy(F.desc("cohort_month")).limit(int(n))
