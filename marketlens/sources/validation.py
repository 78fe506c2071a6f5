"""Source validation: count, per table and rule, the raw rows that break the
assumptions the later jobs rely on, and quarantine those rows.

Every table is read with its declared schema, so a missing table or column
stops the job before anything is written. Breaking rows are written to a
quarantine table as ``(table_name, rule, record)`` with the row as JSON; the
report has one row per rule, zero counts included. Key checks are anti joins
and grouped counts, so they scale with the tables; no rule collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.readers import Sources

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]

RULES: list[tuple[str, str]] = [
    ("shop_orders", "duplicate_row"),
    ("shop_orders", "bad_status"),
    ("shop_orders", "delivered_before_purchase"),
    ("shop_orders", "unknown_account"),
    ("order_lines", "orphan_order"),
    ("order_lines", "unknown_product"),
    ("order_lines", "unknown_seller"),
    ("order_payments", "orphan_order"),
    ("order_payments", "negative_value"),
    ("order_reviews", "orphan_order"),
    ("order_reviews", "bad_score"),
    ("buyers", "duplicate_key"),
    ("products", "duplicate_key"),
    ("merchants", "duplicate_key"),
]


def _tag(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"),
    )


def _absent(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    keys = parent.select(F.col(parent_key or key).alias(key)).distinct()
    return child.join(keys, key, "left_anti")


def _duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy beyond the first of each identical row."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def _duplicate_keys(df: DataFrame) -> DataFrame:
    """Every row whose first column occurs more than once."""
    key = df.columns[0]
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    return df.join(dup, key, "left_semi")


def violations(sources: Sources) -> DataFrame:
    """All breaking rows of all rules, tagged with table and rule."""
    o, lines, pay, rev = (sources[t] for t in ("shop_orders", "order_lines", "order_payments", "order_reviews"))
    parts = [
        _tag(_duplicate_rows(o), "shop_orders", "duplicate_row"),
        _tag(o.where(~F.coalesce(F.col("order_status").isin(ORDER_STATUSES), F.lit(False))), "shop_orders", "bad_status"),
        _tag(
            o.where(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")),
            "shop_orders", "delivered_before_purchase",
        ),
        _tag(_absent(o, sources["buyers"], "customer_id"), "shop_orders", "unknown_account"),
        _tag(_absent(lines, o, "order_id"), "order_lines", "orphan_order"),
        _tag(_absent(lines, sources["products"], "product_id"), "order_lines", "unknown_product"),
        _tag(_absent(lines, sources["merchants"], "seller_id"), "order_lines", "unknown_seller"),
        _tag(_absent(pay, o, "order_id"), "order_payments", "orphan_order"),
        _tag(pay.where(F.col("payment_value") < 0), "order_payments", "negative_value"),
        _tag(_absent(rev, o, "order_id"), "order_reviews", "orphan_order"),
        _tag(
            rev.where(F.col("review_score").isNull() | ~F.col("review_score").between(1, 5)),
            "order_reviews", "bad_score",
        ),
        _tag(_duplicate_keys(sources["buyers"]), "buyers", "duplicate_key"),
        _tag(_duplicate_keys(sources["products"]), "products", "duplicate_key"),
        _tag(_duplicate_keys(sources["merchants"]), "merchants", "duplicate_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with the number of breaking rows."""
    rules = spark.createDataFrame(RULES, "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violating_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows")
    )


def validate_sources(spark: SparkSession, sources: Sources, quarantine_path: str, report_path: str) -> DataFrame:
    """Check every raw table, write the quarantine and the report, return the report.

    All nine tables are conformed up front, so a missing table or column
    raises before any output is written.
    """
    for name in sources:
        sources[name].schema
    violations(sources).write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    validation_report(spark, quarantined).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
