"""Reporting jobs: the dataset digest, display formatting of scorecards,
routing of assistant questions to digest topics, and templated executive
summaries. All of them run over whole tables as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_date, rank_top

DIGEST_COLUMNS = ["section", "rank", "label", "value"]


def _section(df: DataFrame, section: str, label: Column, value: Column, order: list[Column] | None, n: int | None):
    rows = df.select(label.alias("label"), value.cast("double").alias("value"))
    ranked = rank_top(rows, order or [F.desc("value"), F.asc("label")], n)
    return ranked.select(F.lit(section).alias("section"), "rank", "label", "value")


def _fixed(spark_df: DataFrame, section: str, items: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate row unpacked into (section, rank, label, value) rows."""
    structs = [
        F.struct(F.lit(i + 1).alias("rank"), F.lit(lbl).alias("label"), val.cast("double").alias("value"))
        for i, (lbl, val) in enumerate(items)
    ]
    return spark_df.select(F.explode(F.array(*structs)).alias("r")).select(
        F.lit(section).alias("section"), F.col("r.rank").cast("int").alias("rank"), "r.label", "r.value"
    )


def dataset_digest(orders_fact: DataFrame, order_items_fact: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """A compact digest of the analysis window as (section, rank, label, value) rows."""
    of = orders_fact
    bounds = of.agg(F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    period = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("rank"), F.date_format("d0", "yyyy-MM-dd").alias("label")),
                F.struct(F.lit(2).alias("rank"), F.date_format("d1", "yyyy-MM-dd").alias("label")),
            )
        ).alias("r")
    ).where(F.col("r.label").isNotNull()).select(
        F.lit("period").alias("section"), F.col("r.rank").cast("int").alias("rank"), "r.label",
        F.lit(None).cast("double").alias("value"),
    )
    totals = _fixed(
        of.agg(
            F.coalesce(F.sum("total_order_value"), F.lit(0)).alias("rev"),
            F.count("order_id").alias("orders"),
            F.countDistinct("customer_unique_id").alias("people"),
        ),
        "totals",
        [("revenue", F.col("rev")), ("orders", F.col("orders")), ("customers", F.col("people"))],
    )
    cats = _section(
        order_items_fact.groupBy("category_display").agg(F.sum("line_total").alias("v")),
        "top_categories", F.col("category_display"), F.col("v"), None, 5,
    )
    states = _section(
        of.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(F.count(F.lit(1)).alias("v")),
        "top_states", F.col("customer_state"), F.col("v"), None, 5,
    )
    pays = _section(
        payments_fact.groupBy("payment_type").agg(F.sum("payment_value").alias("v")),
        "payments", F.col("payment_type"), F.col("v"), None, 4,
    )
    avg = of.agg(F.avg("review_score").alias("value")).select(
        F.lit("reviews").alias("section"), F.lit(1).alias("rank"), F.lit("average").alias("label"), "value"
    )
    dist = of.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(F.count(F.lit(1)).alias("v"))
    dist = rank_top(dist, [F.asc("review_score")], None).select(
        F.lit("reviews").alias("section"),
        (F.col("rank") + 1).cast("int").alias("rank"),
        F.regexp_replace(F.format_number("review_score", 1), ",", "").alias("label"),
        F.col("v").cast("double").alias("value"),
    )
    delivered = F.col("order_status") == "delivered"
    delivery = _fixed(
        of.agg(
            F.coalesce(100.0 * F.avg(F.when(delivered, F.col("is_on_time").cast("double"))), F.lit(0.0)).alias("p"),
            F.coalesce(F.avg(F.when(delivered, F.col("delivery_days"))), F.lit(0.0)).alias("d"),
        ),
        "delivery",
        [("on_time_pct", F.col("p")), ("avg_days", F.col("d"))],
    )
    months = bounds.select(
        F.explode(
            F.sequence(
                F.greatest(F.trunc("d0", "month"), F.add_months(F.trunc("d1", "month"), -5)),
                F.trunc("d1", "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("m")
    ).select(F.date_format("m", "yyyy-MM").alias("month_year"))
    revenue = of.groupBy("month_year").agg(F.sum("total_order_value").alias("v"))
    monthly = months.join(revenue, "month_year", "left").select(
        F.col("month_year").alias("label"), F.coalesce(F.col("v").cast("double"), F.lit(0.0)).alias("value")
    )
    monthly = rank_top(monthly, [F.asc("label")], None).select(
        F.lit("monthly_revenue").alias("section"), "rank", "label", "value"
    )
    parts = [period, totals, cats, states, pays, avg, dist, delivery, monthly]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*DIGEST_COLUMNS))
    return out.select(F.col("section"), F.col("rank").cast("int"), F.col("label"), F.col("value").cast("double"))


def _plain(num: Column, decimals: int) -> Column:
    """Decimal rounding of the exact double, halves to even, no separators."""
    return F.regexp_replace(F.format_number(num.cast("double"), decimals), ",", "")


def compact_money(value: Column, symbol: str = "R$") -> Column:
    """``R$ 1.2M``, ``R$ 3.4K`` or ``R$ 512`` (comma-grouped whole units); ``R$ -`` for NULL."""
    v = value.cast("double")
    return (
        F.when(v.isNull(), F.lit(f"{symbol} -"))
        .when(v >= 1e6, F.concat(F.lit(f"{symbol} "), _plain(v / 1e6, 1), F.lit("M")))
        .when(v >= 1e3, F.concat(F.lit(f"{symbol} "), _plain(v / 1e3, 1), F.lit("K")))
        .otherwise(F.concat(F.lit(f"{symbol} "), F.format_number(v, 0)))
    )


def percent(rate: Column, decimals: int = 1) -> Column:
    """A 0-1 rate as a percentage text such as ``87.5%``; NULL stays NULL."""
    return F.when(rate.isNotNull(), F.concat(_plain(rate * 100.0, decimals), F.lit("%")))


def stars(rating: Column) -> Column:
    """Five characters: the rating rounded half to even and clamped to 1-5 as
    asterisks, padded with hyphens; NULL stays NULL."""
    r = F.least(F.greatest(F.bround(rating, 0), F.lit(1.0)), F.lit(5.0)).cast("int")
    return F.when(rating.isNotNull(), F.concat(F.repeat(F.lit("*"), r), F.repeat(F.lit("-"), 5 - r)))


def formatted_report(scorecard: DataFrame) -> DataFrame:
    """The seller scorecard with display columns for money, percentage and stars."""
    return scorecard.select(
        "seller_id",
        "revenue",
        "on_time_rate",
        "avg_rating",
        compact_money(F.col("revenue")).alias("revenue_display"),
        percent(F.col("on_time_rate")).alias("on_time_display"),
        stars(F.col("avg_rating")).alias("rating_stars"),
    )


# Topic keywords of the offline assistant, in matching order (English and Arabic).
TOPIC_KEYWORDS = [
    ("greeting", ["hello", "hi", "hey", "مرحبا", "اهلا", "أهلا", "سلام"]),
    ("revenue", ["revenue", "sales", "إيراد", "مبيعات", "ايراد"]),
    ("category", ["category", "categories", "product", "كاتيجوري", "منتج"]),
    ("state", ["state", "region", "geo", "ولاية", "منطقة"]),
    ("review", ["review", "rating", "satisfaction", "تقييم"]),
    ("delivery", ["delivery", "shipping", "توصيل", "شحن"]),
    ("payment", ["payment", "pay", "دفع"]),
]


def route_topic(text: Column, keywords=TOPIC_KEYWORDS, default: str = "help", whole_words: bool = False) -> Column:
    """The first topic with a keyword occurring in the lower-cased text.

    Keywords match as substrings (so 'which' contains 'hi'); ``whole_words``
    requires them to stand alone between non-letters instead.
    """
    low = F.lower(text)
    expr = None
    for topic, words in keywords:
        cond = None
        for w in words:
            if whole_words:
                c = low.rlike(r"(?U)(^|[^\p{L}\p{N}_])" + re.escape(w) + r"($|[^\p{L}\p{N}_])")
            else:
                c = low.contains(F.lit(w))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return F.when(text.isNull(), F.lit(default)).otherwise(expr.otherwise(F.lit(default)))


def question_routing(conversations: DataFrame, whole_words: bool = False) -> DataFrame:
    """Each user turn tagged with the digest topic its keywords ask about."""
    return conversations.where(F.col("role") == "user").select(
        "conv_id", "turn", route_topic(F.col("text"), whole_words=whole_words).alias("topic")
    )


# Digest section that answers each topic.
TOPIC_SECTIONS = {
    "revenue": "totals",
    "category": "top_categories",
    "state": "top_states",
    "review": "reviews",
    "delivery": "delivery",
    "payment": "payments",
}


def routed_answers(routing: DataFrame, digest: DataFrame) -> DataFrame:
    """Attach to each routed question the digest line of its topic.

    The digest has a few dozen rows; its lines are folded into one text per
    section and joined to the questions by topic (greeting and help get none).
    """
    lines = digest.select(
        "section",
        "rank",
        F.concat_ws(": ", F.col("label"), F.coalesce(F.format_number("value", 2), F.lit(""))).alias("line"),
    )
    per_section = lines.groupBy("section").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda x: x["line"]), "; ").alias("answer")
    )
    topics = F.create_map(*[F.lit(x) for kv in TOPIC_SECTIONS.items() for x in kv])
    q = routing.withColumn("section", F.element_at(topics, F.col("topic")))
    return q.join(F.broadcast(per_section), "section", "left").select("conv_id", "turn", "topic", "answer")


ACTION_LINE = (
    "- Action: Review the strongest metric on this page and investigate any weak retention, delivery, "
    "or satisfaction signal before the next reporting cycle."
)


def _or_na(text: Column) -> Column:
    return F.coalesce(text, F.lit("n/a"))


def executive_summaries(scorecard: DataFrame, start, end, subject: str = "Seller") -> DataFrame:
    """One plain-text executive summary per scorecard row."""
    period = f"- Scope: Period: {as_date(start).isoformat()} to {as_date(end).isoformat()}"
    lines = [
        F.concat(F.lit(f"Executive summary for {subject} "), F.col("seller_id")),
        F.lit(period),
        F.lit("- Current view: Previous-period comparison is disabled."),
        F.concat(F.lit("- Revenue: "), _or_na(_plain(F.col("revenue"), 2))),
        F.concat(F.lit("- Orders: "), _or_na(F.col("orders").cast("string"))),
        F.concat(F.lit("- Avg Rating: "), _or_na(_plain(F.col("avg_rating"), 2))),
        F.concat(F.lit("- On Time Rate: "), _or_na(_plain(F.col("on_time_rate"), 2))),
        F.lit(ACTION_LINE),
    ]
    return scorecard.select("seller_id", F.concat_ws("\n", *lines).alias("summary"))
