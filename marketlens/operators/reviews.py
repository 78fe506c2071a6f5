"""Review analysis: KPIs, star histogram, most-ordered categories, score
spread per category and comment term frequencies.

The *scope* of a review question is the (order, category) rows of one display
category in range, or every order in range when no category is chosen.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import as_date, in_date_range, rank_top
from marketlens.operators.sales import DEFAULT_RANGE
from marketlens.sources.store import reliable_checkpoint

TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def english_stop_words() -> list[str]:
    """The default stop-word list of the term counter."""
    text = resources.files("marketlens.operators").joinpath("stopwords_en.txt").read_text(encoding="utf-8")
    return [w.strip() for w in text.splitlines() if w.strip() and not w.startswith("#")]


def _category_match(category: str | Column) -> Column:
    c = category if isinstance(category, Column) else F.lit(category)
    return F.col("category_display") == c


def review_scope(
    orders_fact: DataFrame,
    order_category_reviews: DataFrame,
    start=DEFAULT_RANGE[0],
    end=DEFAULT_RANGE[1],
    category: str | Column | None = None,
) -> DataFrame:
    """``(order_id, review_score)`` rows of the scope; one row per order.

    Without a category the scope is the order fact itself, and it also carries
    ``review_comment`` so the term counter needs no join back to the fact.
    """
    if category is None:
        return orders_fact.where(in_date_range("order_purchase_timestamp", start, end)).select(
            "order_id", "review_score", "review_comment"
        )
    return order_category_reviews.where(
        _category_match(category) & F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    ).select("order_id", "review_score")


def review_kpis(scope: DataFrame) -> DataFrame:
    """Mean score (3.0 for an empty scope), orders in scope and scored orders."""
    agg = scope.agg(
        F.avg("review_score").alias("_avg"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("order_id").alias("reviewed_orders"),
        F.countDistinct(F.when(F.col("review_score").isNotNull(), F.col("order_id"))).alias("scored_orders"),
    )
    return agg.select(
        F.when(F.col("_rows") == 0, F.lit(3.0)).otherwise(F.col("_avg")).alias("avg_review_score"),
        "reviewed_orders",
        "scored_orders",
    )


def review_histogram(scope: DataFrame) -> DataFrame:
    """Orders per star 1-5, scores rounded half to even; every bucket present."""
    counts = (
        scope.where(F.col("review_score").isNotNull())
        .groupBy(F.bround("review_score", 0).cast("int").alias("score"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    stars = scope.sparkSession.range(1, 6).select(F.col("id").cast("int").alias("score"))
    return stars.join(counts, "score", "left").select(
        "score", F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count")
    )


def order_categories_in_range(order_category_reviews: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]):
    return order_category_reviews.where(
        F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )


def most_ordered_categories(
    order_category_reviews: DataFrame,
    start=DEFAULT_RANGE[0],
    end=DEFAULT_RANGE[1],
    category: str | Column | None = None,
    n: int = 10,
) -> DataFrame:
    """Categories with the most distinct orders in range, reviewed or not.

    The input has one row per (order, category), so counting rows per category
    counts its distinct orders.
    """
    rows = order_categories_in_range(order_category_reviews, start, end)
    if category is not None:
        rows = rows.where(_category_match(category))
    agg = rows.groupBy("category_display").agg(F.count(F.lit(1)).alias("order_count"))
    return rank_top(agg, [F.desc("order_count"), F.asc("category_display")], n).select(
        "rank", "category_display", "order_count"
    )


def category_review_trend(order_category_reviews: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Mean score, orders and scored orders per category and purchase month in range.

    Shows categories whose satisfaction is falling. The input has one row per
    (order, category), so an order counts once in each of its categories.
    """
    rows = order_categories_in_range(order_category_reviews, start, end)
    return rows.groupBy("category_display", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("order_id").alias("reviewed_orders"),
        F.count("review_score").alias("scored_orders"),
    )


def _box_from_quartiles(counts: DataFrame, quartiles: DataFrame, categories: DataFrame) -> DataFrame:
    """Whiskers and outliers that follow from given quartiles.

    ``counts`` holds (category, score, freq); scores take few distinct values
    per category, so the fences are applied to that small table.
    """
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("_iqr")
    hi = F.col("q3") + 1.5 * F.col("_iqr")
    x = F.col("review_score")
    fenced = counts.join(q, "category_display").groupBy("category_display").agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.sum(F.when((x < lo) | (x > hi), F.col("freq")).otherwise(F.lit(0))).alias("outlier_count"),
        F.sum("freq").alias("scored_orders"),
    )
    out = categories.select("category_display").join(q, "category_display", "left").join(
        fenced, "category_display", "left"
    )
    return out.select(
        "category_display",
        F.coalesce("scored_orders", F.lit(0)).cast("bigint").alias("scored_orders"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"),
    )


def _scored_rows(order_category_reviews, categories, start, end):
    rows = order_categories_in_range(order_category_reviews, start, end).where(
        F.col("review_score").isNotNull()
    )
    return rows.join(categories.select("category_display"), "category_display", "left_semi")


def review_box_stats(
    order_category_reviews: DataFrame,
    start=DEFAULT_RANGE[0],
    end=DEFAULT_RANGE[1],
    category: str | Column | None = None,
    n: int = 10,
) -> DataFrame:
    """Exact quartiles, 1.5 x IQR whiskers and outlier counts per most-ordered category.

    One aggregate counts the rows per (category, score), NULL scores included;
    that table has a row per category and distinct score, however many
    reviews there are. It is stored, since the category ranking (rows per
    category are distinct orders), the exact weighted ``percentile`` and the
    fences all work on it and would each join the facts again.
    """
    rows = order_categories_in_range(order_category_reviews, start, end)
    if category is not None:
        rows = rows.where(_category_match(category))
    counts_all = reliable_checkpoint(rows.groupBy("category_display", "review_score").agg(F.count(F.lit(1)).alias("freq")))
    totals = counts_all.groupBy("category_display").agg(F.sum("freq").alias("order_count"))
    cats = rank_top(totals, [F.desc("order_count"), F.asc("category_display")], n).select("category_display")
    counts = counts_all.where(F.col("review_score").isNotNull()).join(F.broadcast(cats), "category_display", "left_semi")
    quart = counts.groupBy("category_display").agg(
        F.percentile("review_score", [0.25, 0.5, 0.75], F.col("freq")).alias("_q")
    ).select("category_display", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _box_from_quartiles(counts, quart, cats)


def approx_review_box_stats(
    order_category_reviews: DataFrame,
    start=DEFAULT_RANGE[0],
    end=DEFAULT_RANGE[1],
    category: str | Column | None = None,
    n: int = 10,
    eps: float = 0.001,
) -> DataFrame:
    """As ``review_box_stats`` with quartiles from ``percentile_approx``.

    The sketch has bounded memory per group and a rank error of ``eps``;
    whiskers and outliers are then computed exactly from those quartiles.
    """
    cats = most_ordered_categories(order_category_reviews, start, end, category, n)
    rows = _scored_rows(order_category_reviews, cats, start, end)
    accuracy = max(1, int(round(1.0 / eps)))
    quart = rows.groupBy("category_display").agg(
        F.percentile_approx("review_score", [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select("category_display", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    counts = rows.groupBy("category_display", "review_score").agg(F.count(F.lit(1)).alias("freq"))
    return _box_from_quartiles(counts, quart, cats)


def review_term_frequencies(
    scope: DataFrame,
    orders_fact: DataFrame,
    stop_words: list[str] | None = None,
    n: int = 150,
    min_chars: int = 20,
) -> DataFrame:
    """The ``n`` most frequent single words of the scope's review comments.

    Tokens are ``\\w[\\w']*`` over Unicode letters, digits and underscores; a
    trailing ``'s`` is cut, digit-only tokens and stop words are dropped, and
    terms are counted in lower case. A plural ending in ``s`` (not ``ss``)
    merges into its singular when the singular occurs. Returns nothing when
    the scope's comments hold fewer than ``min_chars`` characters. Every
    comment is tokenised whole and the counts are partial aggregates, so hot
    words combine map-side.
    """
    spark = scope.sparkSession
    words = english_stop_words() if stop_words is None else [w.lower() for w in stop_words]
    if "review_comment" in scope.columns:
        comments = scope.select("order_id", "review_comment")
    else:
        comments = scope.select("order_id").join(
            orders_fact.select("order_id", "review_comment"), "order_id", "inner"
        )
    comments = comments.where(F.col("review_comment").isNotNull())
    trimmed = F.regexp_replace("review_comment", r"^\s+|\s+$", "")
    size = comments.agg(
        (
            F.coalesce(F.sum(F.when(F.length(trimmed) > 0, F.length(trimmed))), F.lit(0))
            + F.greatest(F.count_if(F.length(trimmed) > 0) - 1, F.lit(0))
        ).alias("chars")
    )
    tokens = comments.select(F.explode(F.regexp_extract_all("review_comment", F.lit(TOKEN), 0)).alias("tok"))
    tokens = tokens.select(F.lower(F.regexp_replace("tok", r"(?i)'s$", "")).alias("term")).where(
        (F.length("term") > 0) & ~F.col("term").rlike(r"^\p{N}+$")
    )
    stop = spark.createDataFrame([(w,) for w in words], "term string")
    counts = tokens.join(F.broadcast(stop), "term", "left_anti").groupBy("term").agg(
        F.count(F.lit(1)).alias("count")
    )
    # A plural ending in 's' (not 'ss') merges into its singular when that
    # occurs. Its singular never ends in 's' itself (the plural would end in
    # 'ss'), so every term maps to one candidate key and a second aggregate
    # over the counted terms decides the merge without a join.
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss")
    key = F.when(plural, F.expr("substring(term, 1, length(term) - 1)")).otherwise(F.col("term"))
    groups = counts.withColumn("_key", key).groupBy("_key").agg(
        F.sum("count").alias("count"),
        F.max(F.col("term") == F.col("_key")).alias("_has_singular"),
        F.max("term").alias("_only"),
    )
    merged = groups.select(
        F.when(F.col("_has_singular"), F.col("_key")).otherwise(F.col("_only")).alias("term"), "count"
    )
    top = rank_top(merged, [F.desc("count"), F.asc("term")], n)
    top = top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))
    return top.where(size.scalar() >= min_chars).select("rank", "term", "count", "weight")
