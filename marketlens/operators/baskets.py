"""What persons buy together.

Partners of a product are counted over persons, not orders. Pairs are made only
within baskets of a limited size. The few persons with more products than that
(resellers, shared accounts) are counted without making their pairs: products
that the same such persons hold have the same number of them in common with any
other product, so one comparison per pair of such groups is enough, and of each
group only the products that rank first can reach anyone's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint


def persons_products(sold_lines: DataFrame) -> DataFrame:
    """Which person (``customer_unique_id``) has bought which product, each once."""
    return sold_lines.select("customer_unique_id", "product_id").dropna().distinct()


def _first(df: DataFrame, by: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each ``by``, numbered from 1 in ``rank``."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int")
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _pairs_in_baskets(bought: DataFrame) -> DataFrame:
    """``a``, ``b`` (a before b) and the number of persons who have both."""
    baskets = bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    firsts = baskets.where(F.size("items") > 1).select("items", F.posexplode("items").alias("at", "a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count("*").alias("shared"))


def _common(one: str, other: str) -> Column:
    return F.array_size(F.array_intersect(one, other)).cast("bigint")


def _partners_by_holders(held: DataFrame, top_n: int) -> DataFrame:
    """Per product with ``holders``: the partners that rank first by common holders alone.

    ``held`` has product_id, buyers and holders, the persons with large baskets
    who have the product. One partner more than asked for is kept, since a
    product may be in its own list.
    """
    order = [F.asc("buyers"), F.asc("product_id")]
    best = _first(held, "holders", top_n + 1, *order).drop("rank")
    groups = held.select("holders").distinct().select("holders", F.explode("holders").alias("person"))
    others = groups.select(F.col("holders").alias("theirs"), "person")
    met = groups.join(others, "person").select("holders", "theirs").distinct().withColumn("shared", _common("holders", "theirs"))
    partners = met.join(best.withColumnRenamed("holders", "theirs"), "theirs")
    listed = _first(partners, "holders", top_n + 1, F.desc("shared"), *order)
    listed = listed.select("holders", F.col("product_id").alias("b"), "shared")
    return held.select(F.col("product_id").alias("a"), "holders").join(listed, "holders").where("a != b").select("a", "b", "shared")


def also_bought_products(bought: DataFrame, top_n: int = 5, large_basket: int = 200) -> DataFrame:
    """For every product, the ``top_n`` products that most of its buyers have bought too.

    ``bought`` has one row per person and product. Partners rank by the persons
    who bought both, then by fewer buyers of their own, then by id; ``share`` is
    the part of all buyers of ``product_id``. ``large_basket`` is the number of
    products up to which a person's pairs are made; it changes no result. The
    work beyond it grows with the pairs of different groups of products that the
    large baskets hold, not with the pairs of products.
    """
    bought = reliable_checkpoint(bought)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    large = bought.groupBy("customer_unique_id").count().where(F.col("count") > large_basket).select("customer_unique_id")
    pairs = _pairs_in_baskets(bought.join(large, "customer_unique_id", "left_anti"))
    if not large.isEmpty():
        holders = bought.join(large, "customer_unique_id").groupBy("product_id").agg(
            F.sort_array(F.collect_set("customer_unique_id")).alias("holders")
        )
        held = reliable_checkpoint(holders.join(buyers, "product_id"))
        of = lambda c: held.select(F.col("product_id").alias(c), F.col("holders").alias(f"{c}_holders"))
        pairs = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
            "a", "b", (F.col("shared") + F.coalesce(_common("a_holders", "b_holders"), F.lit(0))).alias("shared")
        )
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = pairs.select(both_ways.alias("p"), "shared").select("p.*", "shared")
    if not large.isEmpty():
        # a pair found in smaller baskets too has its full number there
        pairs = pairs.union(_partners_by_holders(held, top_n)).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    partner = buyers.select(F.col("product_id").alias("b"), F.col("buyers").alias("b_buyers"))
    ranked = _first(pairs.join(partner, "b"), "a", top_n, F.desc("shared"), F.asc("b_buyers"), F.asc("b"))
    return ranked.join(buyers, F.col("a") == F.col("product_id")).select(
        "product_id",
        "rank",
        F.col("b").alias("also_product_id"),
        F.col("shared").alias("shared_buyers"),
        (F.col("shared") / F.col("buyers")).alias("share"),
    )
