"""Placing documents in shards with a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. A document descends the tree: at
each level every child draws a number from a hash of the document's id and
the child's name, scaled by the child's weight (the shards below it), and the
best draw wins. A child's draw depends on nothing but its own weight, so when
weights change, documents move only into or out of the subtrees that changed.
Shards are numbered region by region; a region that is full stays as it is,
and the shard that opens a new region takes documents only into itself.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACKS_PER_REGION = 4
SHARDS_PER_RACK = 2


def _winner(key: Column, level: str, parent: Column, children: int, below: int, n_shards: int) -> Column:
    """The child of ``parent`` (numbered over the whole level) that wins the draw.

    Each child has room for ``below`` shards and weighs as many as exist. The
    draws are exponential with that rate, so a child wins in proportion to it.
    """
    draws = []
    for i in range(children):
        child = parent * children + i
        weight = F.least(F.lit(below), F.lit(n_shards) - child * below)
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child), 11)
        draw = -F.log((bits.cast("double") + 0.5) / F.lit(float(1 << 53))) / weight
        draws.append(F.struct(F.when(weight > 0, draw).otherwise(float("inf")).alias("draw"), child.alias("child")))
    return (F.least(*draws) if children > 1 else draws[0])["child"]


def place_in_tree(
    docs: DataFrame, n_shards: int, name: str = "shard", racks: int = RACKS_PER_REGION, shards: int = SHARDS_PER_RACK
) -> DataFrame:
    """Adds the shard (0 to ``n_shards`` - 1) that each doc_id reaches in the tree of that many shards."""
    key, size = F.col("doc_id"), racks * shards
    return (
        docs.withColumn("_region", _winner(key, "region", F.lit(0), ceil(n_shards / size), size, n_shards))
        .withColumn("_rack", _winner(key, "rack", F.col("_region"), racks, shards, n_shards))
        .withColumn(name, _winner(key, "shard", F.col("_rack"), shards, 1, n_shards).cast("int"))
        .drop("_region", "_rack")
    )


def shard_documents(docs: DataFrame, n_shards: int, blocks: int = 64) -> DataFrame:
    """Adds ``shard`` and ``slot`` (0, 1, ... within the shard, without gaps) to ``docs``.

    Slots are counted in ``blocks`` hash blocks of each shard, so no task
    holds a whole shard; raise it with the size of the shards. Shard and slot
    follow from ``doc_id`` alone; rows with an equal id share a shard and take
    neighbouring slots in any order, and a null id is an id like any other.
    The text is carried along unread: null, empty and very long texts are
    alike. Columns named shard or slot in the input are replaced.
    """
    rows = place_in_tree(docs.drop("shard", "slot"), n_shards)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks)).cast("int"))
    # n_shards * blocks rows at most
    sizes = rows.groupBy("shard", "_block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")
    starts = sizes.select("shard", "_block", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id")) - 1
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(starts), ["shard", "_block"])
        .withColumn("slot", F.col("_before") + F.col("_place"))
        .select(*(c for c in rows.columns if c != "_block"), "slot")
    )
