"""Exact interpolated quantiles of a column of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint


def exact_quantiles(
    df: DataFrame, column: str, shares: list[float], most: int = 100_000, between: bool = True
) -> list[float] | None:
    """The quantiles of the non-null values at ``shares``, linear between neighbours; None without a value.

    With ``between=False`` each is a value of the column: the smallest that at
    least that share of the values do not exceed.

    Values are counted once for each distinct one. A wanted position is then
    searched by narrowing a range of values until it holds at most ``most``
    distinct ones, which the driver reads in order, so no task or buffer ever
    holds them all and partitioning does not change the result.
    """
    counts = df.select(F.col(column).cast("double").alias("v")).where("v is not null").groupBy("v").agg(F.count("*").alias("n"))
    counts = reliable_checkpoint(counts)
    distinct, total = counts.agg(F.count("*"), F.sum("n")).first()
    if not distinct:
        return None

    read: dict[int, list[tuple[float, int]]] = {}

    def at(rank: int) -> float:
        inside, size, below = counts, distinct, 0
        while size > most:
            cuts = inside.agg(F.percentile_approx("v", [i / 64 for i in range(1, 64)], 10_000)).first()[0]
            part = F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c < F.col("v")))
            sizes = sorted(tuple(r) for r in inside.groupBy(part.alias("p")).agg(F.sum("n"), F.count("*")).collect())
            for p, n, size in sizes:
                if rank < below + n:
                    inside = inside.where(part == p)
                    break
                below += n
        if below not in read:
            read[below] = sorted(tuple(r) for r in inside.collect())
        for value, n in read[below]:
            below += n
            if rank < below:
                return value
        raise AssertionError("rank beyond the values")

    out = []
    for share in shares:
        place = share * (total - 1) if between else max(0, math.ceil(round(share * total, 9)) - 1)
        low, high = math.floor(place), math.ceil(place)
        least = at(low)
        out.append(least if low == high else (high - place) * least + (place - low) * at(high))
    return out
