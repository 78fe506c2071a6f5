"""Customers moving between segments over time.

A segmentation is frozen at one date: the caps, means and deviations of the
features, the cluster centres and their names. Later figures are measured by the
same yardstick, so persons change segment only when their own figures change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.quantiles import exact_quantiles
from marketlens.operators import segment as seg
from marketlens.sources.store import reliable_checkpoint

ABSENT = "None"


@dataclass(frozen=True)
class FrozenSegments:
    """What it takes to name a person's segment from recency, frequency and monetary value."""

    caps: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]
    centres: list[tuple[float, float, float]]
    names: list[str]

    def standardized(self, rfm: DataFrame) -> DataFrame:
        """Capped and z-scored figures; one that was the same for all persons counts 0."""
        capped = {c: F.least(F.col(c).cast("double"), F.lit(self.caps[c])) for c in seg.FEATURES}
        z = [
            ((v - self.means[c]) / self.deviations[c] if self.deviations[c] else F.lit(0.0)).alias(f"{c}_z")
            for c, v in capped.items()
        ]
        return rfm.select("customer_unique_id", *[v.alias(c) for c, v in capped.items()], *z)

    def segments(self, rfm: DataFrame) -> DataFrame:
        """``customer_unique_id`` and ``segment``: the name of the nearest centre, the first of equally near ones."""
        near = seg.nearest_centre(self.centres)["cid"]
        names = F.array(*[F.lit(n) for n in self.names])
        return self.standardized(rfm).select("customer_unique_id", F.get(names, near).alias("segment"))


def freeze_segments(rfm: DataFrame, k: int = 4, rounds: int = 20, q: float = 0.99) -> FrozenSegments:
    """Segments the persons of ``rfm`` reproducibly and keeps how it was done.

    Clusters are those of ``deterministic_customer_clusters``, named as in
    ``customer_segments``; a cluster without persons is left out. Without persons
    there is nothing to freeze, which is an error.
    """
    rfm = reliable_checkpoint(rfm)
    found = {c: exact_quantiles(rfm, c, [q]) for c in seg.FEATURES}
    if None in found.values():
        raise ValueError("there are no persons to segment before the earlier date")
    caps = {c: float(v[0]) for c, v in found.items()}
    capped = {c: F.least(F.col(c).cast("double"), F.lit(caps[c])) for c in seg.FEATURES}
    moments = rfm.agg(*[f(v).alias(f"{name}_{c}") for c, v in capped.items() for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    means, deviations = ({c: moments[f"{name}_{c}"] for c in seg.FEATURES} for name in ("mean", "deviation"))
    frozen = FrozenSegments(caps, means, deviations, [], [])
    points = reliable_checkpoint(frozen.standardized(rfm))
    centres = seg.deterministic_centres(points, k, rounds)
    clusters = points.select("customer_unique_id", seg.nearest_centre(centres)["cid"].alias("segment_id"))
    named = seg.customer_segments(clusters, points.select("customer_unique_id", *seg.FEATURES))
    names = dict(sorted(tuple(r) for r in named.select("segment_id", "segment").distinct().collect()))
    return FrozenSegments(caps, means, deviations, [centres[i] for i in names], list(names.values()))


def persons_segments(earlier: DataFrame, later: DataFrame, frozen: FrozenSegments) -> DataFrame:
    """Per person of the later figures: ``from_segment`` (``None`` if new since) and ``to_segment``."""
    before = frozen.segments(earlier).withColumnRenamed("segment", "from_segment")
    after = frozen.segments(later).withColumnRenamed("segment", "to_segment")
    return after.join(before, "customer_unique_id", "left").select(
        "customer_unique_id", F.coalesce("from_segment", F.lit(ABSENT)).alias("from_segment"), "to_segment"
    )


def segment_migration(persons: DataFrame) -> DataFrame:
    """Persons per pair of segments, and their share of all who came from the same one."""
    moves = persons.groupBy("from_segment", "to_segment").agg(F.count("*").alias("persons"))
    # a handful of segments, so this second sum is over a handful of rows
    start = moves.groupBy("from_segment").agg(F.sum("persons").alias("all"))
    return moves.join(start, "from_segment").select("from_segment", "to_segment", "persons", (F.col("persons") / F.col("all")).alias("share"))
