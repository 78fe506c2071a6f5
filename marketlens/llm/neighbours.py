"""Approximate nearest neighbours by inner product, on pruned graphs.

Vectors of similar length are dealt to shards of bounded size, since a long vector
among short ones would be nearest to every query and lead each walk astray. Each
shard gets a directed graph, which is built once and stored: points enter in batches, a greedy search from the entry point proposes
neighbours, and robust pruning keeps an edge only if no kept neighbour lies
much closer to its end, so edges lead in different directions. Points that no walk
would reach get one more edge from a near point that is reached. A beam search
walks each shard's graph for every query, and the best of all shards win.
Scores are exact inner products in double precision.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint

SHARD_ROWS = 6000
QUERY_ROWS = 4096
BATCH = 512

LENGTHS = 1.1
GRAPH = "shard int, ids binary, vectors binary, edges binary, entry long"
FOUND = "query_id long, vec_id long, score double"


def _pad(vectors: np.ndarray) -> np.ndarray:
    """Adds one component that gives all vectors the same length: nearness then orders like the inner product."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


class Graph:
    """A directed graph over points of equal length; ``edges`` is filled up with -1."""

    def __init__(self, points: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2, seed: int = 3):
        self.points, self.degree, self.beam, self.relax = points, degree, beam, relax
        n = len(points)
        self.edges = np.full((n, degree), -1, dtype=np.int64)
        self.entry = int(np.argmax(points @ points.mean(axis=0))) if n else 0
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate([[self.entry], order[order != self.entry]]).astype(np.int64)
        at, size = 1, 32
        while at < n:
            # early batches are small, so that there is a graph to search
            batch = order[at : at + size]
            near, _ = self.search(points[batch], beam)
            mates = np.broadcast_to(batch[: degree // 2], (len(batch), len(batch[: degree // 2])))
            self._connect(batch, np.concatenate([near, mates], axis=1))
            at, size = at + size, min(BATCH, 2 * size)
        self._reach_all()

    @classmethod
    def stored(cls, points: np.ndarray, edges: np.ndarray, entry: int) -> Graph:
        """A graph that was built before."""
        graph = cls.__new__(cls)
        graph.points, graph.edges, graph.entry = points, edges, entry
        return graph

    def _reach_all(self) -> None:
        """Gives every point that cannot be walked to from the entry one more edge, from the nearest point that can."""
        n = len(self.points)
        self.edges = np.column_stack([self.edges, np.full(n, -1, dtype=np.int64)])
        reached = np.zeros(n, dtype=bool)
        at = np.array([self.entry] if n else [], dtype=np.int64)
        while True:
            while len(at):
                reached[at] = True
                ends = np.unique(self.edges[at])
                at = ends[(ends >= 0) & ~reached[ends]]
            left = np.flatnonzero(~reached)
            if not len(left):
                return
            free = np.flatnonzero(reached & (self.edges[:, -1] < 0))
            near = free[np.argmax(self.points[free] @ self.points[left[0]])]
            self.edges[near, -1] = left[0]
            at = left[:1]

    def _prune(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each point of ``of``, up to ``degree`` candidates, nearest first, none hidden behind a kept one."""
        candidates = np.sort(candidates, axis=1)
        bad = (candidates < 0) | (candidates == of[:, None])
        bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        there = self.points[candidates]
        far = 2 * (self.points[of][:, None] * self.points[of][:, None]).sum(axis=2) - 2 * np.einsum("bcd,bd->bc", there, self.points[of])
        length = (there[:, :1] ** 2).sum(axis=2)
        between = 2 * length[:, :, None] - 2 * there @ there.transpose(0, 2, 1)
        far = np.where(bad, np.inf, np.maximum(far, 0))
        kept = np.full((len(of), self.degree), -1, dtype=np.int64)
        rows = np.arange(len(of))
        for k in range(self.degree):
            best = far.argmin(axis=1)
            live = np.isfinite(far[rows, best])
            if not live.any():
                break
            kept[live, k] = candidates[rows, best][live]
            hidden = self.relax * between[rows, best] <= far
            far[hidden] = np.inf
            far[rows, best] = np.inf
        return kept

    def _connect(self, batch: np.ndarray, candidates: np.ndarray) -> None:
        """Gives the batch its edges and adds the way back, pruning points that have too many."""
        self.edges[batch] = self._prune(batch, candidates)
        source, place = np.nonzero(self.edges[batch] >= 0)
        ends, starts = self.edges[batch][source, place], batch[source]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        touched, first, count = np.unique(ends, return_index=True, return_counts=True)
        # the newest ways back of a crowded point go through pruning in turns
        for at in range(0, int(count.max()) if len(count) else 0, self.degree):
            more = touched[count > at]
            new = np.full((len(more), self.degree), -1, dtype=np.int64)
            for k in range(self.degree):
                has = count[count > at] > at + k
                new[has, k] = starts[first[count > at][has] + at + k]
            self.edges[more] = self._prune(more, np.concatenate([self.edges[more], new], axis=1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best points found for each query with their inner products; -1 where there are fewer."""
        n = len(queries)
        rows = np.arange(n)
        seen = np.zeros((n, len(self.points)), dtype=bool)
        best = np.full((n, beam), -1, dtype=np.int64)
        score = np.full((n, beam), -np.inf, dtype=np.float32)
        open_ = np.zeros((n, beam), dtype=bool)
        best[:, 0], score[:, 0], open_[:, 0] = self.entry, queries @ self.points[self.entry], True
        seen[:, self.entry] = True
        while len(live := np.flatnonzero(open_.any(axis=1))):
            at = open_[live].argmax(axis=1)
            open_[live, at] = False
            new = self.edges[best[live, at]]
            fresh = (new >= 0) & ~seen[live[:, None], new]
            seen[rows[live][:, None], np.where(new >= 0, new, self.entry)] = True
            value = np.where(fresh, np.einsum("bkd,bd->bk", self.points[new], queries[live]), -np.inf)
            every = np.concatenate([score[live], value], axis=1)
            top = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            score[live] = np.take_along_axis(every, top, axis=1)
            best[live] = np.take_along_axis(np.concatenate([best[live], np.where(fresh, new, -1)], axis=1), top, axis=1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], axis=1), top, axis=1)
        return best, score


def _points(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct vectors, and for each row the number of its own."""
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    return distinct, member.ravel()


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The stored graph of one shard, one row; equal vectors stand in it once."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"])
    graph = Graph(_pad(_points(vectors)[0]))
    parts = rows["vec_id"].to_numpy(), vectors, graph.edges.astype(np.int32)
    return pd.DataFrame([(rows["shard"].iloc[0], *(p.tobytes() for p in parts), graph.entry)], columns=[c.split()[0] for c in GRAPH.split(", ")])


def search_shard(stored: pd.DataFrame, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    """The k best rows of one stored shard for each query."""
    if stored.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    shard = stored.iloc[0]
    ids, asked = np.frombuffer(shard["ids"], np.int64), np.stack(queries["vector"])
    vectors = np.frombuffer(shard["vectors"], np.float64).reshape(len(ids), -1)
    distinct, member = _points(vectors)
    by_point = np.argsort(member, kind="stable")
    first = np.searchsorted(member[by_point], np.arange(len(distinct) + 1))
    edges = np.frombuffer(shard["edges"], np.int32).astype(np.int64).reshape(len(distinct), -1)
    graph = Graph.stored(_pad(distinct), edges, shard["entry"])
    beam = max(beam, k + 1)
    asked_ids = queries["vec_id"].to_numpy()
    out = []
    for at in range(0, len(asked), BATCH):
        part = np.column_stack([asked[at : at + BATCH], np.zeros(len(asked[at : at + BATCH]))]).astype(np.float32)
        # no walk is needed among so few points
        points = np.broadcast_to(np.arange(len(distinct)), (len(part), len(distinct))) if len(distinct) <= beam else graph.search(part, beam)[0]
        for query, vector, near in zip(asked_ids[at : at + BATCH], asked[at : at + BATCH].astype(np.float64), points):
            near = near[near >= 0]
            # of equal vectors the smallest ids come first, so k + 1 of them are enough
            place = np.concatenate([by_point[first[p] : min(first[p + 1], first[p] + k + 1)] for p in near])
            place = place[ids[place] != query]
            score = vectors[place].astype(np.float64) @ vector
            top = np.lexsort((ids[place], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[place][top], "score": score[top]}))
    return pd.concat(out)


def _shards(usable: DataFrame, shard_rows: int) -> tuple[Column, int]:
    """The shard of a row, and how many there are: those of similar length are split by a hash of vec_id."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    band = F.floor(F.log(F.greatest(length, F.lit(1e-300))) / log(LENGTHS)).cast("int")
    rows = sorted(tuple(r) for r in usable.groupBy(band.alias("band")).count().collect())
    first, places = 0, []
    for b, n in rows:
        count = ceil(n / shard_rows)
        places.append((b, first, count))
        first += count
    if not places:
        return F.lit(0), 1
    of = F.create_map(*[x for b, f, n in places for x in (F.lit(b), F.struct(F.lit(f).alias("first"), F.lit(n).alias("count")))])[band]
    return (of["first"] + F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), of["count"])).cast("int"), first


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 96, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k rows with the largest inner product for each query row, itself excepted.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, nearest first, ties to the smaller vec_id; all candidates
    if there are fewer than k. Null and zero vectors, and vectors holding null or
    non-finite components, take no part, nor do rows without vec_id; vectors
    must otherwise agree in length. Of rows with one vec_id, one with the
    largest vector stands for all. An empty table gives no rows.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
    usable = usable.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    usable = usable.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    usable = reliable_checkpoint(usable)
    shard, shards = _shards(usable, shard_rows)
    blocks = ceil(usable.where("asked").count() / QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks)).cast("int")
    graphs = reliable_checkpoint(usable.select("vec_id", "vector", shard.alias("shard")).groupBy("shard").applyInPandas(build_shard, GRAPH))
    stored = graphs.select("*", every(blocks).alias("block")).groupBy("shard", "block")
    asked = usable.where("asked").select("vec_id", "vector", every(shards).alias("shard"), block.alias("block")).groupBy("shard", "block")
    found = stored.cogroup(asked).applyInPandas(lambda s, q: search_shard(s, q, k, beam), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
