"""Compressing vectors to a few bytes: one codebook entry for each part.

Vectors are cut into equal parts; each part has a codebook of entries learned by
k-means in whole numbers, and a vector is stored as the numbers of its nearest
entries. The nearest entry is found by slicing and intersecting. For every
dimension the entries' coordinates are sorted, and each place carries a bitmask
of the entries before it, so the entries between two places are one exclusive or
of two masks. A radius around a point selects a range in every dimension, and
the masks of all ranges ANDed leave the entries in the box around the point. An
entry found within the radius is the nearest one, since none outside the box is
closer; points without one look again with twice the radius.

All sums, centres and distances are whole numbers, so codebooks and codes do not
depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES = 256
BLOCK = 4096
LARGEST = 1 << 26
SPARSE = 16


class Codebook:
    """Exact nearest entries of a list of whole-number points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, dims = entries.shape
        order = np.argsort(entries.T, axis=1, kind="stable")
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        before = np.zeros((dims, n + 1, -(-n // 64)), dtype=np.uint64)
        dim, place = np.indices(order.shape)
        before[dim, place + 1, order // 64] = np.uint64(1) << (order % 64).astype(np.uint64)
        self.before = np.bitwise_or.accumulate(before, axis=1)
        # half the usual distance between entries: a first radius that most boxes need not exceed by much
        apart = self._distances(entries) + np.where(np.eye(n, dtype=bool), np.iinfo(np.int64).max // 2, 0)
        self.radius = 1 + int(np.sqrt(np.median(apart.min(axis=1)))) // 2 if n > 1 else 1

    def _distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances of all points to all entries; exact, as all terms stay below 2 ** 53 or are summed as integers."""
        a, b = points, self.entries
        if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) ** 2 * a.shape[1] < 1 << 50:
            a, b = a.astype(float), b.astype(float)
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)

    def _inside(self, points: np.ndarray, radius: int) -> np.ndarray:
        """Which entries lie within ``radius`` of each point in every dimension."""
        masks = np.full((len(points), self.before.shape[2]), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at, line, before in zip(points.T, self.sorted, self.before):
            first, last = np.searchsorted(line, at - radius, "left"), np.searchsorted(line, at + radius, "right")
            masks &= before[last] ^ before[first]
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each point, the smallest of equally near ones, and the squared distance."""
        entry, far = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
        left, radius = np.arange(len(points)), self.radius
        while len(left):
            inside = self._inside(points[left], radius)
            found = np.full(inside.shape, np.iinfo(np.int64).max)
            if inside.mean() * SPARSE < 1:
                point, candidate = np.nonzero(inside)
                found[point, candidate] = ((points[left[point]] - self.entries[candidate]) ** 2).sum(axis=1)
            else:
                # with this many candidates one matrix product costs less than fetching each pair
                found[inside] = self._distances(points[left])[inside]
            best = found.argmin(axis=1)
            entry[left], far[left] = best, found[np.arange(len(left)), best]
            left, radius = left[far[left] > radius * radius], 2 * radius
        return entry, far


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _whole(vectors, parts: int, scale: int) -> np.ndarray:
    """Arrow or Python lists of components as whole numbers: rows, parts, dimensions."""
    if isinstance(vectors, pa.Array):
        sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        sizes, flat = np.array([len(v) for v in vectors]), np.array([x for v in vectors for x in v])
    if len(sizes) and (sizes.min() != sizes.max() or sizes[0] % parts):
        raise ValueError(f"vectors must agree in length, in {parts} equal parts")
    points = np.floor(flat.astype(float) * scale)
    if np.abs(points).max(initial=0) >= LARGEST:
        raise ValueError(f"components times {scale} must stay below {LARGEST} in size")
    return points.astype(np.int64).reshape(len(sizes), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, _whole(part.column("vector"), parts, scale)


def learn_codebooks(vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024) -> list[np.ndarray]:
    """The codebook of every part: whole-number entries, learned over all rows.

    ``vectors`` has vec_id and embedding. Components are multiplied by ``scale``
    and rounded down. Entries start as the parts of the 256 smallest vec_ids
    (null ids last, equal ids by their vectors). In each round every row goes to
    its nearest entries, and an entry becomes the mean of its rows, rounded down;
    an entry without rows stays. Rows whose vector is null, empty or holds null
    or non-finite components take no part. With fewer than 256 rows there are
    fewer entries, without rows none. Only the entries and their sums reach the driver.
    """
    usable = vectors.select("vec_id", F.col("embedding").alias("vector")).where(usable_vector(F.col("vector")))
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    if not start:
        return []
    books = list(_whole([r.vector for r in start], parts, scale).transpose(1, 0, 2))
    dims = books[0].shape[1]

    def summed(current: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = [Codebook(b) for b in current]
            sums = np.zeros((parts, len(current[0]), dims), dtype=np.int64)
            counts = np.zeros((parts, len(current[0])), dtype=np.int64)
            for _, points in _blocks(batches, parts, scale):
                for p, book in enumerate(search):
                    entry, _ = book.nearest(points[:, p])
                    np.add.at(sums[p], entry, points[:, p])
                    counts[p] += np.bincount(entry, minlength=len(counts[p]))
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "rows", *map(str, range(dims))])

        return run

    fields = ["part", "entry", "rows", *map(str, range(dims))]
    schema = ", ".join(f"`{f}` long" for f in fields)
    for _ in range(rounds):
        partial = usable.select("vector").mapInArrow(summed(books), schema)
        total = partial.groupBy("part", "entry").agg(*[F.sum(F.col(f"`{f}`")) for f in fields[2:]])
        books = [b.copy() for b in books]
        for part, entry, rows, *sums in total.collect():
            books[part][entry] = [s // rows for s in sums]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], scale: int = 1024) -> DataFrame:
    """``code`` and ``error`` of every usable row of ``vectors``, beside its other columns.

    The code has the number of the nearest entry of each part as two hexadecimal
    digits; the error is the sum of the squared distances to them. Rows that
    ``learn_codebooks`` leaves out have no code and are left out here too;
    repeated rows stay. An empty table gives no rows. Columns of the table named
    code or error are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    row = F.struct(*kept) if kept else F.struct(F.lit(0))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        for batch, points in _blocks(batches, len(books), scale):
            found = [book.nearest(points[:, p]) for p, book in enumerate(search)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(far for _, far in found)
            code = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), code, pa.array(error, pa.int64())], ["row", "code", "error"])

    usable = vectors.where(usable_vector(F.col("embedding"))).select(row.alias("row"), F.col("embedding").alias("vector"))
    schema = usable.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return usable.mapInArrow(coded, schema).select(*[F.col("row")[c].alias(c) for c in kept], "code", "error")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
