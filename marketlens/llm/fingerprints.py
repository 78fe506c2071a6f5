"""Fingerprints of whole texts from polynomial hashes of their beginnings.

The hash of every beginning of a text, a sum of code points times powers of a
base modulo a prime, gives the hash of any span from two entries of the array:
equal spans have equal hashes wherever they stand. Since two texts that agree
over some length agree over every shorter one, the longest common extension of
two places is found by binary search.

A fingerprint keeps the hashes of a ladder of lengths at both ends of a text, so
it is short, and two fingerprints alone show how far their texts agree.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_000_003, 48_271_007)
BATCH_CHARS = 1 << 18


def rungs(longest: int) -> np.ndarray:
    """The lengths a fingerprint compares: 1 to 16, then each about a fifth longer than the last."""
    out = list(range(1, 17))
    while out[-1] < longest:
        out.append(out[-1] + out[-1] // 5)
    return np.array(out, dtype=np.int64)


@lru_cache(maxsize=2 * len(BASES))
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to size - 1, modulo the prime, each part from the one before it."""
    out = np.ones(1, dtype=np.int64)
    while len(out) < size:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out[:size]


class PrefixHashes:
    """Prefix hashes over a text; spans are given by their starts and lengths, as numbers or arrays."""

    def __init__(self, text: str, base: int = BASES[0]):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        # powers are kept for lengths of two to some power, so few are made
        size = max(BATCH_CHARS, 1 << len(points).bit_length())
        self.inverse = _powers(pow(base, -1, PRIME), size)
        terms = points * _powers(base, size)[: len(points)] % PRIME
        self.sums = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(terms)])

    def span(self, start, length):
        """The hash of a span; it does not depend on where the span stands."""
        return (self.sums[start + length] - self.sums[start]) % PRIME * self.inverse[start] % PRIME

    def common_extension(self, start: int, other: PrefixHashes, there: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``there`` on."""
        low, high = 0, min(len(self.sums) - 1 - start, len(other.sums) - 1 - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(there, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprints_of(texts: list[str]) -> list[str]:
    """Fingerprints of several texts, hashed as one."""
    joined = "".join(texts)
    length = np.array([len(t) for t in texts], dtype=np.int64)
    start = np.cumsum(length) - length
    first, second = (PrefixHashes(joined, b) for b in BASES)
    ladder = rungs(int(length.max(initial=1)))
    count = np.searchsorted(ladder, length, side="right")
    bounds = np.concatenate([[0], np.cumsum(count)])
    steps = ladder[np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)]
    begin, end = np.repeat(start, count), np.repeat(start + length, count)
    heads, tails = (first.span(at, steps).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:] for at in (begin, end - steps))
    whole = np.stack([length, first.span(start, length), second.span(start, length)], axis=1).astype(">u4")
    return [
        w.tobytes().hex() + heads[a:b].tobytes().hex() + tails[a:b].tobytes().hex()
        for w, a, b in zip(whole, bounds[:-1].tolist(), bounds[1:].tolist())
    ]


WHOLE = 24
RUNG = 6


def _agreed(one: str, other: str, most: int) -> int:
    """How many rungs agree, by binary search."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * RUNG, middle * RUNG)
        if one[at] == other[at]:
            low = middle
        else:
            high = middle - 1
    return low


def likeness_of(one: str, other: str) -> float:
    """Share of the longer text that lies in the common beginning or the common ending of both."""
    if one[:WHOLE] == other[:WHOLE]:
        return 1.0
    lengths = [int(f[:8], 16) for f in (one, other)]
    counts = [(len(f) - WHOLE) // (2 * RUNG) for f in (one, other)]
    most, ladder = min(counts), rungs(max(lengths))
    ends = [(f[WHOLE : WHOLE + c * RUNG], f[WHOLE + c * RUNG :]) for f, c in zip((one, other), counts)]
    agreed = [_agreed(a, b, most) for a, b in zip(*ends)]
    shared = sum(int(ladder[n - 1]) for n in agreed if n)
    return min(shared, min(lengths)) / max(lengths)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, in hexadecimal digits.

    It holds the length in code points, a 62-bit hash of the whole text, and
    24-bit hashes of the ladder's lengths at the beginning and at the end: some
    130 of them for a text of 5,000 code points, 8 more each time the length
    doubles. Equal texts have equal fingerprints; a null text has that of the
    empty text. A text is held whole in one task, with some 50 bytes a code point.
    """

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        # only a bounded number of texts are Python strings at a time
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BATCH_CHARS
        bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        groups = ([t or "" for t in texts[a:b].to_pylist()] for a, b in pairwise(bounds))
        return pa.array(chain.from_iterable(map(fingerprints_of, groups)), pa.string())

    return made(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1.

    It is the share of the longer text that both have in common at their
    beginnings and ends, short by a sixth at most for each of the two, and 1 for
    equal texts, empty ones included. A change in the middle costs what lies
    between the first and the last change. Without one of the fingerprints it is null.
    """

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else likeness_of(x, y) for x, y in pairs], pa.float64())

    return compared(one, other)
