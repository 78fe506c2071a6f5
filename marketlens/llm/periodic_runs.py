"""Finding and collapsing stretches of text that repeat with a period.

A run is a stretch of consecutive words in which words one period apart are
equal, as in a refrain, a stuck generator or a table of equal rows. Runs are
found by seed and extend. A run of period q with at least ``copies`` copies
agrees with itself, shifted by q, over a guaranteed number of words; every
stretch of so many words (a seed) is indexed, and a seed that occurs again in
the same text names a lag, a diagonal in the plane of the text against itself.
Diagonals are extended word by word in both directions. For each lag the
furthest place already covered is remembered, so that the many seeds of one run
are extended once.

Seeds of at least one period make the next occurrence of a seed enough: within
a run it lies exactly one smallest period on, so no pairs of distant
occurrences are made, however often a seed occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

COPIES = 4
LEAST_WORDS = 6
BATCH_CHARS = 4_000_000
RUNS = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that sums of their multiples make good hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _longer(hashes: np.ndarray, by: int) -> np.ndarray:
    """Hashes of twice the length: each joined with the one ``by`` places on."""
    out = np.zeros_like(hashes)
    if by < len(hashes):
        out[:-by] = _pairs(hashes[:-by], hashes[by:])
    return out


def _agreeing(ids: np.ndarray, at: int, lag: int, end: int) -> int:
    """The first place from ``at`` on where the word differs from the one ``lag`` on, or where that leaves the text."""
    step = 64
    while at + lag < end:
        upto = min(at + step, end - lag)
        differ = ids[at:upto] != ids[at + lag : upto + lag]
        if differ.any():
            return at + int(differ.argmax())
        at, step = upto, 2 * step
    return at


def _agreeing_back(ids: np.ndarray, at: int, lag: int, start: int) -> int:
    """The first place of the stretch before ``at`` whose words all equal those ``lag`` on."""
    step = 64
    while at > start:
        down = max(at - step, start)
        differ = ids[down:at] != ids[down + lag : at + lag]
        if differ.any():
            return at - int(differ[::-1].argmax())
        at, step = down, 2 * step
    return at


def find_runs(ids: np.ndarray, bounds: np.ndarray, copies: int = COPIES, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Runs as (start, length, smallest period), by start and then period.

    ``ids`` are the word numbers of several texts one after another; text i has
    those from ``bounds[i]`` up to ``bounds[i + 1]``, and runs stay within a text.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    hashes, width = _mixed(ids.astype(np.uint64) + np.uint64(1)), 1
    places = np.arange(len(ids))
    runs, largest = [], 1
    while True:
        # lags from half of ``largest`` on; the seed is the least overlap they guarantee
        smallest = largest // 2 + 1
        seed = min(max(least - q, (copies - 1) * q) for q in range(smallest, min(largest, smallest + least) + 1))
        places = places[places + seed <= end[places]]
        if not len(places):
            break
        while 2 * width <= seed:
            hashes, width = _longer(hashes, width), 2 * width
        keys = _pairs(_pairs(hashes[places], hashes[places + seed - width]), text[places].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        again = keys[order[1:]] == keys[order[:-1]]
        first, second = places[order[:-1]][again], places[order[1:]][again]
        near = (second - first >= smallest) & (second - first <= largest)
        by_place = np.argsort(first[near], kind="stable")
        covered: dict[int, int] = {}
        for at, lag in zip(first[near][by_place].tolist(), (second - first)[near][by_place].tolist()):
            if at < covered.get(lag, 0):
                continue
            last = covered[lag] = _agreeing(ids, at, lag, int(end[at]))
            start = _agreeing_back(ids, at, lag, int(bounds[text[at]]))
            length = last + lag - start
            if last > at and length >= max(least, copies * lag):
                runs.append((start, length, lag))
        # a stretch that occurs once is part of no longer one that occurs twice
        twice = np.zeros(len(order), dtype=bool)
        twice[order[1:][again]] = twice[order[:-1][again]] = True
        places = places[twice]
        largest *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _judge(texts: list[str | None]) -> list[tuple[int, list[int], list[int], list[int], str]]:
    """One row of ``RUNS`` for each text."""
    words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    bounds = np.cumsum([0, *map(len, words)])
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, int(bounds[-1]))
    found = find_runs(ids, bounds)
    out, at = [], 0
    for i, ws in enumerate(words):
        begin, own = int(bounds[i]), []
        while at < len(found) and found[at][0] < bounds[i + 1]:
            own.append((found[at][0] - begin, found[at][1], found[at][2]))
            at += 1
        if own:
            gone = np.zeros(len(ws), dtype=bool)
            for start, length, period in own:
                gone[start + period : start + length] = True
            kept = [w for w, g in zip(ws, gone.tolist()) if not g]
        else:
            kept = ws
        columns = [list(c) for c in zip(*own)] or [[], [], []]
        out.append((len(ws), *columns, b" ".join(kept).decode("utf-8", "surrogatepass")))
    return out


def periodic_runs(text: Column) -> Column:
    """The runs of a whole text and the text without their repeats.

    Words are stretches without ASCII white space, numbered from 0. A run has
    at least four copies of its smallest period and six words, and cannot be
    extended. The result has ``n_words``; ``starts``, ``lengths`` and
    ``periods`` of all runs, by start and then period; and ``collapsed``: the
    words that no run holds after its first period, joined by single spaces.
    Null, empty and blank texts have no words and no runs. Equal texts give
    equal results. A text is held whole in one task, with some 100 bytes a word.
    """

    @F.pandas_udf(RUNS)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, group, size = [], [], 0
            for t in batch:
                group.append(t)
                size += len(t or "")
                if size > BATCH_CHARS:
                    rows += _judge(group)
                    group, size = [], 0
            rows += _judge(group)
            yield pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "periods", "collapsed"])

    return judge(text)
