"""Removing long word sequences that an earlier document already has.

The corpus is seen as a de Bruijn graph: each window of ``size`` words is an
edge from its first words to its last ones, found in some documents at some
places. An edge that several documents share leads back to the least of them.

Consecutive windows with the same minimizer (the least hash of the short word
sequences in them) form a path, and paths are dealt to buckets by minimizer.
So a path that repeats meets its copies in one bucket, where its edges are
compared and consecutive repeated ones compact into one span. A join by
document then brings the spans back to the texts and glues them together.
Minimizers are counted first: the windows of crowded ones, such as a short line
that many documents have among different words, are dealt by their own hash, so
equal windows still meet but no bucket gets all of them.
Edges that repeat within a batch of documents are settled on the spot and never
shuffled, so a passage in a third of all documents costs no task more than
others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^ \t-\r]+")
SIZE = 13
SHORT = 4
BATCH_WORDS = 400_000
BUCKET_BYTES = 8_000_000
KEY_BYTES = 7
SLOTS = 64
CROWDED = 200_000

PATHS = "bucket int, docs binary, marks binary, starts binary, lengths binary, edges binary"
SPANS = "doc long, mark int, span long"
NO_ID = (1 << 63) - 1


def _planes(values: np.ndarray, keep: int = 8) -> bytes:
    """The lowest ``keep`` bytes of integers, byte by byte, so that equal bytes stand together and compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :keep].T.tobytes()


def _joined(planes: bytes, kept: int = 8) -> np.ndarray:
    out = np.zeros((len(planes) // kept, 8), dtype=np.uint8)
    out[:, :kept] = np.frombuffer(planes, np.uint8).reshape(kept, -1).T
    return out.reshape(-1).view("<u8")


def _hash_row(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes."""
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    factor = 0x9E3779B97F4A7C15
    for i in range(size):
        out += hashes[i : i + len(out)] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs that begin where ``breaks`` is true (its first value must be)."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indexes of all runs, one after another."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


def _windows(docs: np.ndarray, texts: list[str | None], size: int) -> tuple[np.ndarray, ...] | None:
    """Place of the document, start, hash and minimizer of every window, and whether a lesser document of the batch has it; ``docs`` must ascend."""
    words = [(t or "").encode().split() for t in texts]
    counts = np.array([len(w) for w in words])
    if not len(counts) or counts.max() < size:
        return None
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for doc in words for w in doc), np.uint64, counts.sum())
    edges = _hash_row(hashes, size)
    short = _hash_row(hashes, SHORT)
    lows, reach = short, 1
    while reach < (within := size - SHORT + 1):
        step = min(reach, within - reach)
        lows = np.minimum(lows[:-step], lows[step:])
        reach += step
    begins = np.cumsum(counts) - counts
    windows = np.maximum(counts - size + 1, 0)
    at = _spread(begins, windows)
    doc = np.repeat(np.arange(len(docs)), windows)
    start = at - begins[doc]
    edges, lows = edges[at], lows[at]

    # documents are in order of their ids, so the first of equal edges names the least document of the batch
    by_edge = np.argsort(edges, kind="stable")
    first, length = _runs(np.append(True, np.diff(edges[by_edge]) != 0))
    least = np.empty(len(edges), dtype=docs.dtype)
    least[by_edge] = np.repeat(docs[doc[by_edge[first]]], length)
    return doc, start, edges, lows, docs[doc] > least


def batch_counts(docs: np.ndarray, texts: list[str | None], size: int, slots: int) -> np.ndarray:
    """Windows of one batch that ``batch_paths`` deals out, by slot of their minimizer."""
    order = np.argsort(docs, kind="stable")
    found = _windows(docs[order], [texts[i] for i in order], size)
    if found is None:
        return np.zeros(slots, dtype=np.int64)
    _, _, _, lows, known = found
    return np.bincount((lows[~known] % np.uint64(slots)).astype(np.int64), minlength=slots)


def batch_paths(docs: np.ndarray, marks: np.ndarray, texts: list[str | None], size: int, buckets: int, turn: int, crowded: np.ndarray) -> pd.DataFrame:
    """Paths of one batch of documents, a row for each bucket; rows without edges hold spans already known to repeat.

    ``crowded`` tells for each slot of minimizers whether its windows are dealt one by one.
    """
    order = np.argsort(docs, kind="stable")
    docs, marks = docs[order], marks[order]
    names = [c.split()[0] for c in PATHS.split(", ")]
    found = _windows(docs, [texts[i] for i in order], size)
    if found is None:
        return pd.DataFrame(columns=names)
    doc, start, edges, lows, known = found
    single = crowded[(lows % np.uint64(len(crowded))).astype(np.int64)]

    def paths(chosen: np.ndarray, by_low: bool) -> tuple[np.ndarray, np.ndarray]:
        i = np.flatnonzero(chosen)
        if not len(i):
            return i, i
        breaks = np.append(True, (np.diff(i) != 1) | (np.diff(doc[i]) != 0) | (by_low & ((np.diff(lows[i]) != 0) | single[i[1:]])))
        run, length = _runs(breaks)
        return i[run], length

    rows = []

    def add(bucket: int, run: np.ndarray, length: np.ndarray, keys: bytes) -> None:
        columns = (docs[doc[run]], marks[doc[run]].astype(np.uint32), start[run], length)
        rows.append((bucket, *map(_planes, columns), keys))

    run, length = paths(known, by_low=False)
    if len(run):
        add(turn % buckets, run, length, b"")
    run, length = paths(~known, by_low=True)
    bucket = (np.where(single[run], edges[run], lows[run]) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    for group in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
        if len(group):
            keys = edges[_spread(run[group], length[group])]
            add(int(bucket[group[0]]), run[group], length[group], _planes(keys, KEY_BYTES))
    return pd.DataFrame(rows, columns=names)


def repeated_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of one bucket whose windows also start in a smaller document; a span is ``start << 32 | windows``."""
    out = []

    def give(docs: np.ndarray, marks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        out.append(
            pd.DataFrame(
                {"doc": docs.astype(np.int64), "mark": marks.astype(np.uint32).view(np.int32), "span": (starts << np.uint64(32) | lengths).astype(np.int64)}
            )
        )

    whole = rows["edges"].map(len) == 0
    for part, known in ((rows[whole], True), (rows[~whole], False)):
        if part.empty:
            continue
        docs, marks, starts, lengths = (np.concatenate([_joined(b) for b in part[c]]) for c in ("docs", "marks", "starts", "lengths"))
        if known:
            give(docs, marks, starts, lengths)
            continue
        edges = np.concatenate([_joined(b, KEY_BYTES) for b in part["edges"]])
        steps = lengths.astype(np.int64)
        path = np.repeat(np.arange(len(docs)), steps)
        doc = docs.astype(np.int64)[path]
        by_edge = np.argsort(edges)
        first, length = _runs(np.append(True, np.diff(edges[by_edge]) != 0))
        least = np.empty(len(edges), dtype=np.int64)
        least[by_edge] = np.repeat(np.minimum.reduceat(doc[by_edge], first), length)
        again = np.flatnonzero(doc > least)
        if not len(again):
            continue
        run, length = _runs(np.append(True, (np.diff(again) != 1) | (np.diff(path[again]) != 0)))
        run = again[run]
        of = path[run]
        within = run - (np.cumsum(steps) - steps)[of]
        give(docs[of], marks[of], starts[of] + within.astype(np.uint64), length.astype(np.uint64))
    return pd.concat(out) if out else pd.DataFrame({"doc": [], "mark": [], "span": []})


def _cut_out(raw: bytes, kept: np.ndarray) -> bytes:
    """A text without the words that are not ``kept``; each takes the white space after it along."""
    starts = [m.start() for m in WORD.finditer(raw)]
    change = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    stretches = [raw[starts[a] : starts[b] if b < len(starts) else len(raw)] for a, b in change.reshape(-1, 2).tolist()]
    return raw[: starts[0]] + b"".join(stretches)


def _without_spans(size: int, text: Column, spans: Column, keep_space: bool) -> Column:
    """n_words, n_removed and kept_text of a text without the words that its spans cover."""

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            raw = (text or "").encode()
            words = raw.split()
            n = left = len(words)
            if found is not None and len(found):
                found = np.asarray(found)
                change = np.zeros(n + 1, dtype=np.int64)
                np.add.at(change, found >> 32, 1)
                np.add.at(change, (found >> 32) + (found & 0xFFFFFFFF) + size - 1, -1)
                kept = np.cumsum(change[:-1]) == 0
                left = int(kept.sum())
                if keep_space:
                    raw = _cut_out(raw, kept)
                else:
                    words = [words[i] for i in np.flatnonzero(kept)]
            out.append((n, n - left, (raw if keep_space else b" ".join(words)).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return cut(text, spans)


def window_paths(keyed: DataFrame, size: int, bucket_bytes: int = BUCKET_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Paths of all documents (_doc, _mark, text), dealt to buckets; minimizers with over ``crowded`` windows are spread over all buckets."""
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, ceil(total / bucket_bytes))
    slots = SLOTS * buckets

    def batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        batch = np.cumsum(frame["text"].str.len().fillna(0).to_numpy()) // (6 * BATCH_WORDS)
        for _, part in frame.groupby(batch):
            yield part

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(slots, dtype=np.int64)
        for frame in frames:
            for part in batches(frame):
                found += batch_counts(part["_doc"].to_numpy(), part["text"].tolist(), size, slots)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"slot": used, "windows": found[used]})

    full = np.zeros(slots, dtype=bool)
    if buckets > 1:
        by_slot = keyed.mapInPandas(counts, "slot long, windows long").groupBy("slot").agg(F.sum("windows").alias("windows"))
        full[[r.slot for r in by_slot.where(F.col("windows") > crowded).collect()]] = True

    def paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        turn = TaskContext.get().partitionId()
        for frame in frames:
            for part in batches(frame):
                turn += 1
                yield batch_paths(part["_doc"].to_numpy(), part["_mark"].to_numpy(), part["text"].tolist(), size, buckets, turn, full)

    return keyed.mapInPandas(paths, PATHS)


def remove_repeated_passages(docs: DataFrame, size: int = SIZE, keep_space: bool = False) -> DataFrame:
    """Adds n_words, n_removed and kept_text to ``docs``.

    A word goes if it lies in a window of ``size`` words whose word sequence
    also starts in a document with a smaller doc_id; windows are judged on the
    input. Words are what stands between ASCII white space, unchanged;
    ``kept_text`` joins the kept ones with one space, or with ``keep_space``
    leaves the white space around them as it is. A null text has no words;
    texts shorter than a window stay whole. Rows with equal doc_id do not
    remove each other's words, and a null doc_id counts as the largest. Input
    columns named like the added ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    keyed = docs.withColumns(
        {
            "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "_mark": F.hash("text"),
        }
    )
    spans = (
        window_paths(keyed.select("_doc", "_mark", "text"), size)
        .groupBy("bucket")
        .applyInPandas(repeated_spans, SPANS)
        .groupBy(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"))
        .agg(F.collect_list("span").alias("_spans"))
    )
    found = keyed.join(spans, ["_doc", "_mark"], "left")
    cut = found.withColumn("_cut", _without_spans(size, F.col("text"), F.col("_spans"), keep_space))
    return cut.select(*docs.columns, "_cut.n_words", "_cut.n_removed", "_cut.kept_text")
