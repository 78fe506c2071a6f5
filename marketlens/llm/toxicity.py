"""Toxicity of documents by their nearest labelled examples.

Examples and texts become TF-IDF vectors over all words and word beginnings
that occur in the examples. Terms that one class uses more often than the other
weigh more, by the chi-square statistic of term and class, but none is left out,
so a text close to an example finds it whatever its words are. The examples
with the highest cosine vote on a new text. The largest weight of every common
term in a block of examples bounds the cosines there; blocks that cannot reach
the current nearest are skipped, so the neighbours are exact. Votes are weighted
by nearness and by how common each class really is, and drawn towards the rate
of toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint

WORD = re.compile(r"[^\W\d_]+")
HEADS = (3, 4, 5)
BLOCK = 64
COMMON = 2048
BATCH = 128
REMEMBER = 200_000


def terms_of(text: str | None) -> list[str]:
    """The words of a text (ending in a full stop) and their beginnings, as often as they occur."""
    words = WORD.findall((text or "").lower())
    terms = [w + "." for w in words]
    for k in HEADS:
        words = [w for w in words if len(w) > k]
        terms += [w[:k] for w in words]
    return terms


class Beginnings(dict):
    """The number of the longest known beginning of a word by the word's first letters, -1 for none.

    Up to ``REMEMBER`` answers are kept, since most words start like earlier ones.
    """

    def __init__(self, heads: dict[str, int]):
        super().__init__()
        self.heads = heads

    def __missing__(self, start: str) -> int:
        head = start[:-1]
        while len(head) >= HEADS[0] and head not in self.heads:
            head = head[:-1]
        if len(self) >= REMEMBER:
            self.clear()
        found = self[start] = self.heads.get(head, -1)
        return found


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples.

    ``found`` has the terms of every example and how often it has them. The postings of the most
    common terms are stored as full rows, those of the others as lists.
    """

    def __init__(self, terms: list[str], ids: list[int], toxic: list[bool], found: list[tuple[np.ndarray, np.ndarray]], weights: tuple[float, float], k: int):
        self.k = k
        self.words = {t[:-1]: i for i, t in enumerate(terms) if t.endswith(".")}
        # a beginning leads to itself and to its own beginnings, so a word needs one look-up for all of them
        places = {t: i for i, t in enumerate(terms) if not t.endswith(".")}
        self.heads = {t: i for i, t in enumerate(places)}
        self.chains = np.array([[places.get(t[:k], -1) if k <= len(t) else -1 for k in HEADS] for t in places] + [[-1] * len(HEADS)], dtype=np.int32)
        example = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
        term, count = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int32)]) for i in (0, 1))
        labels = np.array(toxic, dtype=bool)
        length = np.bincount(term, minlength=len(terms))
        in_toxic = np.bincount(term[labels[example]], minlength=len(terms))
        self.term_weight = self._term_weights(length - in_toxic, in_toxic, int((~labels).sum()), int(labels.sum()))
        weight = ((1 + np.log(count)) * self.term_weight[term]).astype(np.float32)
        weight /= np.sqrt(np.bincount(example, weight**2, len(labels)))[example]
        class_weight = np.where(labels, weights[1], weights[0])
        votes = class_weight * labels
        silent = np.bincount(example, minlength=len(labels)) == 0
        self.silent_rate = float((votes[silent].sum() + votes.sum() / max(1, len(votes))) / (class_weight[silent].sum() + class_weight.mean())) if len(votes) else 0.0
        # examples with the same leading term share blocks, which keeps the bounds tight
        most = np.zeros(len(labels), dtype=np.float32)
        np.maximum.at(most, example, weight)
        leading = np.flatnonzero(weight == most[example])
        lead = np.full(len(labels), -1)
        lead[example[leading]] = term[leading]
        order = np.argsort(lead, kind="stable")[silent.sum() :]
        self.ids = np.array(ids, dtype=np.int64)[order]
        self.toxic = labels[order].astype(float)
        self.weight = class_weight[order]
        self.blocks = -(-len(order) // BLOCK)
        place = np.zeros(len(labels), dtype=np.int32)
        place[order] = np.arange(len(order))
        by_term = np.argsort(term, kind="stable")
        self.length = length
        self.places, self.weights = place[example[by_term]], weight[by_term]

    @staticmethod
    def _term_weights(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
        """IDF times the root of one plus the chi-square statistic of term and class."""
        n, both = n_clean + n_toxic, clean + toxic
        idf = np.log((n + 1) / (both + 1)) + 1
        if not n_clean or not n_toxic:
            return idf
        share = both / n
        spread = np.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic))
        z = (toxic / n_toxic - clean / n_clean) / np.maximum(spread, 1e-9)
        return idf * np.sqrt(1 + z * z)

    @cached_property
    def beginnings(self) -> Beginnings:
        """Filled where the index is used, so that it travels without them."""
        return Beginnings(self.heads)

    @cached_property
    def postings(self) -> tuple[np.ndarray, ...]:
        """Row of each common term, the full rows by block and their largest weights; start, length, places and weights of the other terms' lists.

        Made where the index is used, so that it travels without them.
        """
        first = np.cumsum(self.length) - self.length
        common = np.argsort(-self.length, kind="stable")[:COMMON]
        row = np.full(len(self.length), -1, dtype=np.int32)
        row[common] = np.arange(len(common))
        full = np.zeros((self.blocks, len(common), BLOCK), dtype=np.float32)
        for i, t in enumerate(common):
            of = slice(first[t], first[t] + self.length[t])
            full[self.places[of] // BLOCK, i, self.places[of] % BLOCK] = self.weights[of]
        return row, full, full.max(axis=2).T.copy(), first, np.where(row < 0, self.length, 0), self.places, self.weights

    def _unit(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = (1 + np.log(counts)) * self.term_weight[terms]
        return terms, w / np.linalg.norm(w) if len(w) else w

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and TF-IDF weights of unit length."""
        t = np.array(sorted(counts), dtype=np.int64)
        return self._unit(t, np.array([counts[i] for i in t.tolist()], dtype=np.int64))

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The vector of a text over the terms that examples have."""
        words = WORD.findall((text or "").lower())
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        heads = np.fromiter(map(self.beginnings.__getitem__, [w[: HEADS[-1] + 1] for w in words]), np.int32, len(words))
        terms = np.concatenate([known, self.chains[heads].ravel()])
        terms = np.sort(terms[terms >= 0])
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, dtype=np.int64)
        return self._unit(terms[first], np.diff(np.append(first, len(terms))))

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples, nearest first."""
        return self.nearest_of([(terms, weights)])[0]

    def nearest_of(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several vectors, which share the reading of a block."""
        rows, full, most, first, lengths, places_of, weights_of = self.postings
        common = np.zeros((len(vectors), len(most)), dtype=np.float32)
        rest = np.zeros((len(vectors), self.blocks * BLOCK), dtype=np.float32)
        for i, (t, w) in enumerate(vectors):
            row = rows[t]
            common[i, row[row >= 0]] = w[row >= 0]
            length = lengths[t]
            at = np.repeat(first[t] - np.cumsum(length) + length, length)
            at += np.arange(len(at))
            rest[i] = np.bincount(places_of[at], weights_of[at] * np.repeat(w, length), rest.shape[1])
        rest = rest.reshape(len(vectors), self.blocks, BLOCK)
        # the margin covers what rounding takes from a bound
        bounds = common @ most + rest.max(axis=2) + 1e-5
        cosines = np.zeros_like(rest)
        least = np.zeros(len(vectors), dtype=np.float32)
        order, done = np.argsort(-bounds.sum(axis=0), kind="stable"), 0
        while done < self.blocks:
            for b in order[done : 2 * done + 4]:
                open_ = np.flatnonzero(bounds[:, b] > least)
                if len(open_):
                    of = common if len(open_) == len(common) else common[open_]
                    cosines[open_, b] = np.round(of @ full[b] + rest[open_, b], 6)
            done = 2 * done + 4
            seen = cosines[:, order[:done]].reshape(len(vectors), -1)
            if self.k < seen.shape[1]:
                least = np.partition(seen, -self.k, axis=1)[:, -self.k]
        out = []
        for found, limit in zip(cosines.reshape(len(vectors), -1), least):
            places = np.flatnonzero((found >= limit) & (found > 0))
            places = places[np.lexsort((places, -found[places]))[: self.k]]
            out.append((places, found[places].astype(float)))
        return out

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[int]]]:
        """Chance that each text is toxic, and the examples that say so."""
        out = []
        for i in range(0, len(texts), BATCH):
            vectors = [self.read(t) for t in texts[i : i + BATCH]]
            if not self.blocks:
                out += [(self.silent_rate, [])] * len(vectors)
                continue
            doubt = float(np.mean(self.weight))
            for places, cosines in self.nearest_of(vectors):
                votes = self.weight[places] / (1.05 - np.minimum(cosines, 1.0))
                score = (votes @ self.toxic[places] + doubt * self.silent_rate) / (votes.sum() + doubt)
                out.append((float(score), self.ids[places[:5]].tolist()))
        return out


def fit_examples(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, k: int = 15
) -> ExampleIndex:
    """Fits an index on at most ``per_class`` toxic and as many clean examples, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are left
    out, and an id with several labels is toxic if one says so. Without
    examples of both classes every text gets the rate of toxic labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    by_hash = F.xxhash64(F.lit("example"), "doc_id")
    chosen = known.where("toxic").orderBy(by_hash).limit(per_class).union(known.where("not toxic").orderBy(by_hash).limit(per_class))
    examples = reliable_checkpoint(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))
    taken = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = taken.get(True, 0), taken.get(False, 0)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # the terms of only a few examples are Python strings at a time
            for i in range(0, len(frame), BATCH):
                part = frame[i : i + BATCH]
                found = [Counter(terms_of(text)) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "toxic": part["toxic"], "terms": [" ".join(c) for c in found], "counts": [np.fromiter(c.values(), "<i4", len(c)).tobytes() for c in found]})

    rows = examples.mapInPandas(counted, "doc_id long, toxic boolean, terms string, counts binary").orderBy("doc_id")
    places: dict[str, int] = {}
    ids, is_toxic, found = [], [], []
    # the driver keeps numbers: the terms of one part of the examples at a time come as text
    for r in rows.toLocalIterator():
        terms = r.terms.split() if toxic and clean else []
        ids.append(r.doc_id)
        is_toxic.append(r.toxic)
        found.append((np.array([places.setdefault(t, len(places)) for t in terms], dtype=np.int32), np.frombuffer(r.counts, "<i4")[: len(terms)]))
    weights = (sizes.get(False, 0) / max(1, clean), sizes.get(True, 0) / max(1, toxic))
    return ExampleIndex(list(places), ids, is_toxic, found, weights, k)


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """``score`` (0 to 1) and ``evidence`` (doc_ids of the nearest examples) of a whole text.

    Null and empty texts, and texts that share no term with any example, get
    the rate of toxic examples among those without a term.
    """
    # a worker reads the index once for all its tasks
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<long>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # only a few texts are Python strings at a time
            found = [x for i in range(0, len(texts), BATCH) for x in shared.value.scores(texts[i : i + BATCH].to_pylist())]
            score, evidence = pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([score, evidence], ["score", "evidence"])

    return judge(text)
