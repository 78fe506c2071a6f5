"""Language of documents by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; each
keeps its strongest answer in a window, and a softmax turns these into
languages. A filter over bytes is a sum of table rows, so a whole text is read
with two look-ups a byte, one for each pair of bytes. The windows of a text
vote by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
CHUNK = 1 << 18


def windows_of(texts: list[str | None], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in windows, the text each window belongs to, and its bytes of text.

    Every text is filled up with zeros to whole windows, with three of them at least.
    """
    raw = [(t or "").encode() for t in texts]
    counts = np.array([(len(b) + 3) // length + 1 for b in raw], dtype=np.int64)
    line = b"".join(b.ljust(n * length, b"\0") for b, n in zip(raw, counts.tolist()))
    of = np.repeat(np.arange(len(raw)), counts)
    within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = np.array([len(b) for b in raw], dtype=np.int64)
    return np.frombuffer(line, np.uint8), of, np.clip(sizes[of] - within * length, 0, length)


class ByteNetwork:
    """Filter tables by width (offset, byte, filter) and the output layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def fit(self, windows: np.ndarray, target: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02, seed: int = 7) -> None:
        """Trains on windows of bytes (rows) by Adam; gradients pass through the strongest place of each filter."""
        random = np.random.default_rng(seed)
        weights = [*self.tables, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        filters = np.arange(FILTERS)
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            x, rows = windows[chosen], np.arange(batch)
            strongest, found = [], []
            for w, table in zip(WIDTHS, self.tables):
                answer = sum(table[j][x[:, j : x.shape[1] - w + 1 + j]] for j in range(w))
                strongest.append(answer.argmax(axis=1))
                found.append(np.take_along_axis(answer, strongest[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(found, axis=1)
            hidden = np.append(np.tanh(raw), np.ones((batch, 1), np.float32), axis=1)
            error = softmax(hidden @ self.out)
            error[rows, target[chosen]] -= 1
            error /= batch
            back = (error @ self.out[:-1].T) * (1 - np.tanh(raw) ** 2)
            slopes = [np.zeros_like(t) for t in self.tables] + [hidden.T @ error]
            for i, w in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(w):
                    np.add.at(slopes[i][j], (x[rows[:, None], strongest[i] + j], filters), part)
            for value, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters' answers to a pair of bytes at their start, and to the pair after it."""
        one, two = np.arange(65536) & 255, np.arange(65536) >> 8
        zero = np.zeros((65536, FILTERS), np.float32)
        narrow, middle, wide = self.tables
        start = [t[0][one] + t[1][two] for t in self.tables]
        return np.concatenate(start, axis=1), np.concatenate([zero, middle[2][one], wide[2][one] + wide[3][two]], axis=1)

    def chances(self, texts: list[str | None], pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Chance of each language for each text."""
        line, of, sizes = windows_of(texts)
        both = np.append(line, np.zeros(3, np.uint8)).astype(np.uint16)
        both = both[:-1] | both[1:] << np.uint16(8)
        found = np.empty((len(of), len(WIDTHS) * FILTERS), np.float32)
        for at in range(0, len(line), CHUNK):
            n = min(CHUNK, len(line) - at)
            answer = pairs[0].take(both[at : at + n], axis=0)
            answer += pairs[1].take(both[at + 2 : at + 2 + n], axis=0)
            found[at // WINDOW : (at + n) // WINDOW] = answer.reshape(-1, WINDOW, answer.shape[1]).max(axis=1)
        votes = np.tanh(found) @ self.out[:-1] + self.out[-1]
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, of, votes * (sizes / WINDOW)[:, None])
        read = np.bincount(of, sizes / WINDOW, minlength=len(texts))
        return softmax(total / np.maximum(read, 1e-9)[:, None])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_network(labelled: DataFrame, per_language: int = 1000) -> ByteNetwork:
    """Trains on at most ``per_language`` texts (text, lang, doc_id) of each language, chosen by a hash of their ids.

    Null languages and texts are left out. At most 2,000 characters of a
    training text leave the executors; predictions read whole texts. Without
    any labelled text the network knows no language and every text is ``und``.
    """
    usable = labelled.where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("language"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= per_language)
    chosen = F.broadcast(chosen.drop("_n").distinct())
    rows = usable.join(chosen, ["doc_id", "lang"]).select("doc_id", "lang", F.substring("text", 1, 2000).alias("text"))
    rows = rows.orderBy("doc_id", "lang", "text").collect()
    names = sorted({r.lang for r in rows})
    texts, target = [r.text for r in rows], [names.index(r.lang) for r in rows]
    network = ByteNetwork(names)
    if len(names) > 1:
        line, of, sizes = windows_of(texts)
        full = sizes >= 16
        network.fit(line.reshape(-1, WINDOW)[full], np.array(target)[of[full]])
    return network


def language(text: Column, network: ByteNetwork) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text; ``und`` with score 0 for null or a text without a letter."""

    @F.pandas_udf("lang string, score double")
    def name(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = network.pair_tables() if network.languages else None
        for batch in texts:
            out = pd.DataFrame({"lang": ["und"] * len(batch), "score": 0.0})
            spoken = [i for i, t in enumerate(batch) if t and any(map(str.isalpha, t))]
            size = np.cumsum([len(batch.iloc[i]) for i in spoken]) // 4_000_000
            for part in np.unique(size) if pairs else []:
                at = [i for i, s in zip(spoken, size) if s == part]
                chances = network.chances([batch.iloc[i] for i in at], pairs)
                out.loc[at, "lang"] = [network.languages[i] for i in chances.argmax(axis=1)]
                out.loc[at, "score"] = chances.max(axis=1)
            yield out

    return name(text)
