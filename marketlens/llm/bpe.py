"""Byte-pair encoding with a segment tree, and decoding.

The leaves of the tree hold the merge rank of each symbol with its right
neighbour, and every inner node the least rank below it, so the root names
the leftmost pair of lowest rank. A merge changes three leaves, each put right
on its way to the root, until no pair can merge. Words of similar length have
trees of one shape, so NumPy advances thousands of them together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.pieces import PieceEncoder, byte_signs, check_byte_level

#: Unicode white space, as byte-level tokenizers split at it
SPACE = r"\t-\r \x85\xa0  -     　"
#: the split pattern of byte-level tokenizers: contractions, letters, digits, other signs, white space
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+".replace("SPACE", SPACE)
)
NO_PAIR = 1 << 62
TREE_CELLS = 1 << 16
ROWS = 1000


class BytePairs:
    """Merges of a byte-level tokenizer file, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = check_byte_level(spec)
        vocab = spec["model"]["vocab"]
        signs = byte_signs()
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.array([vocab[signs[b]] for b in range(256)])
        #: stands where no symbol is (any more); no pair holds it
        self.gone = max(vocab.values()) + 1
        pairs: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pairs.setdefault(self._key(vocab[a], vocab[b]), (rank, vocab[a + b]))
        self.pairs = np.array([*sorted(pairs), NO_PAIR])
        self.ranks = np.array([*(pairs[k][0] << 32 for k in sorted(pairs)), NO_PAIR])
        self.made = np.zeros(len(spec["model"]["merges"]), dtype=np.int64)
        for rank, made in pairs.values():
            self.made[rank] = made

    def _key(self, left, right):
        return left * (self.gone + 1) + right

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of pairs in one number, so that the least is the leftmost of lowest rank."""
        key = self._key(left, right)
        found = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[found] == key, self.ranks[found] | at, NO_PAIR)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words of similar length: a row of the arrays is a word, and each pass merges one pair in every row."""
        n = np.array([len(w) for w in words])[:, None]
        width = int(n.max())
        size = 1 << width.bit_length()
        places = np.arange(width + 1)
        ids = np.full((len(words), width + 1), self.gone)
        ids[places < n] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(places + 1, n)
        before = np.tile(places - 1, (len(words), 1))
        before[:, 0] = width
        tree = np.full((len(words), 2 * size), NO_PAIR)
        tree[:, size : size + width] = self._leaves(ids[:, :-1], ids[:, 1:], places[:-1])
        half = size
        while half > 1:
            tree[:, half // 2 : half] = tree[:, half : 2 * half].reshape(len(words), -1, 2).min(axis=2)
            half //= 2

        row = np.arange(len(words))
        while len(row := row[tree[row, 1] != NO_PAIR]):
            top = tree[row, 1]
            i = top & 0xFFFFFFFF
            j = after[row, i]
            k = after[row, j]
            ids[row, i] = self.made[top >> 32]
            ids[row, j] = self.gone
            after[row, i] = k
            before[row, k] = i
            h = before[row, i]
            tree[row, size + j] = NO_PAIR
            tree[row, size + i] = self._leaves(ids[row, i], ids[row, k], i)
            tree[row, size + h] = self._leaves(ids[row, h], ids[row, i], h)
            nodes = size + np.stack([h, i, j])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
        left = ids != self.gone
        ends = np.cumsum(left.sum(axis=1)).tolist()
        flat = ids[left].tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; added tokens in them are taken as one token each."""
        cut = [self._words(t) for t in texts]
        met = {w: w.encode() for w in set(chain.from_iterable(cut)) if w not in self.special_ids}
        known = {w: [i] for w, i in self.special_ids.items()}
        by_length = sorted(met, key=lambda w: len(met[w]))
        for _, group in groupby(by_length, key=lambda w: len(met[w]).bit_length()):
            alike = list(group)
            # trees of one pass fit in a processor's cache
            step = max(1, TREE_CELLS // len(met[alike[-1]]))
            for a in range(0, len(alike), step):
                part = alike[a : a + step]
                known.update(zip(part, self.merge([met[w] for w in part])))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in cut]

    def _words(self, text: str) -> list[str]:
        if not (self.special_split and self.special_split.search(text)):
            return WORDS.findall(text)
        parts = self.special_split.split(text)
        return [w for p in parts for w in ([p] if p in self.special_ids else WORDS.findall(p))]


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One table of merges per worker and tokenizer file."""
    table = BytePairs(path)
    return PieceEncoder(table.encode, table.special, remember=1_000_000)


@cache
def spellings(path: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    of_sign = {s: b for b, s in byte_signs().items()}
    vocab = spec["model"]["vocab"].items()
    return {i: bytes(map(of_sign.__getitem__, t)) for t, i in vocab if i not in special} | special


def spell(ids: np.ndarray, spelled: dict[int, bytes]) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement signs."""
    return b"".join(map(spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_text(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of each whole text; none for a null or empty text."""

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(tokenizer)
        for batch in texts:
            yield pd.Series([np.frombuffer(ids, "<i4") for ids in encoder.encode(batch)])

    return encode(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text that token ids spell, special tokens included; empty for null or no ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = spellings(tokenizer)
        for batch in batches:
            yield pd.Series(["" if ids is None else spell(ids, spelled) for ids in batch])

    return decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, token ids and the text they spell of every row of ``docs``.

    One worker does both for a few rows at a time, so neither all ids nor all
    texts of a batch stand in memory. A null or empty text has no ids.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spelled = piece_encoder(tokenizer), spellings(tokenizer)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                ids = [np.frombuffer(b, "<i4") for b in encoder.encode(part["text"].to_pylist())]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = pa.array([spell(i, spelled) for i in ids], pa.string())
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, decoded], names=["doc_id", "ids", "decoded"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {key}, ids array<int>, decoded string")
