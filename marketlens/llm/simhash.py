"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint of 64 bits is the bitwise majority of the hashes of a text's
word shingles. To find all pairs that differ in few bits, it is cut into three
segments, each read as a word of the binary Golay code (23 bits), whose
spheres of radius 3 fill the space: every word belongs to exactly one code
word. If two fingerprints differ in at most 4 bits, some two segments differ
in at most 2 together, so a word halfway between them is at most one bit from
either. Keys are therefore the code words of two segments, taken as they are
and with any one bit turned: at most eleven for each pair of segments, and two
close fingerprints always share one. A join on the keys finds the candidates
and counts their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.sources.store import reliable_checkpoint

#: generator polynomial of the binary Golay code
GOLAY = 0b110001110101
#: lowest bit and width of each segment
SEGMENTS = ((0, 23), (23, 23), (46, 18))
PAIRS = ((0, 1), (0, 2), (1, 2))
MOST_BITS = 4


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text: lower-case ASCII letters, words between ASCII white space, shingles with repeats."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *np.cumsum([len(w) + 1 for w in words]).tolist()]
    digest = xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 100_000):
        spans = zip(starts[at : min(last, at + 100_000)], starts[at + min(shingle, len(words)) :])
        hashes = np.array([digest(line[a : b - 1], seed) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _remainders() -> np.ndarray:
    """The remainder of each single bit by the generator."""
    out, r = [], 1
    for _ in range(23):
        out.append(r)
        r <<= 1
        r ^= GOLAY if r >> 11 else 0
    return np.array(out)


@cache
def nearby_codewords(width: int) -> np.ndarray:
    """By remainder, the error patterns that lead from a word to its code word and to those of its neighbours.

    A neighbour has one of the lowest ``width`` bits turned. The first pattern
    is the word's own; rows are filled up with it.
    """
    bits = _remainders()
    leader = np.zeros(2048, dtype=np.int64)
    for weight in (1, 2, 3):
        for chosen in combinations(range(23), weight):
            leader[np.bitwise_xor.reduce(bits[list(chosen)])] = sum(1 << i for i in chosen)
    rows = [list(dict.fromkeys([leader[s], *(leader[s ^ bits[i]] ^ (1 << i) for i in range(width))])) for s in range(2048)]
    most = max(map(len, rows))
    return np.array([r + r[:1] * (most - len(r)) for r in rows])


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of signed 64-bit fingerprints: key, row number, and whether it is the fingerprint's own."""
    x = fingerprints.astype(np.int64).view(np.uint64)
    bits = _remainders()
    words = []
    for low, width in SEGMENTS:
        word = ((x >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        rest = np.zeros(len(word), dtype=np.int64)
        for i in range(width):
            rest ^= np.where(word >> i & 1, bits[i], 0)
        words.append(word[:, None] ^ nearby_codewords(width)[rest])
    keys, rows, own = [], [], []
    number = np.arange(len(x))
    for pair, (a, b) in enumerate(PAIRS):
        first, second = words[a], words[b]
        made = [(first[:, 0], second[:, 0], np.full(len(x), True))]
        made += [(first[:, i], second[:, 0], first[:, i] != first[:, 0]) for i in range(1, first.shape[1])]
        made += [(first[:, 0], second[:, i], second[:, i] != second[:, 0]) for i in range(1, second.shape[1])]
        for k, (one, two, is_new) in enumerate(made):
            keys.append(((pair << 46) | (one << 23) | two)[is_new])
            rows.append(number[is_new])
            own.append(np.full(len(rows[-1]), k == 0))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(own)


def _differ(pair: tuple[int, int] | None = None) -> Column:
    """Differing bits of l.fingerprint and r.fingerprint, in all segments or two of them."""
    mask = -1 if pair is None else sum(((1 << SEGMENTS[s][1]) - 1) << SEGMENTS[s][0] for s in pair)
    mask -= (1 << 64) if mask >= 1 << 63 else 0
    return F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")).bitwiseAND(F.lit(mask)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MOST_BITS, crowded: int = 4096) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that connect all which differ in at most ``max_bits`` bits.

    Keys with up to ``crowded`` fingerprints give each close pair once. The
    fingerprints of more crowded keys are tied through the words halfway
    between them instead, so their edges grow with their number and not with
    its square.
    """
    if max_bits not in (0, 2, MOST_BITS):
        raise ValueError("max_bits must be 0, 2 or 4")

    def keys_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = frame["fingerprint"].to_numpy()
            key, row, own = golay_keys(x)
            yield pd.DataFrame({"key": key, "fingerprint": x[row], "own": own})

    keys = fingerprints.select("fingerprint").distinct().mapInPandas(keys_of, "key long, fingerprint long, own boolean")
    keys = reliable_checkpoint(keys)
    full = keys.groupBy("key").count().where(F.col("count") > crowded).select("key")
    cold = keys.join(full, "key", "left_anti")
    pair = F.shiftright("l.key", 46)
    # a pair is taken under the first two segments that agree well enough, and under one key if they are nearly equal
    first = F.when(_differ(PAIRS[0]) <= 2, 0).when(_differ(PAIRS[1]) <= 2, 1).otherwise(2) == pair
    near = F.when(pair == 0, _differ(PAIRS[0])).when(pair == 1, _differ(PAIRS[1])).otherwise(_differ(PAIRS[2]))
    close = cold.alias("l").join(
        cold.alias("r"),
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (_differ() <= max_bits)
        & first
        & ((near == 2) | F.col("l.own")),
    )
    links = close.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    return links.union(_links_through_middles(keys.join(full, "key", "left_semi").select("fingerprint").distinct(), max_bits))


def _links_through_middles(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Ties each fingerprint to the least one with which it shares a word at half the distance from both."""
    near = max_bits // 2
    turned = [0, *(sum(1 << i for i in c) for w in range(1, near + 1) for c in combinations(range(64), w))]
    masks = np.array(turned, dtype=np.uint64).view(np.int64)

    def middles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for x in frame["fingerprint"].to_numpy():
                yield pd.DataFrame({"middle": x ^ masks, "fingerprint": x})

    around = fingerprints.mapInPandas(middles, "middle long, fingerprint long")
    least = around.groupBy("middle").agg(F.min("fingerprint").alias("a"))
    tied = around.join(least, "middle").where("a <> fingerprint")
    return tied.select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, text_hash (of the text, to tell rows
    with one id apart), fingerprint, root (a fingerprint that names the group,
    whatever its ids are) and component_id, the least doc_id of the group. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. A null doc_id never names a group; one without any id has a null
    component_id. An empty table gives no rows; other columns are ignored.
    """
    marked = reliable_checkpoint(
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            fingerprint_column(F.col("text"), shingle).alias("fingerprint"),
        )
    )
    roots = connected_components(fingerprint_links(marked, max_bits)).withColumnRenamed("node", "fingerprint")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(roots, "fingerprint", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(firsts.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )
