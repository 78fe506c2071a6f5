"""Periodic runs, prefix-hash fingerprints and vector codes against brute force, with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fingerprints, periodic_runs, vector_codes


def _runs(words):
    """All maximal stretches with at least four copies of their smallest period and six words."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        t = 0
        while t < n - q:
            s = t
            while t < n - q and words[t] == words[t + q]:
                t += 1
            length = t - s + q
            smaller = any(all(words[x] == words[x + p] for x in range(s, s + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                out.append((s, length, q))
            t += t == s
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    r = random.Random(6)
    texts = [None, "", " \n\t ", "one", "no\x85break " * 6, "x " * 3000, "a b c d e f g h i j " * 4, "a b a b a b a b a b a a a a a a a"]
    for _ in range(400):
        words = [r.choice("abc") for _ in range(r.randint(0, 30))]
        if words and r.random() < 0.7:
            at, period = r.randrange(len(words)), r.randint(1, 6)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words * 2)] if at + period < len(words) else words
        texts.append(r.choice([" ", "  ", "\n"]).join(words))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[7]])], "doc_id long, text string, starts string")
    found = df.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("r")).collect()
    assert len(found) == len(texts) + 1
    hits = 0
    for row in found:
        words = [w.decode() for w in ([*texts, texts[7]][row.doc_id] or "").encode().split()]
        want = _runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        hits += bool(want)
        assert list(zip(row.r.starts, row.r.lengths, row.r.periods)) == want
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert row.r.n_words == len(words)
        assert row.r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert hits > 50
    assert df.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def test_common_extension_equals_comparing_characters():
    r = random.Random(3)
    for _ in range(500):
        one, other = ("".join(r.choice("ab") for _ in range(r.randint(0, 40))) for _ in range(2))
        i, j = r.randint(0, len(one)), r.randint(0, len(other))
        n = 0
        while i + n < len(one) and j + n < len(other) and one[i + n] == other[j + n]:
            n += 1
        assert fingerprints.PrefixHashes(one).common_extension(i, fingerprints.PrefixHashes(other), j) == n


def test_fingerprints_show_shared_ends(spark):
    r = random.Random(5)
    text = "".join(r.choice("abcdefgh é😀\n") for _ in range(4000))
    pairs = [
        (text, text, 1.0, 1.0),
        (text, text[:3000] + "z" * 1000, 0.6, 0.76),
        (text, "z" * 1000 + text[1000:], 0.6, 0.76),
        (text, text[:2000] + "z" + text[2000:], 0.8, 1.0),
        (text, text[:3999] + "\x00", 0.8, 0.99999),
        (text, text[::-1], 0.0, 0.01),
        (None, "", 1.0, 1.0),
        ("", text, 0.0, 0.0),
        ("a", "b", 0.0, 0.0),
        ("abcd", "abce", 0.75, 0.75),
        ("aaaa", "aaa", 0.75, 0.75),
        (text * 400, text * 400 + "!", 0.8, 0.99999999),
    ]
    df = spark.createDataFrame([(i, a, b, "x") for i, (a, b, _, _) in enumerate(pairs)], "id long, a string, b string, fingerprint string")
    made = df.select("id", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    rows = made.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).orderBy("id").collect()
    for row, (a, b, low, high) in zip(rows, pairs):
        assert low <= row.near <= high, row.id
        assert (row.a == row.b) == ((a or "") == (b or ""))
    assert len({row.a for row in rows[:6]}) == 1
    assert df.limit(0).select(fingerprints.fingerprint(F.col("a"))).count() == 0
    nothing = spark.createDataFrame([(None, rows[0].a)], "a string, b string")
    assert nothing.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] is None


@pytest.mark.parametrize("n,dims,spread", [(1, 1, 5), (3, 2, 4), (70, 2, 10), (256, 16, 400), (200, 3, 1 << 25), (256, 4, 3)])
def test_nearest_entries_are_exact(n, dims, spread):
    r = np.random.default_rng(1)
    entries, points = r.integers(-spread, spread, (n, dims)), r.integers(-spread, spread, (500, dims))
    entry, far = vector_codes.Codebook(entries).nearest(points)
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()


def test_vector_codes_equal_plain_k_means(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in r.normal(size=(700, 8)).astype("float32")]
    odd = [(900, None), (901, [0.1] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, vectors[3]), (5, vectors[5])]
    rows = [(i, v, "x", None if i % 3 else 1) for i, v in [*enumerate(vectors), *odd]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, label int").repartition(5)
    books = vector_codes.learn_codebooks(df, rounds=2)
    got = sorted(map(tuple, vector_codes.encode_vectors(df, books).select("vec_id", "code", "error").collect()))

    kept = sorted([*enumerate(vectors), (5, vectors[5]), (905, vectors[3])])
    points = np.floor(1024 * np.array([v for _, v in kept])).astype(int).reshape(len(kept), 4, 2)
    want = [points[:256, p].copy() for p in range(4)]
    far = lambda p: ((points[:, p][:, None] - want[p][None]) ** 2).sum(axis=2)
    for _ in range(2):
        for p in range(4):
            entry = far(p).argmin(axis=1)
            for e in set(entry.tolist()):
                want[p][e] = points[entry == e, p].sum(axis=0) // (entry == e).sum()
    assert all((a == b).all() for a, b in zip(books, want))
    codes = np.stack([far(p).argmin(axis=1) for p in range(4)], axis=1)
    error = sum(far(p).min(axis=1) for p in range(4))
    assert got == sorted((i, bytes(c).hex(), int(e)) for (i, _), c, e in zip(kept, codes.tolist(), error))


def test_vector_codes_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0], "a"), (None, [1.0, 2.0, 3.0, 4.5], None)], "vec_id long, embedding array<double>, label string")
    books = vector_codes.learn_codebooks(df)
    assert [len(b) for b in books] == [2] * 4
    assert {(r.vec_id, r.error, r.label) for r in vector_codes.encode_vectors(df, books).collect()} == {(1, 0, "a"), (None, 0, None)}
    none = df.limit(0)
    assert vector_codes.learn_codebooks(none) == []
    assert vector_codes.encode_vectors(none, []).count() == 0
