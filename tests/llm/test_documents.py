"""Document operators against brute force, the tokenizers library and exact round trips, with odd rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import bpe, packing, pieces, quality, sharding, simhash, substrings, token_files
from marketlens.llm.components import connected_components
from marketlens.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, n_words string, shard string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, white space of all kinds, long and empty ones."""
    r = random.Random(4)
    words = ["alpha", "Beta,", "gamma.", "d'été", "42", "été", "#x", "the", "of", "don't", "😀", "straße"]
    passage = [r.choice(words) + str(i) for i in range(20)]
    out = [" ".join(r.choice(words) for _ in range(r.randint(0, 60))) for _ in range(60)]
    out += [" ".join(passage), "start " + " ".join(passage[2:18]) + "\n\n end", "  ".join(passage) + " \n", out[5], out[5] + " x"]
    out += ["", None, "   ", "\x85  a", "<|endoftext|> b\n\n\nc", "word " * 5000, "a" * 3000]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, a repeated row, and columns whose names clash with results."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_repeated_passages_equal_brute_force(docs, texts):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for row in substrings.remove_repeated_passages(docs).collect():
        w, gone = words[row.doc_id], set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < row.doc_id:
                gone.update(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def test_a_common_line_among_different_words_is_spread(spark):
    line = "all rights reserved by the author of this page and its".split()
    rows = [(i, i, " ".join([f"a{i}x{k}" for k in range(6)] + line + [f"b{i}x{k}" for k in range(6)])) for i in range(600)]
    keyed = spark.createDataFrame(rows, "_doc long, _mark int, text string")
    paths = substrings.window_paths(keyed, 13, bucket_bytes=4000, crowded=200).toPandas()
    windows = paths["edges"].map(len).groupby(paths["bucket"]).sum() // substrings.KEY_BYTES
    assert windows.sum() == 600 * 11
    assert windows.max() < 0.1 * windows.sum()


def test_repeats_meet_when_every_minimizer_is_crowded(docs, monkeypatch):
    want = sorted(map(str, substrings.remove_repeated_passages(docs).collect()))
    dealt = substrings.window_paths
    monkeypatch.setattr(substrings, "window_paths", lambda keyed, size: dealt(keyed, size, bucket_bytes=2000, crowded=0))
    assert sorted(map(str, substrings.remove_repeated_passages(docs).collect())) == want


def _least_reachable(fingerprints):
    left, out = dict(fingerprints), {}
    for start in sorted(fingerprints):
        if start in left:
            queue = [left.pop(start)]
            out[start] = start
            while queue:
                x = queue.pop()
                for i in [i for i, y in left.items() if ((x ^ y) & (2**64 - 1)).bit_count() <= 4]:
                    out[i] = start
                    queue.append(left.pop(i))
    return out


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs, shingle=4).collect()
    want = _least_reachable({r.doc_id: r.fingerprint for r in rows})
    assert len(rows) == docs.count() and all(r.component_id == want[r.doc_id] for r in rows)


def test_unrelated_documents_stay_when_ids_are_missing_or_repeated(spark):
    r = random.Random(8)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(40)) for _ in range(6)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(9, texts[4]), (None, texts[0]), (3, texts[1])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(row.text for row in left) == sorted(texts)
    assert {row.doc_id for row in left if row.text in (texts[1], texts[4])} == {3, 7}


@pytest.mark.parametrize("crowded", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, crowded):
    r = random.Random(2)
    prints = [r.getrandbits(64) for _ in range(60)]
    for _ in range(120):
        x = r.choice(prints)
        for bit in r.sample(range(64), r.randint(1, 5)):
            x ^= 1 << bit
        prints.append(x)
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in prints})
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(df, crowded=crowded)).collect()}
    want = _least_reachable({x: x for x in signed})
    assert all(roots.get(x, x) == want[x] for x in signed)


def test_token_files_round_trip(spark, docs, ids, tokenizer, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer, end_id=2, segment_ids=500)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("start").collect():
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id] + [2]
        start += row.n_tokens
    assert start == sum(len(ids[r.doc_id]) + 1 for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5, 5, 900], list(range(0, 9000, 7))])
def test_elias_fano(values):
    code = EliasFano.of(np.array(values))
    assert code.values().tolist() == values if values else code.count == 0
    assert [code.select(i) for i in range(len(values))] == values


def test_bpe_equals_the_library_and_decodes(docs, texts, ids, tokenizer):
    coded = docs.select("doc_id", bpe.encode_text(F.col("text"), tokenizer).alias("ids"))
    for row in coded.withColumn("back", bpe.decode_ids(F.col("ids"), tokenizer)).collect():
        assert row.ids == ids[row.doc_id]
        assert row.back == (texts[row.doc_id] or "")
    for row in bpe.encode_and_decode(docs, tokenizer).collect():
        assert (row.ids, row.decoded) == (ids[row.doc_id], texts[row.doc_id] or "")


def test_bpe_of_uneven_texts(tokenizer):
    # made up for the test: white space of every kind, an added token, words far longer than usual
    odd = ["", " ", "a", "\n\n a  b", "<|endoftext|>x<|endoftext|>", "don't we'll", "ab" * 3000, "é" * 50 + " " * 40 + "x", "a\x00b\x85c"]
    library = Tokenizer.from_file(tokenizer)
    expected = [library.encode(t, add_special_tokens=False).ids for t in odd]
    assert bpe.BytePairs(tokenizer).encode(odd) == expected
    assert [np.frombuffer(i, "<u4").tolist() for i in bpe.piece_encoder(tokenizer).encode(odd)] == expected


def test_pieces_have_the_ids_of_the_whole_text(tokenizer):
    # made up for the test: letters of several scripts, signs before, within and after words
    odd = [" Straße élan ǆ ʯ Ѐзык ҁ҂ δέλτα 漢字 ª", "it's 'tis dogs' a'' x'\"s (one) two)) #3## ²! é́ ×a÷", "word\nWord word### word) <|endoftext|>word"]
    library = Tokenizer.from_file(tokenizer)
    expected = [library.encode(t, add_special_tokens=False).ids for t in odd]
    assert [np.frombuffer(i, "<u4").tolist() for i in pieces.library_encoder(tokenizer).encode(odd)] == expected


def test_a_word_is_encoded_once_whatever_signs_follow(tokenizer):
    encoder = pieces.library_encoder(tokenizer)
    encode_many, asked = encoder.encode_many, []
    encoder.encode_many = lambda texts: encode_many(asked.extend(texts) or texts)
    list(encoder.encode(["a word word, word### word) (word"]))
    assert [t for t in asked if t.startswith(" word")] == [" word"]


def test_a_word_is_asked_once_in_a_few_million_characters():
    asked = []

    def encode_many(texts):
        asked.extend(texts)
        return [[len(t)] for t in texts]

    between = "x" + " y" * 300_000
    encoder = pieces.PieceEncoder(encode_many, remember=2)
    list(encoder.encode([between + " word", between, between, between, "x word"]))
    assert asked.count(" word") == 1


def test_packing_hands_on_sequences_before_a_batch_ends(tokenizer):
    text = "one two three four " * 40
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": [text] * 3000})
    out = list(packing.pack_batches([batch], pieces.library_encoder(tokenizer), 0, 64, 5))
    # a batch of the result has what was finished and, when the open ones are laid together, those
    assert max(len(b["sequence_id"].unique()) for b in out) <= packing.MOST_CLOSED + packing.MOST_OPEN
    assert sorted({i for b in out for i in b["sequence_id"].to_pylist()})[:2] == [5, 6]
    assert {i for b in out for i in b["doc_id"].to_pylist()} == set(range(3000))


def test_packing_keeps_every_id_once(docs, ids, tokenizer):
    sequences = defaultdict(list)
    found = 0
    for row in packing.pack_documents(docs, tokenizer, end_id=0, capacity=64).collect():
        sequences[row.sequence_id].append(row)
        piece = np.frombuffer(row.ids, "<u4").tolist()
        assert piece == (ids[row.doc_id] + [0])[row.start : row.start + row.length]
        found += row.length
    assert found == sum(len(ids[r.doc_id]) + 1 for r in docs.select("doc_id").collect())
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
        assert sum(r.length for r in rows) <= 64


def test_shards_fill_gapless_and_grow_into_the_new_one(spark, docs):
    many = docs.unionByName(spark.range(100, 3000).select(F.col("id").alias("doc_id")), allowMissingColumns=True)
    slots = defaultdict(list)
    for row in sharding.place_in_tree(sharding.shard_documents(many, 40), 41, "grown").collect():
        slots[row.shard].append(row.slot)
        assert row.grown in (row.shard, 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts_equal_brute_force(docs, texts):
    for row in quality.measure(docs).collect():
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        covered = {k for i, w in enumerate(windows) if w in twice for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in quality.COUNTS) == want


def test_binomial_tail(spark):
    from math import comb

    rows = [(k, n) for n in (30, 400) for k in (0, 1, 2, 3)]
    got = spark.createDataFrame(rows, "k long, n long").withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), 0.02))
    for row in got.collect():
        exact = sum(comb(row.n, j) * 0.02**j * 0.98 ** (row.n - j) for j in range(row.k + 1))
        assert row.p == pytest.approx(exact if row.k < row.n * 0.02 else 1.0, rel=1e-6)


def test_empty_tables(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    assert substrings.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicate_groups(none, 4).count() == 0
    assert packing.pack_documents(none, tokenizer, 0).count() == 0
    assert sharding.shard_documents(none, 40).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), tokenizer, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
