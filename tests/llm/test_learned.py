"""Held-out accuracy of the learned operators and recall of the neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import neighbours, queries, toxicity


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_block_bounds_keep_neighbours_exact():
    random = np.random.default_rng(1)
    counts = [{int(t): 1 + int(random.integers(3)) for t in random.choice(30, 4, replace=False)} for _ in range(400)]
    found = [(np.array(list(c), dtype=np.int32), np.array(list(c.values()), dtype=np.int32)) for c in counts]
    index = toxicity.ExampleIndex([f"t{i}" for i in range(30)], list(range(400)), [i % 3 == 0 for i in range(400)], found, (1.0, 1.0), 9)
    rows = np.zeros((400, 30))
    vectors = [index.vector(c) for c in counts]
    for i, (t, w) in enumerate(vectors):
        rows[i, t] = w
    for t, w in vectors[:40]:
        cosines = np.sort(rows[:, t] @ w)[::-1][:9]
        assert np.allclose(index.nearest(t, w)[1], cosines)


def test_words_that_start_alike_share_one_search_for_their_beginning():
    class Counted(dict):
        reads = 0

        def __contains__(self, key):
            Counted.reads += 1
            return super().__contains__(key)

    found = [(np.array([0, 1]), np.array([1, 1]))] * 2
    index = toxicity.ExampleIndex(["walking.", "wal"], [1, 2], [True, False], found, (1.0, 1.0), 1)
    index.heads = Counted(index.heads)
    terms, _ = index.read("walking " + "walker walked walkers " * 50)
    assert terms.tolist() == [0, 1] and Counted.reads < 20


def test_toxicity_of_rare_insults_and_copies(spark):
    # made-up texts: one insult is common, another begins like it, and one toxic example has no common insult at all
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("nt", "rv", "lk")]
    r = np.random.default_rng(5)
    noise = [" ".join(r.choice(words, 12)) for _ in range(402)]
    texts = [f"{t} shit" if i < 150 else f"{t} shitty" if i < 153 else t for i, t in enumerate(noise)]
    texts[153] = "quietly odious vermin everywhere"
    texts += [f"{noise[400]} shitty", texts[153], noise[401], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = toxicity.fit_examples(docs, spark.createDataFrame([(i, int(i < 154)) for i in range(400)], "doc_id long, toxic int"))
    scored = docs.where("doc_id >= 402").select("doc_id", toxicity.toxicity(F.col("text"), index).alias("t"))
    insult, copy, clean, nothing = (row.t for row in scored.orderBy("doc_id").collect())
    assert insult.score > 0.7 and clean.score < 0.3
    assert copy.evidence[0] == 153 and copy.score > 0.7
    assert nothing.evidence == [] and 0 < nothing.score < 1


def test_a_worker_reads_the_index_once_for_all_its_tasks(spark):
    class Index:
        """Becomes an object that names its process and the time at which it was read there."""

        def __reduce__(self):
            scores = "lambda self, texts: [(0.5, [__import__('os').getpid(), self.read])] * len(texts)"
            return eval, (f"type('Index', (), {{'read': __import__('time').time_ns(), 'scores': {scores}}})()",)

    texts = spark.range(400).repartition(40).select(F.col("id").cast("string").alias("text"))
    readings = {tuple(r.t.evidence) for r in texts.select(toxicity.toxicity(F.col("text"), Index()).alias("t")).collect()}
    assert len(readings) == len({process for process, _ in readings})


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(1500, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (None, rows[0][1]), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, shard_rows=600).collect()
    near = {q: [i for i in np.argsort(-(points @ points[q])) if i != q][:10] for q in range(0, 1500, 20)}
    assert len(found) == 750
    assert np.mean([r.vec_id in near[r.query_id] for r in found]) > 0.9


@pytest.mark.parametrize("spread", [0.0, 0.2, 0.4, 1.5])
def test_neighbours_of_vectors_of_uneven_lengths(spark, spread):
    random = np.random.default_rng(5)
    points = random.normal(size=(3000, 24))
    points *= (np.exp(spread * random.normal(size=3000)) / np.linalg.norm(points, axis=1))[:, None]
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20, shard_rows=1500).collect()
    exact = points @ points.T
    near = {q: [i for i in np.argsort(-exact[q]) if i != q][:20] for q in range(0, 3000, 20)}
    assert len(found) == 150 * 20
    assert np.mean([r.vec_id in near[r.query_id] for r in found]) > 0.9
    assert all(np.isclose(r.score, exact[r.query_id, r.vec_id]) for r in found)


def test_all_candidates_of_small_tables_and_ties(spark):
    random = np.random.default_rng(6)
    for n in (1, 2, 7, 19):
        points = np.round(random.normal(size=(n, 3)), 1) + 0.05
        points[n // 2 :] = points[0]
        df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
        rows = neighbours.nearest_neighbours(df, F.lit(True), k=20).collect()
        got = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(n)}
        score = lambda q, i: float(sum(points[i] * points[q]))
        assert got == {q: sorted((i for i in range(n) if i != q), key=lambda i: (-round(score(q, i), 9), i)) for q in range(n)}
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_every_point_of_a_graph_can_be_reached():
    random = np.random.default_rng(8)
    for n in (1, 2, 30, 700):
        graph = neighbours.Graph(neighbours._pad(random.normal(size=(n, 4)) * random.lognormal(0, 1, (n, 1))), degree=3)
        reached, at = {graph.entry}, [graph.entry]
        while at:
            at = [int(e) for p in at for e in graph.edges[p] if e >= 0 and int(e) not in reached and not reached.add(int(e))]
        assert len(reached) == n
