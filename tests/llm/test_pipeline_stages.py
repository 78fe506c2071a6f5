"""Stages of the corpus pipeline on small tables with odd rows."""

import random

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("nt", "rv", "lk")]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd():
    """Made-up rows: no text, no word, no id, a repeated row and a very long text."""
    return [(None, "an odd row without any id"), (900, None), (901, ""), (902, " \n"), (903, "word " * 30_000), (904, "twice"), (904, "twice")]


def test_passages_go_and_white_space_stays(spark):
    r = random.Random(1)
    passage = " ".join(r.choice(WORDS) + str(i) for i in range(60))
    texts = [(1, f"first\n\n{passage}\n\tend"), (2, f"  Title\n\n\tone  two\n{passage}\nlast\tline \n"), (3, passage)]
    left = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_passages(spark, _docs(spark, texts), "").collect()}
    assert left == {1: (texts[0][1], len(texts[0][1])), 2: ("  Title\n\n\tone  two\nlast\tline \n", 30)}


def test_toxic_and_poor_documents_go(spark, odd, tmp_path):
    r = np.random.default_rng(2)
    clean = [" ".join(r.choice(WORDS, 60)) for _ in range(300)]
    texts = [(i, t + (" you shit" if i % 3 == 0 else "")) for i, t in enumerate(clean)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = _docs(spark, texts + odd)
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None and i < 300} == {i for i in range(300) if i % 3}
    good = pipeline.drop_low_quality(spark, kept, str(tmp_path))
    assert good.schema == docs.schema
    assert {r.doc_id for r in good.collect()} == {i for i in range(300) if i % 3}


@pytest.mark.parametrize("stage", [pipeline.drop_near_duplicates, pipeline.drop_repeated_passages, pipeline.pack])
def test_odd_rows_pass_through(spark, odd, stage):
    left = {r.doc_id for r in stage(spark, _docs(spark, odd), "").collect()}
    assert left >= {None, 903, 904}
    assert stage(spark, _docs(spark, odd).limit(0), "").count() == 0
