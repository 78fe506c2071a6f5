"""Review scope operators checked against plain Python over made-up comments."""

import datetime as dt
import re
from collections import Counter

import pytest

from marketlens.operators import reviews as rv

# Made-up review comments for the test, with accents, case, apostrophes, digits and a plural pair.
COMMENTS = [
    "Produto ÓTIMO, chegou rápido!! O vendedor's pacote veio ok",
    "produto bom; produtos chegaram 2 dias antes. The box is fine",
    "  péssimo  atendimento\r\nnão recomendo ",
    "123 456 ok ok OK",
    None,
    "   ",
    "glass glasses dress dresses class",
]


def python_terms(comments, stop, n):
    text = " ".join(c for c in comments if c is not None)
    if len(text.strip()) < 20:
        return []
    counts = Counter()
    for tok in re.findall(r"\w[\w']*", " ".join(c for c in comments if c)):
        tok = re.sub(r"(?i)'s$", "", tok)
        if tok.isdigit() or tok.lower() in stop or not tok:
            continue
        counts[tok.lower()] += 1
    merged = Counter()
    for term, c in counts.items():
        if term.endswith("s") and not term.endswith("ss") and term[:-1] in counts:
            merged[term[:-1]] += c
        else:
            merged[term] += c
    ranked = sorted(merged.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    top = ranked[0][1] if ranked else 1
    return [(i + 1, t, c, c / top) for i, (t, c) in enumerate(ranked)]


@pytest.mark.parametrize("n", [5, 150])
def test_term_frequencies_match_python(spark, n):
    rows = [(f"o{i}", 5.0, c) for i, c in enumerate(COMMENTS)]
    scope = spark.createDataFrame(rows, "order_id string, review_score double, review_comment string")
    stop = set(rv.english_stop_words())
    got = [tuple(r) for r in rv.review_term_frequencies(scope, None, n=n).collect()]
    want = python_terms(COMMENTS, stop, n)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_short_text_gives_no_terms(spark):
    scope = spark.createDataFrame([("o1", 4.0, "muito bom"), ("o2", None, None)], "order_id string, review_score double, review_comment string")
    assert rv.review_term_frequencies(scope, None).count() == 0


def test_stop_words_are_plain_lower_case_text():
    words = rv.english_stop_words()
    assert "the" in words and "you're" in words
    assert all(w == w.lower() and " " not in w for w in words)


def test_box_statistics_read_the_facts_once(spark, tmp_path):
    # made-up scores: 1 to 5 for toys, where 1 to 5 are all within the fences
    rows = [(f"o{i}", "Toys", float(i), dt.date(2018, 1, 1)) for i in range(1, 6)]
    schema = "order_id string, category_display string, review_score double, order_date date"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "order_categories"))
    box = rv.review_box_stats(spark.read.parquet(str(tmp_path / "order_categories")))
    assert [tuple(r) for r in box.collect()] == [("Toys", 5, 2.0, 3.0, 4.0, 1.0, 5.0, 0)]
    assert not [f for f in box.inputFiles() if "order_categories" in f]
