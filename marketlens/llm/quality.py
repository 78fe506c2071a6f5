"""Quality rules whose limits keep the loss of good documents under a stated risk.

Counts are taken on every whole text with Spark SQL functions. Two base rules
are fixed: too few words, or too many words in repeated passages. For the other
measures a grid of limits is fixed beforehand, and labelled documents decide
which of them may be used: a limit holds in a stratum (texts of about the same
length) if the exact binomial tail shows that it rejects at most a share
``risk`` of the good documents, at a confidence shared out over all limits
tried. The strictest such limit is taken. Where labels are too few to prove
anything, nothing more is rejected.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
#: longest text of each stratum but the last, in words
STRATA = (300,)
#: measures and the limits tried for each, strictest first
LIMITS = {
    "symbols_per_word": (0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "duplicates_per_10_words": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_words": (0.05, 0.1, 0.15, 0.2, 0.25),
    "word_length": (6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in windows found twice or more in the same text."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda x, j: (x["h"] == F.get(rows, j - 1)["h"]) | (x["h"] == F.get(rows, j + 1)["h"])
            return F.array_sort(F.transform(F.filter(rows, lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["i"]))

        return F.aggregate(
            _let(placed, repeated),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, x: F.struct((a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n"), x.alias("last")),
            lambda a: a["n"],
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Adds the counts of every whole text to ``docs``; same-named columns are replaced. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.drop(*COUNTS, "_words")
        .withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), ""))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": _let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
                "n_repeat_words": _words_in_repeats(F.col("_words")),
            }
        )
        .drop("_words")
    )


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicates_per_10_words": F.col("n_dup_lines") / words * 10,
        "repeated_words": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def _stratum() -> Column:
    return sum(((F.col("n_words") > most).cast("int") for most in STRATA), F.lit(0))


def _log_factorial(x: Column) -> Column:
    """Stirling's series at x + 8, brought back by seven divisions."""
    z = x + 8.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.log(x + float(i)) for i in range(1, 8)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of n draws with chance p; 1 where k is no smaller than the mean, as no limit holds there."""
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(p) + (n - k) * log(1 - p))
    below = F.aggregate(
        F.sequence(F.lit(0), k.cast("int")),
        F.struct(F.lit(0.0).alias("sum"), top.alias("term")),
        lambda a, i: F.struct(
            (a["sum"] + a["term"]).alias("sum"),
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"),
        ),
        lambda a: a["sum"],
    )
    return F.when(k < n * p, below).otherwise(1.0)


def proven_limits(measured: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The strictest proven limit of each measure, a row for each stratum that has one.

    ``labels`` has doc_id and quality (1: good). The good documents of a
    stratum that pass the base rules are its holdout. Each measure may reject
    ``risk`` divided by the number of measures, and ``doubt`` is divided by the
    number of limits tried in all strata. Null labels are left out.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    holdout = measured.where(~base_failed()).select("doc_id", _stratum().alias("stratum"), *(c.alias(m) for m, c in _measures().items()))
    tried = [(m, limit) for m, limits in LIMITS.items() for limit in limits]
    beyond = [F.sum((F.col(m) > limit).cast("long")).alias(f"{m}_{i}") for i, (m, limit) in enumerate(tried)]
    counted = holdout.join(good, "doc_id").groupBy("stratum").agg(F.count("*").alias("n"), *beyond)
    level = doubt / (len(tried) * (len(STRATA) + 1))
    share = risk / len(LIMITS)
    proven = {
        m: F.least(
            F.lit(None).cast("double"),
            *(F.when(binomial_tail(F.col(f"{m}_{i}"), F.col("n"), share) <= level, float(limit)) for i, (name, limit) in enumerate(tried) if name == m),
        )
        for m in LIMITS
    }
    return counted.select("stratum", *(c.alias(f"_most_{m}") for m, c in proven.items()))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds base_failed and kept: false for what fails a base rule or exceeds a proven limit of its stratum."""
    # one row for each stratum
    known = measured.withColumn("_stratum", _stratum()).join(F.broadcast(limits.withColumnRenamed("stratum", "_stratum")), "_stratum", "left")
    over = F.lit(False)
    for m, value in _measures().items():
        over = over | F.coalesce(value > F.col(f"_most_{m}"), F.lit(False))
    return known.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~over).select(
        *(c for c in measured.columns if c not in ("base_failed", "kept")), "base_failed", "kept"
    )
