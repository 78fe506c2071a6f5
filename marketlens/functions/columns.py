"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and predicates on bare columns reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """An ISO date string or date as a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_after(value: str | dt.date) -> dt.date:
    return as_date(value) + dt.timedelta(days=1)


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (midnight for a bare date)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = as_date(value).isoformat() + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def in_window(ts: Column | str, start, end_exclusive) -> Column:
    """Half-open ``start <= ts < end_exclusive`` on a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(start)) & (c < ts_literal(end_exclusive))


def in_date_range(ts: Column | str, start, end) -> Column:
    """Report-range predicate: ``start 00:00 <= ts < end + 1 day``.

    The whole end day counts. The bounds are literals on the bare column, so
    the predicate is pushed into the scan.
    """
    return in_window(ts, as_date(start), day_after(end))


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """The first non-NULL ``value`` by ``order`` within a group.

    ``min_by`` skips rows whose ordering value is NULL, so masking the order of
    NULL values makes it return the first non-NULL one. It is a partial
    aggregate, so hot groups are pre-aggregated before the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(v, F.when(v.isNotNull(), o))


_RUNS = r"(\p{L}+|[^\p{L}]+)"


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of every run of Unicode letters.

    The rest of each run is lower-cased and other characters are kept, so
    ``d'oeste`` becomes ``D'Oeste`` (``initcap`` alone would give ``D'oeste``).
    """
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def sample_key(id_col: Column | str, seed: int) -> Column:
    """A reproducible pseudo-random ordering key for sampling by id.

    It depends only on the id and the seed, never on partitioning, so taking
    the ``n`` smallest keys gives the same sample on any cluster.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.xxhash64(c.cast("string"), F.lit(int(seed)))


def rank_top(
    df: DataFrame,
    order: Sequence[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows by ``order`` and number them from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its own n best), so only n rows per partition travel to the final task.
    With ``n=None`` every row is ranked in one sorted window, which is meant
    for results bounded by a dimension (categories, states, segments).
    """
    if n is not None:
        df = df.orderBy(*order).limit(int(n))
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


_HASH_SPAN = 1 << 64
_HASH_MIN = -(1 << 63)


def hash_sample(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest ``sample_key``.

    ``orderBy(key).limit(n)`` would send every partition's own top ``n`` to a
    single task, which grows with the number of partitions. The key is a hash
    of a unique id, so it is uniform: a threshold expected to keep
    ``n + 10 * sqrt(n)`` rows is applied as a plain filter first, the kept
    rows are counted, and the threshold widens until at least ``n`` rows pass
    (in practice never needed). The final top-``n`` then works on that small
    set. Ids must be unique in ``df``.
    """
    keyed = df.withColumn("_sample_key", sample_key(id_col, seed))
    total = keyed.count()
    if total <= n:
        return keyed.drop("_sample_key")
    fraction = min(1.0, (n + 10.0 * n ** 0.5) / total)
    while True:
        threshold = _HASH_MIN + int(fraction * _HASH_SPAN)
        if fraction >= 1.0:
            kept = keyed
            break
        kept = keyed.where(F.col("_sample_key") < F.lit(threshold))
        if kept.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    return kept.orderBy("_sample_key", id_col).limit(int(n)).drop("_sample_key")
