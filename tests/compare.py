"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from marketlens.sources.schemas import RAW_TABLES


def duck_connection(root: str, extra: tuple[str, ...] = ("conversations",)) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*RAW_TABLES, *extra):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns, tol: float = 1e-6) -> list[str]:
    """Differences between two row sets, as readable messages (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y, tol):
                problems.append(f"{c}: spark={x!r} duckdb={y!r} in {ra!r}")
                break
        if len(problems) > 5:
            break
    return problems
