"""DuckDB statements of what the jobs return, used to test them.

Each ``marketlens/operators/<name>.sql`` file is the final part of one
statement; ``marketplace_facts.sql`` holds the shared CTEs (order set,
roll-ups, facts and marts). The raw tables are expected as views under their
own names.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "marketplace_facts.sql"


def _files():
    return resources.files("marketlens.operators")


def oracle_query(name: str) -> str:
    """The full DuckDB statement for one job."""
    base = _files()
    body = base.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    prelude = base.joinpath(PRELUDE).read_text(encoding="utf-8")
    return prelude.rstrip() + "\n" + body


def oracle_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in _files().iterdir()
        if p.name.endswith(".sql") and p.name != PRELUDE
    )


def oracle_queries() -> dict[str, str]:
    """Every job that has a DuckDB statement, by job name."""
    return {n: oracle_query(n) for n in oracle_names()}
