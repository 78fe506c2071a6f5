"""Shared column expressions and small DataFrame helpers."""

from marketlens.functions.columns import (
    as_date,
    day_after,
    first_non_null,
    hash_sample,
    in_date_range,
    in_window,
    rank_top,
    sample_key,
    title_case,
    ts_literal,
)

__all__ = [
    "as_date",
    "day_after",
    "first_non_null",
    "hash_sample",
    "in_date_range",
    "in_window",
    "rank_top",
    "sample_key",
    "title_case",
    "ts_literal",
]
