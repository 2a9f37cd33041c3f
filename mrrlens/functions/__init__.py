"""Shared column expressions and fixed vocabularies."""

from .expressions import (
    DEFAULT_AS_OF, SURROGATE_NULL, count_distinct_if, count_if, exact_avg, exact_sum, is_false, is_true, month_start,
    parse_utc_timestamp, ratio, round_half_away, surrogate_key, utc_date,
)

__all__ = [
    "DEFAULT_AS_OF", "SURROGATE_NULL", "count_distinct_if", "count_if", "exact_avg", "exact_sum", "is_false", "is_true",
    "month_start", "parse_utc_timestamp", "ratio", "round_half_away", "surrogate_key",
    "utc_date",
]
