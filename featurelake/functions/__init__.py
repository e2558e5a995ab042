"""Scalar column functions: each takes and returns a ``Column``."""

from featurelake.functions.cleaning import (
    collapse_category,
    floor_at,
    null_if_in,
    null_if_matches,
    title_case,
)
from featurelake.functions.features import (
    all_zero,
    bucketize,
    days_since,
    flag,
    month_of_year,
    ratio,
    row_sum,
    week_of_year,
    zero_filled,
)
from featurelake.functions.parsing import (
    DATE_TEXT_PATTERN,
    DOUBLE_TEXT_PATTERN,
    INT_TEXT_PATTERN,
    duration_years,
    parse_date,
    parse_date_any,
    to_double,
    to_int,
)

__all__ = [
    "DATE_TEXT_PATTERN", "DOUBLE_TEXT_PATTERN", "INT_TEXT_PATTERN",
    "all_zero", "bucketize", "collapse_category", "days_since", "duration_years",
    "flag", "floor_at", "month_of_year", "null_if_in", "null_if_matches",
    "parse_date", "parse_date_any", "ratio", "row_sum", "title_case", "to_double",
    "to_int", "week_of_year", "zero_filled",
]
