"""Column expressions that normalise categorical text and numeric outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_matches(c: str | Column, regex: str) -> Column:
    """NULL where the text matches ``regex``, otherwise the value unchanged."""
    col = _col(c)
    return F.when(~col.rlike(regex), col)


def null_if_in(c: str | Column, tokens: Sequence[str]) -> Column:
    """NULL where the value is exactly one of ``tokens``, otherwise unchanged."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)


def collapse_category(c: str | Column, unknown_tokens: Sequence[str] = ("Not Specified",),
                      separators: Sequence[str] = (",", " and "),
                      unknown_label: str = "Unknown",
                      multiple_label: str = "Multiple") -> Column:
    """Reduce a free-text list to one label.

    In order: NULL or one of ``unknown_tokens`` gives ``unknown_label``; text
    containing any of ``separators`` gives ``multiple_label``; otherwise the
    text itself. Tests are case-sensitive.
    """
    col = _col(c)
    has_separator = F.lit(False)
    for sep in separators:
        has_separator = has_separator | col.contains(sep)
    return (F.when(col.isNull() | col.isin(*unknown_tokens), F.lit(unknown_label))
            .when(has_separator, F.lit(multiple_label))
            .otherwise(col))


def title_case(c: str | Column) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.lower(_col(c)))


def floor_at(c: str | Column, minimum: int = 0, cast: str | None = "int") -> Column:
    """Raise values below ``minimum`` to it; NULL stays NULL.

    With ``cast`` the value is first converted (out-of-range values become
    NULL), so the result has that type.
    """
    col = _col(c)
    floor = F.lit(minimum)
    if cast is not None:
        col, floor = col.try_cast(cast), floor.cast(cast)
    return F.when(col < minimum, floor).otherwise(col)
