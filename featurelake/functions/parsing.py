"""Lenient parsing of exported text into typed values.

Every function here takes and returns a ``Column`` and only uses built-in
Spark expressions, so it stays inside whole-stage code generation. Junk text
becomes NULL instead of raising, and the result is the same whether the
session runs with ANSI mode on or off: text is first checked against a
pattern and only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

# Text accepted as an integer-valued number: optional sign, digits with an
# optional fraction, or a bare fraction, with optional surrounding space.
INT_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# Text accepted as a double: the integer pattern plus an optional exponent.
DOUBLE_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A strict ISO calendar date: four-digit year, two-digit month and day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd",
               shape: str | None = DATE_TEXT_PATTERN) -> Column:
    """Parse text as a date in ``fmt``; anything else is NULL.

    ``shape`` is a regular expression the text must match first, which keeps
    out spellings a lenient parser would accept (``2023-1-1``). Pass
    ``shape=None`` for formats other than ``yyyy-MM-dd``. Impossible days such
    as ``2023-02-30`` are NULL.
    """
    text = _col(c).cast(StringType())
    parsed = F.try_to_date(text, fmt)
    if shape is not None:
        parsed = F.when(text.rlike(shape), parsed)
    return parsed


def parse_date_any(c: str | Column, dtype, fmt: str = "yyyy-MM-dd") -> Column:
    """``parse_date`` for text columns; a column that already holds dates passes through."""
    if isinstance(dtype, DateType):
        return _col(c)
    return parse_date(c, fmt)


def to_int(c: str | Column, is_text: bool = True) -> Column:
    """Convert to a 32-bit integer, truncating fractions toward zero.

    Text must match ``INT_TEXT_PATTERN`` (so ``28_``, ``1e3`` and ``1_000`` are
    NULL); it is cast through double so ``11.87`` gives 11 and ``-1.9`` gives
    -1. Values outside the 32-bit range are NULL. Numeric input is cast
    directly, with out-of-range values NULL.
    """
    col = _col(c)
    if not is_text:
        return col.try_cast("int")
    text = col.cast(StringType())
    return F.when(text.rlike(INT_TEXT_PATTERN),
                  text.try_cast("double").try_cast("int"))


def to_double(c: str | Column, is_text: bool = True) -> Column:
    """Convert to a double; text that is not a plain decimal number is NULL.

    Words Spark would otherwise accept, such as ``NaN`` or ``Infinity``, and
    junk such as ``__10000__`` give NULL. Absurd but well-formed values are kept.
    """
    col = _col(c)
    if not is_text:
        return col.try_cast("double")
    text = col.cast(StringType())
    return F.when(text.rlike(DOUBLE_TEXT_PATTERN), text.try_cast("double"))


def duration_years(c: str | Column, years_word: str = "Years",
                   months_word: str = "Months") -> Column:
    """Turn text like ``10 Years and 6 Months`` into 10.5.

    The first run of digits before ``years_word`` and the first before
    ``months_word`` are used, in either order. The result is NULL unless both
    are found; matching is case-sensitive, so singular units give NULL.
    """
    col = _col(c)
    years = F.regexp_extract(col, rf"(\d+)\s*{years_word}", 1)
    months = F.regexp_extract(col, rf"(\d+)\s*{months_word}", 1)
    return years.try_cast("double") + months.try_cast("double") / F.lit(12.0)
