"""Column expressions for derived features: flags, ratios, sums, buckets, dates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 where ``condition`` is true, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ratio(num: str | Column, den: str | Column, eps: float = 1e-9) -> Column:
    """``num / (den + eps)``; NULL when an operand is NULL or the divisor is 0.

    With the default offset a zero denominator gives ``num * 1e9``; with
    ``eps=0`` it gives NULL.
    """
    divisor = _col(den) + F.lit(float(eps)) if eps else _col(den)
    return F.try_divide(_col(num).cast("double"), divisor.cast("double"))


def zero_filled(c: str | Column) -> Column:
    """The value, or 0 where it is NULL."""
    return F.coalesce(_col(c), F.lit(0))


def all_zero(cols: Sequence[str | Column]) -> Column:
    """1 when every column equals 0, else 0 (a NULL counts as not zero)."""
    return flag(reduce(lambda acc, c: acc & (_col(c) == 0), cols, F.lit(True)))


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of the columns within a row, left to right."""
    return reduce(lambda acc, c: acc + _col(c), cols[1:], _col(cols[0]))


def bucketize(c: str | Column, cuts: Sequence[float]) -> Column:
    """Index of the first cut the value is less than or equal to, else ``len(cuts)``.

    Upper edges are inclusive, NULL falls into the top bucket, and equal cuts
    leave a bucket empty.
    """
    col = _col(c)
    expr = None
    for i, cut in enumerate(cuts):
        cond = col <= F.lit(float(cut))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    top = F.lit(len(cuts))
    return top if expr is None else expr.otherwise(top)


def month_of_year(c: str | Column) -> Column:
    """Month number 1-12."""
    return F.month(_col(c))


def week_of_year(c: str | Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c))


def days_since(c: str | Column, origin: str | Column) -> Column:
    """Days from ``origin`` to the date; negative when the origin is later."""
    return F.datediff(_col(c), _col(origin))
