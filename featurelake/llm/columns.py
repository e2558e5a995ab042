"""Carrying a caller's columns through an operator whatever their names are.

Operators add columns of their own on the way. So that none of them meets one of
the caller's, all of these travel packed in one column and are unpacked at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed(columns: Sequence[str]) -> Column:
    """The caller's ``columns`` as one."""
    return F.struct(*(F.col(quoted(c)) for c in columns))


def unpacked(columns: Sequence[str], row: str, found: Mapping[str, Column]) -> list[Column]:
    """The caller's ``columns`` from ``row``, with those in ``found`` replaced or added at the end."""
    found = dict(found)
    names = {name.lower(): name for name in found}
    kept = [found.pop(names[c.lower()]).alias(c) if c.lower() in names else F.col(row).getField(c).alias(c)
            for c in columns]
    return [*kept, *(value.alias(name) for name, value in found.items())]


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
