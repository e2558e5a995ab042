"""Joins onto an entity spine: by key, and by key and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnClashError(ValueError):
    """Two joined tables share a non-key column name."""


def enrich(spine: DataFrame, table: DataFrame, keys: Sequence[str],
           how: str = "left") -> DataFrame:
    """Left-join ``table`` onto ``spine`` by equal, non-NULL ``keys``.

    Each key column appears once in the result. A spine row with several
    matches yields one row per match; one without keeps NULLs. A non-key
    column present on both sides raises ``ColumnClashError`` instead of
    producing an ambiguous table that cannot be written.

    No broadcast is forced: Spark's adaptive execution turns the join into a
    broadcast at run time only when the shuffled side proves small enough,
    and otherwise keeps a sort-merge join.
    """
    keys = list(keys)
    for side, name in ((spine, "spine"), (table, "table")):
        absent = [k for k in keys if k not in side.columns]
        if absent:
            raise ValueError(f"enrich: key columns {absent} missing from the {name}")
    clash = sorted((set(spine.columns) & set(table.columns)) - set(keys))
    if clash:
        raise ColumnClashError(f"enrich: columns {clash} occur on both sides of the join")
    return spine.join(table, on=keys, how=how)


def join_holding(points: DataFrame, intervals: DataFrame, entity: str, at: str,
                 since: str = "since", until: str = "until") -> DataFrame:
    """Join each point in time to the intervals of its entity that hold on its date.

    Intervals run from ``since`` up to, not including, ``until`` (NULL: still
    holding). Points without an interval give no row.

    Both sides meet by entity and calendar month, an interval in every month it
    reaches up to the last point. So rows are only compared within a month, a
    busy entity is spread over its months, and what is left of a skewed key is
    a plain inner join that adaptive execution can split.
    """
    last = points.agg(F.max(at)).scalar()
    month = lambda day: F.trunc(day, "month")
    end = F.least(F.date_sub(until, 1), last)  # ignores a NULL
    months = F.sequence(month(F.col(since)), month(end), F.expr("interval 1 month"))
    spread = intervals.where(F.col(since) <= last).withColumn("__month", F.explode(months))
    return (points.withColumn("__month", month(F.col(at))).join(spread, [entity, "__month"])
            .where((F.col(since) <= F.col(at)) & (F.col(until).isNull() | (F.col(at) < F.col(until))))
            .drop("__month"))
