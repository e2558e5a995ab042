"""Grouped roll-ups of fact tables to an entity grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}


def rollup_snapshots(df: DataFrame, keys: Sequence[str],
                     measures: Mapping[str, tuple[str, str]],
                     count_name: str | None = None) -> DataFrame:
    """Aggregate ``df`` to one row per ``keys``.

    ``measures`` maps an output name to ``(function, input column)`` with
    function one of sum, max, min, avg. Inputs must be numeric: a text
    measure would silently take a lexical maximum, so it fails here instead.
    ``count_name`` adds a row count that includes rows with NULL measures.
    Nothing is de-duplicated; every input row counts.

    Spark plans this as a partial aggregate before the shuffle, so a key
    holding a large share of rows is reduced to one row per map task first.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = []
    for out, (fn, src) in measures.items():
        if src not in dtypes:
            raise ValueError(f"rollup_snapshots: column {src!r} not in the table")
        if not isinstance(dtypes[src], NumericType):
            raise TypeError(f"rollup_snapshots: measure {src!r} must be numeric, "
                            f"got {dtypes[src].simpleString()}")
        aggs.append(_AGGREGATES[fn](src).alias(out))
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def first_seen(df: DataFrame, entity: str, date_col: str,
               out: str = "first_date") -> DataFrame:
    """Earliest non-NULL ``date_col`` per ``entity`` over all time."""
    return df.groupBy(entity).agg(F.min(date_col).alias(out))


def as_of(first_date: Column, snapshot_date: Column) -> Column:
    """The first date as known on ``snapshot_date``: NULL if it lies later.

    The earliest event on or before a snapshot is the all-time earliest event
    whenever that one is not after the snapshot, so the point-in-time value
    needs no range join.
    """
    return F.when(first_date <= snapshot_date, first_date)
