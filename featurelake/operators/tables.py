"""Whole-table operators: de-duplication, default fills, projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.features import zero_filled


def dedup(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column, keeping one of each.

    Runs as a partial and final hash aggregate, so repeats are collapsed on
    the map side before the shuffle and a hot key never lands whole in one
    task.
    """
    return df.dropDuplicates()


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """The rows of every key that hold its largest ``version_col``, all of them if several do.

    Keys with a NULL and rows without a version are left out. The largest
    versions are found by a pre-aggregated group, so a hot key is not sorted in
    one task.
    """
    newest = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return df.join(newest, [*keys, version_col], "left_semi")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column with the given value (NaN too, for doubles)."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"fill_defaults: columns not in the table: {missing}")
    return df.fillna(dict(defaults))


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL with 0 in ``cols`` (one projection; NaN stays)."""
    return df.withColumns({c: zero_filled(c) for c in cols})


def select_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order and drop everything else."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"select_features: columns not in the table: {missing}")
    return df.select(*cols)


def convert_columns(df: DataFrame, converters: Mapping[str, object]) -> DataFrame:
    """Apply ``{column: fn(column_name, dtype) -> Column}`` in one projection.

    Column order is kept; columns without a converter pass through unchanged.
    """
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    missing = [c for c in converters if c not in dtypes]
    if missing:
        raise ValueError(f"convert_columns: columns not in the table: {missing}")
    return df.withColumns({c: fn(c, dtypes[c]) for c, fn in converters.items()})


def melt(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
         value_col: str = "value", cast: str = "string") -> DataFrame:
    """Turn ``cols`` into (name, value) rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast(cast).alias(value_col))
             for c in cols]
    return df.select(F.inline(F.array(*pairs)))
