"""Whole-table quantiles that return observed values (no interpolation).

For probability ``p`` over the ``n`` non-NULL, non-NaN values of a column,
the exact quantile is the smallest observed ``v`` with at least ``p * n``
values ``<= v``.

* ``approximate_quantiles`` uses Spark's mergeable Greenwald-Khanna sketch
  (``percentile_approx``): one pass, map-side partial sketches, rank error
  ``n / accuracy``.
* ``exact_quantiles`` never sorts the column in one task. It first counts
  rows per distinct value (a partial aggregate, so a value held by a third of
  all rows is one row after the map side). Columns whose distinct count is
  known to be small get a running count over those (value, count) rows;
  larger columns are narrowed with sketch brackets that are guaranteed to
  hold the answer, until the bracket is small, and only the bracket is
  ranked.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class EmptyColumnError(ValueError):
    """A quantile was asked of a column with no non-NULL, non-NaN values."""


def _clean_value(name: str) -> Column:
    v = F.col(name).cast("double")
    return F.when(~F.isnan(v), v)


def approximate_quantiles(df: DataFrame, spec: Mapping[str, Sequence[float]],
                          accuracy: int = 1000) -> dict[str, list[float]]:
    """Sketch quantiles for every column in ``spec`` in a single pass."""
    aggs = []
    for i, (name, probs) in enumerate(spec.items()):
        aggs.append(F.percentile_approx(_clean_value(name), list(map(float, probs)),
                                        accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    out: dict[str, list[float]] = {}
    for i, name in enumerate(spec):
        values = row[f"q{i}"]
        if values is None:
            raise EmptyColumnError(f"quantiles: column {name!r} has no non-NULL values")
        out[name] = [float(v) for v in values]
    return out


def _rank_first(candidates: DataFrame) -> DataFrame:
    """From (column, prob, target, below, value, n) rows, pick each answer.

    ``below`` counts values under the candidates, ``target`` is ``p * rows``.
    The window is partitioned by (column, prob), so one task sees only the
    distinct candidates of one column, which the caller has bounded.
    """
    w = (Window.partitionBy("column", "prob").orderBy("value")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = candidates.withColumn("cum", F.col("below") + F.sum("n").over(w))
    return (ranked.where(F.col("cum") >= F.col("target"))
            .groupBy("column", "prob").agg(F.min("value").alias("value")))


def exact_quantiles(df: DataFrame, spec: Mapping[str, Sequence[float]],
                    max_distinct: int = 2_000_000, accuracy: int = 10_000,
                    max_rounds: int = 6) -> dict[str, list[float]]:
    """Exact quantiles for every column in ``spec``.

    ``max_distinct`` bounds how many distinct values one task may rank; it is
    checked with ``approx_count_distinct`` (doubled for safety) before any
    ranking. Columns above it are narrowed with ``percentile_approx``
    brackets of the given ``accuracy``.
    """
    names = list(spec)
    stats_aggs = []
    for i, name in enumerate(names):
        v = _clean_value(name)
        stats_aggs += [F.count(v).alias(f"n{i}"),
                       F.approx_count_distinct(v, 0.05).alias(f"d{i}")]
    stats = df.agg(*stats_aggs).first()
    rows = {name: int(stats[f"n{i}"]) for i, name in enumerate(names)}
    for name in names:
        if rows[name] == 0:
            raise EmptyColumnError(f"quantiles: column {name!r} has no non-NULL values")
    distinct = {name: int(stats[f"d{i}"]) for i, name in enumerate(names)}

    results: dict[tuple[str, float], float] = {}
    small = [n for n in names if 2 * distinct[n] <= max_distinct]
    if small:
        results.update(_exact_small(df, {n: spec[n] for n in small}, rows))
    for name in names:
        if name in small:
            continue
        for p in spec[name]:
            results[(name, float(p))] = _exact_bracketed(
                df, name, float(p), rows[name], max_distinct, accuracy, max_rounds)
    return {name: [results[(name, float(p))] for p in spec[name]] for name in names}


def _exact_small(df: DataFrame, spec: Mapping[str, Sequence[float]],
                 rows: Mapping[str, int]) -> dict[tuple[str, float], float]:
    pairs = [F.struct(F.lit(n).alias("column"), _clean_value(n).alias("value"))
             for n in spec]
    counts = (df.select(F.inline(F.array(*pairs)))
              .where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    targets = [(n, float(p), float(p) * rows[n]) for n in spec for p in spec[n]]
    target_df = df.sparkSession.createDataFrame(
        targets, "column string, prob double, target double")
    candidates = (counts.join(F.broadcast(target_df), "column")
                  .withColumn("below", F.lit(0).cast("long")))
    found = {(r["column"], r["prob"]): r["value"] for r in _rank_first(candidates).collect()}
    return {(n, p): float(found[(n, p)]) for n, p, _ in targets}


def _exact_bracketed(df: DataFrame, name: str, p: float, n_rows: int,
                     max_distinct: int, accuracy: int, max_rounds: int) -> float:
    value = _clean_value(name)
    lo, hi = -math.inf, math.inf
    below, inside = 0, n_rows
    target = p * n_rows
    delta = 2.0 / accuracy
    for _ in range(max_rounds):
        q = (target - below) / inside
        q_lo, q_hi = q - delta, q + delta
        bracket = df.select(value.alias("v")).where(
            F.col("v").isNotNull() & (F.col("v") >= lo) & (F.col("v") <= hi))
        probs = [min(max(q_lo, 0.0), 1.0), min(max(q_hi, 0.0), 1.0)]
        edges = bracket.agg(F.percentile_approx("v", probs, accuracy).alias("e")).first()["e"]
        new_lo = edges[0] if q_lo > 0 else lo
        new_hi = edges[1] if q_hi < 1 else hi
        counted = df.select(value.alias("v")).agg(
            F.count(F.when(F.col("v") < new_lo, 1)).alias("below"),
            F.count(F.when((F.col("v") >= new_lo) & (F.col("v") <= new_hi), 1)).alias("inside"),
            F.approx_count_distinct(F.when((F.col("v") >= new_lo) & (F.col("v") <= new_hi),
                                           F.col("v")), 0.05).alias("distinct"),
        ).first()
        lo, hi = new_lo, new_hi
        below, inside = int(counted["below"]), int(counted["inside"])
        if 2 * int(counted["distinct"]) <= max_distinct:
            break
    else:
        raise RuntimeError(f"quantiles: could not narrow {name!r} below {max_distinct} "
                           f"distinct values; raise max_distinct or accuracy")
    counts = (df.select(value.alias("value"))
              .where(F.col("value").isNotNull() & (F.col("value") >= lo) & (F.col("value") <= hi))
              .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(name).alias("column"), F.lit(p).alias("prob"),
                      F.lit(target).alias("target"), F.lit(below).cast("long").alias("below"),
                      "value", "n"))
    return float(_rank_first(counts).first()["value"])


def quantiles(df: DataFrame, spec: Mapping[str, Sequence[float]], exact: bool = False,
              **options) -> dict[str, list[float]]:
    """Quantiles of several columns: sketch by default, exact on request."""
    if exact:
        return exact_quantiles(df, spec, **options)
    return approximate_quantiles(df, spec, **options)
