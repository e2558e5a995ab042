"""Bins of steadily rising or falling overdue risk for every numeric feature.

Values are counted first, so repeated ones cost nothing later. Fitting a risk
that never falls as the value rises means pooling neighbours that are out of
order until none are. The order of pooling doesn't matter: stretches of a
feature's values are pooled in separate tasks, which leaves few bins of each, and
those are pooled to the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.plans.risk import as_number, may_learn_from, with_next_month
from featurelake.sources.schemas import FE_COLUMNS

FEATURES = ["Age_imputed", "debt_to_income", "loan_to_income", "session_sum", "days_since_first_loan",
            *FE_COLUMNS]
BIN = "low double, high double, row_count long, overdue_rows long"
BIN_COLUMNS = ["low", "high", "row_count", "overdue_rows"]


def pooled(bins: pd.DataFrame, rising: bool) -> pd.DataFrame:
    """Pool neighbouring bins until the share of overdue rows only rises (or only falls).

    Shares are compared as fractions of whole numbers, so equal ones always pool.
    """
    held: list[list] = []
    for low, high, rows, overdue in bins.sort_values("low")[BIN_COLUMNS].itertuples(index=False):
        held.append([low, high, int(rows), int(overdue)])
        while len(held) > 1:
            (_, _, n, bad), (_, _, next_n, next_bad) = held[-2:]
            gap = next_bad * n - bad * next_n  # above 0 where the share rises
            if (gap if rising else -gap) > 0:
                break
            last = held.pop()
            held[-1] = [held[-1][0], last[1], n + next_n, bad + next_bad]
    return pd.DataFrame(held, columns=BIN_COLUMNS)


def explained(bins: pd.DataFrame) -> float:
    """What the bins take off the squared error; more is better."""
    return math.fsum(bad * bad / n for n, bad in zip(bins["row_count"], bins["overdue_rows"]))


def monotone_bins(rows: DataFrame, features: Sequence[str], outcome: str = "outcome",
                  stretches: int = 64) -> DataFrame:
    """Cut each feature into bins of steadily rising or falling share of ``outcome``.

    Returns one row per ``feature`` and bin: its smallest and largest value
    (``low``, ``high``), ``row_count``, ``overdue_rows``, ``weight`` (the
    logarithm of the bin's share of all overdue rows over its share of all
    others) and the feature's ``information_value``. The direction that fits
    better is kept, rising where both fit alike. Missing values (NaN too) are a
    bin of their own with NULL bounds, after which the order plays no part.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), as_number(f).alias("value"))
                                for f in features))).alias("of")
    counted = (rows.select(pairs, F.col(outcome).alias("overdue")).groupBy("of.feature", "of.value")
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum("overdue").cast("long").alias("overdue_rows"))
               .checkpoint())
    known = counted.where("value IS NOT NULL")
    cuts = F.percentile_approx("value", [k / stretches for k in range(1, stretches)]).alias("cuts")
    cut = known.join(F.broadcast(known.groupBy("feature").agg(cuts)), "feature")  # one row per feature
    placed = cut.select(
        "feature", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("stretch"),
        F.col("value").alias("low"), F.col("value").alias("high"), "row_count", "overdue_rows",
        F.explode(F.array(F.lit(True), F.lit(False))).alias("rising"))

    def pool(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        return pooled(bins, key[-1]).assign(feature=key[0], rising=key[-1])

    def choose(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        rising, falling = (pooled(bins[bins["rising"] == way], way) for way in (True, False))
        better = explained(falling) > explained(rising) * (1 + 1e-12)
        return (falling if better else rising).assign(feature=key[0])

    few = placed.groupBy("feature", "stretch", "rising").applyInPandas(pool, f"{BIN}, feature string, rising boolean")
    fitted = few.groupBy("feature").applyInPandas(choose, f"{BIN}, feature string")
    missing = counted.where("value IS NULL").select("feature", "row_count", "overdue_rows")
    bins = fitted.unionByName(missing, allowMissingColumns=True)

    whole = Window.partitionBy("feature")  # the bins of one feature
    other = F.col("row_count") - F.col("overdue_rows")
    p = (F.col("overdue_rows") + 0.5) / (F.sum("overdue_rows").over(whole) + 0.5)
    q = (other + 0.5) / (F.sum(other).over(whole) + 0.5)
    return (bins.withColumns({"p": p, "q": q}).withColumn("weight", F.log(F.col("p") / F.col("q")))
            .withColumn("information_value", F.sum((F.col("p") - F.col("q")) * F.col("weight")).over(whole))
            .select("feature", *BIN_COLUMNS, "weight", "information_value"))


def overdue_risk_bins(gold: DataFrame, rollup: DataFrame, cutoff: str) -> DataFrame:
    """Monotone bins of the numeric gold features over the rows whose outcome was known before ``cutoff``."""
    rows = with_next_month(gold, rollup).where(may_learn_from(F.lit(cutoff).cast("date")))
    return monotone_bins(rows, FEATURES)
