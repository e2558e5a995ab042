"""Which customers will be overdue next month, learned from earlier gold features."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions import flag
from featurelake.plans.lending import DATE, ENTITY, KEYS
from featurelake.sources.io import read_table, write_table
from featurelake.sources.schemas import GOLD_COLUMNS
from featurelake.sources.storage import fresh_location

FEATURES = [c for c in GOLD_COLUMNS if c not in KEYS]


def as_number(feature: str) -> Column:
    """A feature as a double, NULL where it is missing or not a number."""
    value = F.col(feature).cast("double")
    return F.when(~F.isnan(value), value)


def with_next_month(gold: DataFrame, rollup: DataFrame) -> DataFrame:
    """Add ``next_date``, a month on, and ``outcome``: overdue then (1), not (0) or unknown (NULL)."""
    outcomes = rollup.select(ENTITY, F.col(DATE).alias("next_date"),
                             flag(F.col("total_overdue_amt") > 0).alias("outcome"))
    return (gold.withColumn("next_date", F.add_months(DATE, 1))
            .join(outcomes, [ENTITY, "next_date"], "left"))


def may_learn_from(cutoff: Column) -> Column:
    """Whether a row's outcome was known before the cutoff."""
    return F.col("outcome").isNotNull() & (F.col("next_date") < cutoff)


def overdue_risk(gold: DataFrame, rollup: DataFrame, cutoff: str, trees: int = 30,
                 depth: int = 6, seed: int = 7) -> DataFrame:
    """The risk of being overdue next month for every gold row from ``cutoff`` on.

    A random forest learns from the rows whose outcome was known before the
    cutoff. Missing features (NaN too) count as -1, which no feature that can be missing
    takes otherwise. If all known outcomes are alike, or there are none, every
    row gets their smoothed share.
    """
    cut = F.lit(cutoff).cast("date")
    filled = [F.coalesce(as_number(c), F.lit(-1.0)).alias(c) for c in FEATURES]
    rows = with_next_month(gold, rollup).select(
        *KEYS, "next_date", "outcome", F.col("has_overdue").alias("overdue_now"), *filled)
    # Training goes over the rows several times; stored, they are joined and shuffled once.
    path = fresh_location(gold.sparkSession, "overdue-risk")
    write_table(rows, path)
    rows = read_table(gold.sparkSession, path)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = rows.where(may_learn_from(cut))
    n, overdue = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("outcome"), F.lit(0))).first()
    later = rows.where(F.col(DATE) >= cut)
    if 0 < overdue < n:
        forest = RandomForestClassifier(labelCol="outcome", numTrees=trees, maxDepth=depth,
                                        seed=seed)
        later = forest.fit(known.select("features", "outcome")).transform(later)
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((overdue + 0.5) / (n + 1))
    return later.select(*KEYS, F.col("overdue_now").alias("has_overdue"), "outcome",
                        risk.alias("risk"))
