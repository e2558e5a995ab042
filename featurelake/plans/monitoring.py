"""How the gold model, the stored loan features and the loans themselves age."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions import parse_date
from featurelake.plans.lending import (
    DATE,
    ENTITY,
    KEYS,
    GoldModel,
    build_silver,
    clean_attributes,
    loan_features,
    loan_rollup,
    parse_ledger_dates,
    spine_keys,
)

DAY_MICROS = 86_400_000_000


# ---------------------------------------------------------------- model drift

def label_shares(model: GoldModel, prefix: str) -> DataFrame:
    """Index and share of every label of a model among the labelled rows of its column."""
    totals = model.vocabulary.groupBy("column_name").agg(F.sum("label_count").alias("total"))
    return (model.vocabulary.join(F.broadcast(totals), "column_name")  # one row per column
            .select(F.col("column_name").alias("item"), "label",
                    F.col("label_index").alias(f"{prefix}_value"),
                    (F.col("label_count") / F.col("total")).alias(f"{prefix}_share")))


def model_drift(saved: GoldModel, refit: GoldModel) -> DataFrame:
    """How far a refit moves each statistic and each label of a saved model.

    A statistic has a NULL label and no shares. A label that one model lacks
    has a NULL index and a share of 0 there.
    """
    newer = refit.statistics_row()
    statistics = saved.vocabulary.sparkSession.createDataFrame(
        [(item, value, newer[item]) for item, value in saved.statistics_row().items()],
        "item string, saved_value double, refit_value double")
    labels = (label_shares(saved, "saved")
              .join(label_shares(refit, "refit"), ["item", "label"], "full")
              .fillna(0.0, ["saved_share", "refit_share"]))
    both = statistics.unionByName(labels, allowMissingColumns=True)
    return both.select(
        "item", "label", "saved_value", "refit_value",
        (F.col("refit_value") - F.col("saved_value")).alias("value_change"),
        "saved_share", "refit_share",
        (F.col("refit_share") - F.col("saved_share")).alias("share_change"))


# ---------------------------------------------------------------- scoring skew

def first_loan_known(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """The earliest ledger date known on each (customer, date) key, as ``known_first_loan``.

    ``ledger`` says in ``known_from`` since when a row counts. Its rows are
    reduced to one per customer and day first, so a busy customer's window
    holds days and not ledger rows.
    """
    landed = (ledger.groupBy(ENTITY, "known_from").agg(F.min(DATE).alias("first"))
              .withColumn("asked", F.lit(False)))
    asked = keys.select(ENTITY, F.col(DATE).alias("known_from"),
                        F.lit(None).cast("date").alias("first"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy(ENTITY).orderBy("known_from")  # rows of the same day included
    return (landed.unionByName(asked).withColumn("first", F.min("first").over(so_far))
            .where("asked").select(ENTITY, F.col("known_from").alias(DATE),
                                   F.col("first").alias("known_first_loan")))


def differs(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """Whether just one value is NULL or both lie more than a relative tolerance apart."""
    apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def scoring_skew(raw: Mapping[str, DataFrame], lag_days: int) -> DataFrame:
    """Per snapshot date and loan feature, stored values against those known when scoring.

    A scoring run ``lag_days`` after a snapshot (at midnight UTC) knows only
    the ledger rows that had landed by then. Rows without a date don't count.
    """
    silver = build_silver(raw).where(F.col(DATE).isNotNull())
    day = F.ceil(F.unix_micros("ingested_at") / F.lit(DAY_MICROS)) - lag_days
    ledger = (parse_ledger_dates(raw["loan_daily"])
              .withColumn("known_from", F.date_from_unix_date(day.cast("int"))))
    known = loan_rollup(ledger.where(F.col("known_from") <= F.col(DATE))).select(
        *KEYS, F.col("total_loan_amount").alias("known_loan_amount"),
        F.col("total_overdue_amt").alias("known_overdue_amt"))
    keys = spine_keys(clean_attributes(raw["attributes"])).where(F.col(DATE).isNotNull())
    rows = (silver.join(known, KEYS, "left")
            .join(first_loan_known(keys, ledger), KEYS, "left"))
    final = loan_features()
    scored = loan_features("known_loan_amount", "known_overdue_amt", F.col("known_first_loan"))
    pairs = rows.select(DATE, *(F.struct(scored[f].cast("double").alias("scored"),
                                         final[f].cast("double").alias("final")).alias(f)
                                for f in final))
    per_date = pairs.groupBy(DATE).agg(F.count(F.lit(1)).alias("row_count"), *(
        F.struct(F.lit(f).alias("feature"),
                 F.count_if(differs(F.col(f"{f}.scored"), F.col(f"{f}.final"))).alias("changed_rows"),
                 F.avg(f"{f}.scored").alias("scored_mean"),
                 F.avg(f"{f}.final").alias("final_mean")).alias(f) for f in final))
    return (per_date.select(DATE, "row_count", F.explode(F.array(*final)).alias("of"))
            .select(DATE, "of.feature", "row_count", "of.changed_rows", "of.scored_mean",
                    "of.final_mean"))


# ---------------------------------------------------------------- loan vintages

def vintage_curves(ledger: DataFrame) -> DataFrame:
    """Per month of origination and installment, loans that are and ever were overdue.

    Of an installment that landed more than once only the latest rows count,
    and of several that landed together the greatest overdue amount.
    """
    installments = (ledger.groupBy("loan_id", "installment_num")
                    .agg(F.max(F.struct("ingested_at", "overdue_amt")).alias("latest"),
                         F.min(parse_date("loan_start_date")).alias("start"))
                    .select("loan_id", "installment_num", "start", "latest.overdue_amt"))
    loan = Window.partitionBy("loan_id")  # one row per installment of the loan
    overdue = F.coalesce(F.col("overdue_amt") > 0, F.lit(False))
    aged = (installments
            .withColumn("vintage", F.trunc(F.min("start").over(loan), "month"))
            .withColumn("overdue", overdue)
            .withColumn("ever", F.max("overdue").over(loan.orderBy("installment_num"))))
    counted = aged.groupBy("vintage", "installment_num").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("overdue").alias("overdue_loans"),
        F.count_if("ever").alias("ever_overdue_loans"), F.sum("overdue_amt").alias("overdue_amt"))
    return counted.select(
        "vintage", "installment_num", "loans", "overdue_loans", "ever_overdue_loans",
        (F.col("ever_overdue_loans") / F.col("loans")).alias("ever_overdue_rate"), "overdue_amt")
