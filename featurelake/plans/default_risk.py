"""Training rows for the risk that a new loan is overdue, free of anything learnt after it started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions import flag, parse_date
from featurelake.operators import join_holding
from featurelake.plans.lending import DATE, ENTITY, KEYS, GoldModel, gold_features, parse_ledger_dates
from featurelake.plans.loan_history import LOAN, known_from
from featurelake.sources.schemas import GOLD_COLUMNS

#: The installment at which a loan is judged.
JUDGED_AT = 6


def default_training_set(silver: DataFrame, model: GoldModel, ledger: DataFrame) -> DataFrame:
    """Every loan with its customer's gold features from before it started, and its ``outcome``.

    A loan gets all gold rows of the latest snapshot before its start, or one row
    of NULLs if there is none. Features that come from the ledger are recomputed
    from the rows that had landed by midnight (UTC) at the start of that day, so
    rows that land later never change one. ``outcome`` says whether the loan was
    overdue at its sixth installment by what landed last about it; it is NULL
    where that is not known yet. Loans without a start date are left out.
    """
    sixth = F.when(F.col("installment_num") == JUDGED_AT, F.struct("ingested_at", "overdue_amt"))
    overdue = F.max(sixth)["overdue_amt"]
    loans = (ledger.groupBy(*LOAN).agg(F.min(parse_date("loan_start_date")).alias("loan_start_date"),
                                       F.when(overdue.isNotNull(), flag(overdue > 0)).alias("outcome"))
             .where("loan_start_date IS NOT NULL").checkpoint())
    seen = latest_snapshots(loans.drop("outcome"), silver).checkpoint()
    landed = parse_ledger_dates(ledger).withColumn("since", known_from(F.col("ingested_at")))
    rows = (silver.drop("total_loan_amount", "total_overdue_amt", "first_loan_date")
            .join(seen.join(known_totals(seen, landed), LOAN, "left")
                  .join(known_first_loans(seen, landed), LOAN, "left").drop("loan_start_date"), KEYS))
    features = gold_features(rows, model, carried=["loan_id"])
    return loans.join(features, LOAN, "left").select(
        "loan_id", ENTITY, "loan_start_date", *(c for c in GOLD_COLUMNS if c != ENTITY), "outcome")


def latest_snapshots(loans: DataFrame, silver: DataFrame) -> DataFrame:
    """The last snapshot date of the customer before each loan's start, where there is one."""
    following = F.lead(DATE).over(Window.partitionBy(ENTITY).orderBy(DATE))
    current = (silver.select(*KEYS).where(F.col(DATE).isNotNull()).distinct()
               .select(*KEYS, F.date_add(DATE, 1).alias("since"), F.date_add(following, 1).alias("until")))
    return join_holding(loans, current, ENTITY, "loan_start_date").drop("since", "until")


def known_totals(seen: DataFrame, landed: DataFrame) -> DataFrame:
    """Ledger totals of each loan's snapshot from rows known when the loan started."""
    totals = ["total_loan_amount", "total_overdue_amt"]
    daily = landed.groupBy(*KEYS, "since").agg(*(F.sum(c).alias(t) for c, t in zip(("loan_amt", "overdue_amt"), totals)))
    return (seen.join(daily, KEYS).where("since <= loan_start_date").groupBy(*LOAN)
            .agg(*(F.sum(t).alias(t) for t in totals)))


def known_first_loans(seen: DataFrame, landed: DataFrame) -> DataFrame:
    """The customer's earliest ledger date as known when each loan started."""
    in_order = Window.partitionBy(ENTITY).orderBy("since")
    daily = landed.where(F.col(DATE).isNotNull()).groupBy(ENTITY, "since").agg(F.min(DATE).alias("first_loan_date"))
    before = F.min("first_loan_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    earlier = (daily.withColumn("before", before).where("before IS NULL OR first_loan_date < before").drop("before")
               .withColumn("until", F.lead("since").over(in_order)))
    return join_holding(seen.select(*LOAN, "loan_start_date"), earlier, ENTITY, "loan_start_date").select(
        *LOAN, "first_loan_date")
