"""The loan ledger as it was known on any day, and what it tells about missed payments.

Ledger rows land late and are restated. Every row therefore becomes a version
that holds from the first midnight (UTC) after it landed until the next version
does, and snapshots are joined to the versions that hold on their date. Rows
that land later never change what an earlier snapshot sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions import parse_date
from featurelake.operators import join_holding
from featurelake.plans.lending import DATE, ENTITY, KEYS

DAY_MICROS = 86_400_000_000
LOAN = [ENTITY, "loan_id"]


def known_from(landed: Column) -> Column:
    """The first day at whose start (midnight UTC) a row that landed then is known."""
    return F.date_from_unix_date(F.ceil(F.unix_micros(landed) / F.lit(DAY_MICROS)).cast("int"))


def with_validity(versions: DataFrame, of: Sequence[str], *order: str) -> DataFrame:
    """Add ``since`` and ``until`` (not included; NULL: still) to the versions of ``of``.

    Versions that are replaced before the first midnight after they landed go.
    """
    following = F.lead("since").over(Window.partitionBy(*of).orderBy("ingested_at", *order))
    return (versions.withColumn("since", known_from(F.col("ingested_at")))
            .withColumn("until", following).where("until IS NULL OR until > since"))


# ---------------------------------------------------------------- loans as known

def loan_states(ledger: DataFrame) -> DataFrame:
    """The newest installment of every loan and since when it is known.

    A row makes a new state when its installment is as high as any that landed
    before it. Amounts are the greatest among rows of one installment that
    landed together.
    """
    landed = ledger.groupBy(*LOAN, "installment_num", "ingested_at").agg(
        *(F.max(c).alias(c) for c in ("loan_amt", "overdue_amt", "balance")))
    so_far = Window.partitionBy(*LOAN).orderBy("ingested_at", "installment_num")
    newest = landed.withColumn("highest", F.max("installment_num").over(so_far)).where(
        "installment_num = highest").drop("highest")
    return with_validity(newest, LOAN, "installment_num")


def loans_as_known(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every loan of a customer as each of their snapshots could have known it that day.

    One row per key and loan with a known row. A loan stays listed after its
    last installment. Keys without known loans give no row.
    """
    return join_holding(keys, loan_states(ledger), ENTITY, DATE).select(
        *KEYS, "loan_id", "installment_num", F.col("ingested_at").alias("known_at"), "loan_amt",
        "overdue_amt", "balance")


# ---------------------------------------------------------------- missed payments

def missed_payments(ledger: DataFrame) -> DataFrame:
    """The versions of all installments that were not fully paid: ``due_on`` and ``missed``."""
    landed = (ledger.withColumn("due_on", parse_date(DATE)).where("due_on IS NOT NULL")
              .groupBy(*LOAN, "installment_num", "due_on", "ingested_at")
              .agg(F.max(F.col("due_amt") - F.col("paid_amt")).alias("missed")))
    return with_validity(landed, [*LOAN, "installment_num", "due_on"]).where("missed > 0")


def trailing_overdue(keys: DataFrame, ledger: DataFrame, days: Sequence[int]) -> DataFrame:
    """Amount and number of installments missed in the last ``days`` before each snapshot.

    Counts ledger dates from that many days before the snapshot to the day
    before it, each installment as it was known on the snapshot's day. Keys
    without any keep 0.
    """
    widest = max(days)
    # A version matters between its ledger date and the end of the widest window only.
    versions = (missed_payments(ledger)
                .withColumn("since", F.greatest("since", F.date_add("due_on", 1)))
                .withColumn("until", F.least("until", F.date_add("due_on", widest + 1)))
                .where("since < until").select(ENTITY, "since", "until", "due_on", "missed"))
    within = {n: F.col("due_on") >= F.date_sub(DATE, n) for n in days}
    sums = join_holding(keys, versions, ENTITY, DATE).groupBy(*KEYS).agg(*(
        column for n, recent in within.items() for column in (
            F.sum(F.when(recent, F.col("missed"))).alias(f"missed_amt_{n}d"),
            F.count_if(recent).alias(f"missed_installments_{n}d"))))
    return keys.join(sums, KEYS, "left").fillna(0, [c for c in sums.columns if c not in KEYS])


# ---------------------------------------------------------------- survival

def latest_installments(ledger: DataFrame) -> DataFrame:
    """One row per installment of a loan: the greatest amounts among its rows that landed last."""
    amounts = ["overdue_amt", "due_amt", "tenure"]
    landed = ledger.groupBy(*LOAN, "installment_num", "ingested_at").agg(
        *(F.max(c).alias(c) for c in amounts), F.min(parse_date(DATE)).alias("due_on"),
        F.min(parse_date("loan_start_date")).alias("started"))
    last = F.max(F.struct("ingested_at", *amounts, "due_on", "started")).alias("last")
    return landed.groupBy(*LOAN, "installment_num").agg(last).select(
        *LOAN, "installment_num", *(f"last.{c}" for c in (*amounts, "due_on", "started")))


def time_to_first_overdue(ledger: DataFrame) -> DataFrame:
    """How many installments loans stay on time, per quarter of origination.

    A product-limit estimate: at every installment the share of loans that turn
    overdue for the first time is taken among those still observed, so loans
    that have not run to their end count for as long as they have run. Returns
    ``quarter``, ``installment_num``, ``at_risk`` (on time until then and
    observed), ``first_overdue``, ``unfinished`` (last seen then, still on time)
    and ``on_time_share``, the estimated share of loans on time beyond it.
    """
    late = F.when(F.col("overdue_amt") > 0, F.col("installment_num"))
    loans = (latest_installments(ledger).groupBy(*LOAN)
             .agg(F.trunc(F.min("started"), "quarter").alias("quarter"), F.min(late).alias("late"),
                  F.max("installment_num").alias("last")))
    ended = (loans.withColumn("installment_num", F.coalesce("late", "last"))
             .groupBy("quarter", "installment_num")
             .agg(F.count("late").alias("first_overdue"),
                  F.count_if(F.col("late").isNull()).alias("unfinished")))
    curve = Window.partitionBy("quarter").orderBy("installment_num")  # one row per installment
    from_here = curve.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (ended.withColumn("at_risk", F.sum(F.col("first_overdue") + F.col("unfinished")).over(from_here))
            .withColumn("on_time_share", F.product(1 - F.col("first_overdue") / F.col("at_risk")).over(curve))
            .select("quarter", "installment_num", "at_risk", "first_overdue", "unfinished", "on_time_share"))


# ---------------------------------------------------------------- forecast

STATES = 4


def overdue_state() -> Column:
    """0: nothing overdue, 1: up to one installment, 2: up to two, 3: more; NULL: unknown."""
    overdue, due = F.col("overdue_amt"), F.col("due_amt")
    known = overdue.isNotNull() & due.isNotNull()
    return F.when(known, F.when(overdue <= 0, 0).when(overdue <= due, 1).when(overdue <= 2 * due, 2).otherwise(3))


def delinquency_forecast(ledger: DataFrame, today: str, months: int = 6) -> DataFrame:
    """Expected and actual loans per overdue state, 1 to ``months`` months after ``today``.

    The shares of loans that move from state to state are counted for every
    installment number up to ``today`` and applied one after the other to the
    loans running then. A state that no counted loan ever left or kept stays.
    """
    day = F.lit(today).cast("date")
    states = latest_installments(ledger).select(
        *LOAN, F.col("installment_num").alias("n"), "due_on", "tenure", overdue_state().alias("state")).checkpoint()
    past = states.where(F.col("due_on") <= day)
    following = past.select(*LOAN, (F.col("n") - 1).alias("n"), F.col("state").alias("next_state"))
    counted = (states.join(following, [*LOAN, "n"]).where("state IS NOT NULL AND next_state IS NOT NULL")
               .groupBy("n", "state", "next_state").agg(F.count(F.lit(1)).alias("moves")))
    every = Window.partitionBy("n", "state")  # at most one row per next state
    moves = counted.select("n", "state", "next_state", (F.col("moves") / F.sum("moves").over(every)).alias("share"))
    moves = moves.checkpoint()  # a few rows per installment number

    running = past.groupBy(*LOAN).agg(F.max(F.struct("n", "state", "tenure")).alias("now")).select(
        *LOAN, "now.*").where("state IS NOT NULL")
    ahead = running.groupBy("n", "tenure", "state").agg(F.count(F.lit(1)).cast("double").alias("loans"))
    expected = None
    for h in range(1, months + 1):
        ahead = (ahead.where("n < tenure").join(moves, ["n", "state"], "left")
                 .select((F.col("n") + 1).alias("n"), "tenure", F.coalesce("next_state", "state").alias("state"),
                         (F.col("loans") * F.coalesce("share", F.lit(1.0))).alias("loans"))
                 .groupBy("n", "tenure", "state").agg(F.sum("loans").alias("loans")).checkpoint())
        step = ahead.select(F.lit(h).alias("months_ahead"), "state", F.col("loans").alias("expected"))
        expected = step if expected is None else expected.unionByName(step)

    later = running.select(*LOAN, F.col("n").alias("from_n"), F.col("tenure").alias("until_n"))
    actual = (states.join(later, LOAN).withColumn("months_ahead", (F.col("n") - F.col("from_n")).cast("int"))
              .where(F.col("months_ahead").between(1, months) & (F.col("n") <= F.col("until_n"))
                     & F.col("state").isNotNull()).select("months_ahead", "state", F.lit(1).alias("actual")))
    cells = ledger.sparkSession.range(months * STATES).select(
        (F.floor(F.col("id") / STATES) + 1).cast("int").alias("months_ahead"),
        (F.col("id") % STATES).cast("int").alias("state"))
    return (expected.unionByName(actual, allowMissingColumns=True)
            .unionByName(cells, allowMissingColumns=True).groupBy("months_ahead", "state")
            .agg(F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_loans"),
                 F.count("actual").alias("actual_loans")))
