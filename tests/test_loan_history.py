"""Ledger history, survival curves, risk bins and activity counts on rows made up for the tests."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelake.operators import join_holding
from featurelake.plans import loan_history, queries, reference_sql
from featurelake.plans.risk import overdue_risk
from featurelake.plans.risk_bins import monotone_bins, pooled
from featurelake.sources.schemas import GOLD_SCHEMA

LEDGER = ("Customer_ID string, loan_id string, installment_num long, ingested_at timestamp, snapshot_date string, "
          "loan_start_date string, tenure long, loan_amt double, due_amt double, paid_amt double, "
          "overdue_amt double, balance double")


def landed(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def row(loan, n, at, due_on, due=10.0, paid=10.0, overdue=0.0, start="2024-01-01"):
    return ("C1", loan, n, at, due_on, start, 3, 100.0, due, paid, overdue, 100.0 - 10 * n)


def keys(spark, *days):
    return spark.createDataFrame([("C1", dt.date(2024, 1, d)) for d in days], "Customer_ID string, snapshot_date date")


def test_a_restatement_counts_from_the_day_it_is_known(spark):
    ledger = spark.createDataFrame([
        row("L1", 0, landed(2), "2024-01-01"), row("L1", 1, landed(5), "2024-01-04", paid=10.0),
        row("L1", 1, landed(9, 1), "2024-01-04", paid=4.0, overdue=6.0),
        row("L1", 0, landed(12), "2024-01-01", overdue=99.0)], LEDGER)  # an old installment lands late
    known = loan_history.loans_as_known(keys(spark, 1, 2, 5, 9, 10, 20), ledger).collect()
    assert {r.snapshot_date.day: (r.installment_num, r.overdue_amt) for r in known} == {
        2: (0, 0.0), 5: (1, 0.0), 9: (1, 0.0), 10: (1, 6.0), 20: (1, 6.0)}
    missed = loan_history.trailing_overdue(keys(spark, 9, 10, 11, 12), ledger, days=(7, 60)).collect()
    assert {r.snapshot_date.day: tuple(r)[2:] for r in missed} == {
        9: (0, 0, 0, 0), 10: (6, 1, 6, 1), 11: (6, 1, 6, 1), 12: (0, 0, 6, 1)}


def test_intervals_that_hold_match_a_plain_comparison(spark):
    random = np.random.default_rng(4)
    day = lambda n: dt.date(2023, 11, 20) + dt.timedelta(int(n))
    points = [(int(e), day(d)) for e, d in zip(random.integers(0, 3, 90), random.integers(0, 200, 90))]
    spans = [(int(e), day(a), None if n > 90 else day(a + n), k)
             for k, (e, a, n) in enumerate(random.integers([0, 0, 0], [4, 260, 100], (60, 3)))]
    found = join_holding(spark.createDataFrame(points, "e int, at date"),
                         spark.createDataFrame(spans, "e int, since date, until date, k int"), "e", "at")
    expected = [(e, at, k) for e, at in points for own, a, b, k in spans if own == e and a <= at and (not b or at < b)]
    assert sorted((r.e, r["at"], r.k) for r in found.collect()) == sorted(expected) and len(expected) > 100


def test_time_to_first_overdue_counts_unfinished_loans(spark):
    rows = []
    for loan, late, last in (("A", 1, 3), ("B", 2, 3), ("C", None, 1), ("D", None, 3), ("E", 2, 2)):
        rows += [row(loan, n, landed(n + 1), "2024-01-01", overdue=5.0 if late is not None and n >= late else 0.0)
                 for n in range(last + 1)]
    curve = loan_history.time_to_first_overdue(spark.createDataFrame(rows, LEDGER)).orderBy("installment_num")
    got = [tuple(r)[1:] for r in curve.collect()]
    assert [g[:4] for g in got] == [(1, 5, 1, 1), (2, 3, 2, 0), (3, 1, 0, 1)]
    assert [g[4] for g in got] == pytest.approx([4 / 5, 4 / 5 * 1 / 3, 4 / 5 * 1 / 3])


def best_monotone_error(shares, weights):
    """The least squared error of any rising fit, by trying every cut into bins."""
    n, best = len(shares), math.inf
    for cuts in range(1 << (n - 1)):
        edges = [0, *(k + 1 for k in range(n - 1) if cuts >> k & 1), n]
        means = [np.average(shares[i:j], weights=weights[i:j]) for i, j in zip(edges, edges[1:])]
        if all(a <= b for a, b in zip(means, means[1:])):
            fitted = np.repeat(means, np.diff(edges))
            best = min(best, float((weights * (shares - fitted)**2).sum()))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_pooling_gives_the_best_rising_fit(seed):
    random = np.random.default_rng(seed)
    n = random.integers(1, 6, 9)
    bad = random.integers(0, n + 1)
    bins = pooled(pd.DataFrame({"low": range(9), "high": range(9), "row_count": n, "overdue_rows": bad}), True)
    shares = bins.overdue_rows / bins.row_count
    assert shares.is_monotonic_increasing and shares.is_unique and bins.row_count.sum() == n.sum()
    fitted = np.array([shares[(bins.low <= k) & (bins.high >= k)].iloc[0] for k in range(9)])
    assert (n * (bad / n - fitted)**2).sum() == pytest.approx(best_monotone_error(bad / n, n))


@pytest.mark.parametrize("stretches", [64, 3])
def test_monotone_bins_choose_a_direction_and_keep_missing_values_apart(spark, stretches):
    random = np.random.default_rng(2)
    values = random.integers(0, 40, 600)
    outcome = (random.random(600) < 0.9 - values / 50).astype(int)
    rows = [(float(v), 1.0, int(y)) for v, y in zip(values, outcome)] + [(None, 1.0, 1), (float("nan"), 1.0, 0)]
    found = monotone_bins(spark.createDataFrame(rows, "falls double, same double, outcome int"),
                          ["falls", "same"], stretches=stretches).toPandas()
    falls = found[found.feature == "falls"].sort_values("low", na_position="last")
    counted = pd.DataFrame({"low": values, "high": values, "row_count": 1, "overdue_rows": outcome}).groupby(
        ["low", "high"], as_index=False).sum()
    assert falls.iloc[:-1, 1:5].values.tolist() == pooled(counted, False).values.tolist()
    assert falls.iloc[-1].row_count == 2 and math.isnan(falls.iloc[-1].low)
    p = (falls.overdue_rows + 0.5) / (falls.overdue_rows.sum() + 0.5)
    good = falls.row_count - falls.overdue_rows
    q = (good + 0.5) / (good.sum() + 0.5)
    assert falls.weight.tolist() == pytest.approx(np.log(p / q).tolist())
    assert falls.information_value.tolist() == pytest.approx([((p - q) * np.log(p / q)).sum()] * len(falls))
    assert found[found.feature == "same"].row_count.tolist() == [602]


def test_active_customers_lie_within_five_percent(spark, tables_dir):
    days = f"SELECT DISTINCT Customer_ID, {reference_sql.parsed_date('snapshot_date')} AS day FROM '{tables_dir}/loan_daily.parquet'"
    months = f"SELECT DISTINCT Customer_ID, date_trunc('month', day)::DATE AS month FROM ({days}) WHERE day IS NOT NULL"
    exact = duckdb.sql(f"""WITH m AS ({months}), s AS (SELECT DISTINCT month FROM m)
        SELECT a.month, b.month, count(DISTINCT Customer_ID) FROM s a JOIN s b ON a.month <= b.month
        JOIN m ON m.month BETWEEN a.month AND b.month GROUP BY ALL""").fetchall()
    found = {(r.first_month, r.last_month): r.customers
             for r in queries.active_customers_any_period(spark, tables_dir).collect()}
    assert set(found) == {(a, b) for a, b, _ in exact}
    assert all(abs(found[a, b] - n) <= max(2, 0.05 * n) for a, b, n in exact)


def test_risk_takes_features_that_are_not_numbers_as_missing(spark):
    names = [f.name for f in GOLD_SCHEMA]
    rows = spark.range(40).select(
        F.concat(F.lit("C"), F.col("id")).alias("Customer_ID"),
        F.when(F.col("id") < 30, F.lit("2024-03-01")).otherwise(F.lit("2024-08-01")).cast("date").alias("snapshot_date"),
        *(F.when(F.col("id") % 3 == 0, F.lit("NaN").cast("double")).otherwise(F.col("id") % 5)
          .cast("double" if f.dataType.simpleString() == "double" else "int").alias(f.name)
          if f.dataType.simpleString() == "double" else F.lit(0).cast(f.dataType).alias(f.name)
          for f in GOLD_SCHEMA if f.name not in ("Customer_ID", "snapshot_date"))).select(*names)
    rollup = rows.select("Customer_ID", F.add_months("snapshot_date", 1).alias("snapshot_date"),
                         (F.length("Customer_ID") - 2).cast("double").alias("total_overdue_amt"))
    scored = overdue_risk(rows, rollup, "2024-07-01", trees=3)
    # Joined once and stored, not again for every pass over the rows.
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    risks = [r.risk for r in scored.collect()]
    assert len(risks) == 10 and all(0 <= r <= 1 for r in risks)
