"""Reports against brute-force counts on made-up rows with repeats and NULLs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelake.plans import reports
from featurelake.plans.lending import CleanSources


def test_duplicate_rows_counts(spark):
    rows = [("A", "2024-01-01", "x"), ("A", "2024-01-01", "x"), ("A", "2024-01-01", None),
            ("A", "2024-01-01", None), ("B", "2024-01-01", "y"), ("B", "2024-02-01", "y")]
    df = spark.createDataFrame(rows, "Customer_ID string, snapshot_date string, v string")
    got = reports.duplicate_rows(df, "t", ["Customer_ID", "snapshot_date"]).first()
    distinct = set(rows)
    per_key = Counter((r[0], r[1]) for r in distinct)
    assert (got.row_count, got.distinct_rows, got.distinct_keys, got.conflicting_keys) == (
        len(rows), len(distinct), len(per_key), sum(1 for n in per_key.values() if n > 1))


def test_repeated_installments(spark):
    rows = [("L1", 1, 10.0, "2024-01-02 00:00:00"), ("L1", 1, 10.0, "2024-01-02 00:00:00"),
            ("L1", 1, None, "2024-03-01 00:00:00"), ("L1", 2, 5.0, "2024-01-03 00:00:00"),
            ("L2", 1, 0.0, "2024-01-04 00:00:00"), ("L2", 1, 7.0, "2024-01-05 00:00:00")]
    df = spark.createDataFrame(rows, "loan_id string, installment_num long, overdue_amt double, "
                                     "landed string").selectExpr("*", "timestamp(landed) AS ingested_at")
    got = {(r.loan_id, r.installment_num): (r.row_count, r.distinct_rows, r.overdue_amt_sum)
           for r in reports.repeated_installments(df.drop("landed")).collect()}
    assert got == {("L1", 1): (3, 2, 20.0), ("L2", 1): (2, 2, 7.0)}


def test_late_arrivals_count_rows_that_landed_after_the_lag(spark):
    rows = [("2024-01-01", "2024-01-08 00:00:00"), ("2024-01-01", "2024-01-08 00:00:01"),
            ("2024-01-01", "2024-01-02 00:00:00"), ("2024-02-01", "2024-02-02 00:00:00"),
            ("soon", "2024-02-02 00:00:00")]
    df = (spark.createDataFrame(rows, "snapshot_date string, landed string")
          .selectExpr("snapshot_date", "timestamp(landed) AS ingested_at"))
    got = {str(r.snapshot_date): (r.row_count, r.late_rows, r.max_delay_seconds)
           for r in reports.late_arrivals(df, lag_days=7).collect()}
    assert got == {"2024-01-01": (3, 1, 7 * 86400 + 1), "2024-02-01": (1, 0, 86400),
                   "None": (1, 0, None)}


def keyed(spark, *keys):
    """Rows of a customer and date, each given as ``A 2024-01-01``, or ``A`` for no date."""
    rows = [tuple((k.split() + [None])[:2]) for k in keys]
    return (spark.createDataFrame(rows, "Customer_ID string, day string")
            .withColumn("snapshot_date", F.to_date("day")).drop("day"))


@pytest.fixture
def sources(spark):
    """Cleaned sources with a repeated key, a key without matches and keys without a date."""
    loans = [("A", "2024-01-01", 5.0), ("B", "2024-02-01", None), ("D", None, 1.0)]
    first = [("A", "2024-01-01"), ("B", "2024-02-01"), ("D", None)]
    return CleanSources(
        attributes=keyed(spark, "A 2024-01-01", "A 2024-01-01", "A 2023-12-01", "B 2024-01-01",
                         "C 2024-01-01", "D"),
        financials=keyed(spark, "A 2024-01-01", "A 2024-01-01", "A 2024-01-01", "B 2024-01-01", "D"),
        clickstream=keyed(spark, "B 2024-01-01", "B 2024-01-01", "Z 2024-01-01", "D"),
        rollup=spark.createDataFrame(loans, "Customer_ID string, day string, total_overdue_amt double")
        .selectExpr("Customer_ID", "date(day) AS snapshot_date", "total_overdue_amt"),
        first_loan=spark.createDataFrame(first, "Customer_ID string, day string")
        .selectExpr("Customer_ID", "date(day) AS first_loan_date"))


def test_fanout_multiplies_the_rows_of_each_side(sources):
    got = {(r.Customer_ID, str(r.snapshot_date)): tuple(r)[2:] for r in reports.join_fanout(sources).collect()}
    assert got == {("A", "2024-01-01"): (2, 3, 0, 6), ("B", "2024-01-01"): (1, 1, 2, 2)}


def test_coverage_counts_every_spine_key_once(sources):
    got = {str(r.snapshot_date): tuple(r)[1:] for r in reports.spine_coverage(sources).collect()}
    # Keys, then those with financials, clicks, loans and overdue loans, those of customers
    # without any loan, and those before the customer's first loan.
    assert got == {"2024-01-01": (3, 2, 1, 1, 1, 1, 1), "2023-12-01": (1, 0, 0, 0, 0, 0, 1)}


def test_orphans_are_keys_without_a_spine_row(spark, sources):
    raw = spark.createDataFrame(
        [("A", "2024-01-01"), ("A", "2024-02-01"), ("A", "2024-02-01"), ("D", "01/02/2024"),
         ("a", "2024-01-01")], "Customer_ID string, snapshot_date string")
    got = reports.orphan_keys(sources.attributes, {"clicks": raw, "none": raw.where("false")}).collect()
    assert {(r.source_table, r.Customer_ID, str(r.snapshot_date), r.row_count) for r in got} == {
        ("clicks", "A", "2024-02-01", 2), ("clicks", "D", "None", 1), ("clicks", "a", "2024-01-01", 1)}


def test_portfolio_totals_keep_undated_and_missing_amounts(spark):
    rows = [("A", "2024-01-01", 10.0, None, 1), ("B", "2024-01-01", 5.0, 2.0, 3), ("C", None, 1.0, None, 1)]
    rollup = spark.createDataFrame(rows, "Customer_ID string, snapshot_date string, total_loan_amount double, "
                                         "total_overdue_amt double, num_installments long")
    assert {tuple(r) for r in reports.portfolio_totals(rollup).collect()} == {
        ("2024-01-01", 2, 15.0, 2.0, 4), (None, 1, 1.0, None, 1)}


def test_junk_and_missing_values_are_told_apart(spark):
    rows = [("34_", "2024-01-01"), ("34", "2024-1-1"), (None, None), (" 7.9 ", "2024-02-30"), ("", "")]
    df = spark.createDataFrame(rows, "Age string, snapshot_date string")
    got = reports.value_quality(df, "t", {"Age": "int", "snapshot_date": "date"}).collect()
    assert {tuple(r) for r in got} == {("t", "Age", 5, 1, 2), ("t", "snapshot_date", 5, 1, 3)}


def test_profile_of_features_by_date(spark):
    rows = [("2024-01-01", 1, None), ("2024-01-01", 3, None), ("2024-01-01", None, None),
            ("2024-02-01", -5, 0.5), (None, 9, 9.0)]
    df = spark.createDataFrame(rows, "day string, a int, b double")
    got = {tuple(r) for r in reports.feature_profile(df, "day", ["a", "b"]).collect()}
    assert got == {("2024-01-01", "a", 3, 1, 2.0, 1.0, 3.0), ("2024-01-01", "b", 3, 3, None, None, None),
                   ("2024-02-01", "a", 1, 0, -5.0, -5.0, -5.0), ("2024-02-01", "b", 1, 0, 0.5, 0.5, 0.5)}
