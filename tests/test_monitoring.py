"""Loan vintages and overdue risk on rows made up for the tests."""

import datetime as dt

from featurelake.plans import monitoring, queries


def test_vintages_take_the_latest_rows_and_remember_overdue_loans(spark):
    rows = [("L1", "2024-01-15", 0, 0.0, 1), ("L1", "2024-01-15", 1, 0.0, 2),
            ("L1", "2024-01-15", 1, 5.0, 9), ("L1", "2024-01-15", 2, None, 3),
            ("L2", "2024-01-02", 0, 0.0, 1), ("L2", "2024-01-02", 0, 0.0, 1),
            ("L2", "2024-01-02", 1, 7.0, 2), ("L2", "2024-01-02", 1, 0.0, 4),
            ("L3", "soon", 0, None, 1)]
    ledger = (spark.createDataFrame(rows, "loan_id string, loan_start_date string, "
                                          "installment_num long, overdue_amt double, day int")
              .selectExpr("*", "timestamp_seconds(day * 86400) AS ingested_at"))
    got = {(r.vintage, r.installment_num): tuple(r)[2:]
           for r in monitoring.vintage_curves(ledger).collect()}
    january = dt.date(2024, 1, 1)
    assert got == {(january, 0): (2, 0, 0, 0.0, 0.0), (january, 1): (2, 1, 1, 0.5, 5.0),
                   (january, 2): (1, 0, 1, 1.0, None), (None, 0): (1, 0, 0, 0.0, None)}


def area_under_curve(scores, outcomes):
    """Share of (overdue, other) pairs that the score puts in order; ties count half."""
    overdue = [s for s, y in zip(scores, outcomes) if y == 1]
    other = [s for s, y in zip(scores, outcomes) if y == 0]
    won = sum((a > b) + 0.5 * (a == b) for a in overdue for b in other)
    return won / (len(overdue) * len(other))


def test_overdue_risk_ranks_better_than_being_overdue_now(spark, tables_dir):
    rows = queries.overdue_risk_scores(spark, tables_dir).toPandas()
    assert rows["risk"].between(0, 1).all()
    assert rows["snapshot_date"].min() >= dt.date(2024, 7, 1)
    known = rows[rows["outcome"].notna()]
    risk, now = (area_under_curve(known[c].tolist(), known["outcome"].tolist())
                 for c in ("risk", "has_overdue"))
    assert risk > now
