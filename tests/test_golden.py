"""The six-customer case from CSV through bronze and silver to gold.

All names and values are made up for the test.
"""

import math

import pytest

from featurelake.plans import jobs
from featurelake.plans.jobs import Layout
from featurelake.sources.schemas import FE_COLUMNS, FINANCIALS_SCHEMA

ATTRIBUTES = """Customer_ID,Name,Age,SSN,Occupation,snapshot_date
A,Ann,30,111-11-1111,Engineer,2023-01-01
A,Ann,30,111-11-1111,Engineer,2023-01-01
A,Ann,31,111-11-1111,Engineer,2023-03-01
B,Bo,28_,222-22-2222,____,2023-01-01
C,Cy,-500,333-33-3333,Doctor,2023-02-01
D,Di,45,444-44-4444,,2023-02-01
E,Ed,60,555-55-5555,Writer,2023-02-01
"""

FIN_ROWS = [
    "A,2023-01-01,50000,1000,20,10 Years and 6 Months,Auto Loan,Good,No,low",
    'A,2023-03-01,50000,500,25,10 Years and 9 Months,"Auto Loan, and Payday Loan",Good,No,low',
    "B,2023-01-01,40000_,2000,40,2 Years and 0 Months,Not Specified,_,Yes,high",
    "C,2023-02-01,20000,,,1 Year and 3 Months,,Bad,Yes,",
    "E,2023-02-01,80000,4000,35,20 Years and 3 Months,credit-builder LOAN,Good,Maybe,low",
]
FIN_SHOWN = ["Customer_ID", "snapshot_date", "Annual_Income", "Outstanding_Debt",
             "Credit_Utilization_Ratio", "Credit_History_Age", "Type_of_Loan", "Credit_Mix",
             "Payment_of_Min_Amount", "Payment_Behaviour"]

CLICKS = [("A", "2023-01-01", "5", "-5", "0"), ("B", "2023-01-01", "", "0", "0"),
          ("E", "2023-02-01", "1", "1", "1"), ("Z", "2023-01-01", "1", "1", "1")]

LEDGER = [("A", "2023-02-01", 10000, 0, 9000), ("A", "2023-03-01", 10000, 1000, 9000),
          ("A", "2023-03-01", 10000, 1000, 9000), ("B", "2023-01-01", 5000, 0, 5000),
          ("E", "2023-01-01", 8000, 0, 8000)]

EXPECTED = """A,2023-01-01,30,0,0.02,,0,0,0,0,0,-31,2,1,0,0,0
A,2023-03-01,31,0,0.01,0.4,1,1,0,0,1,28,3,3,0,0,0
B,2023-01-01,30,1,2e12,5e12,1,0,0,0,1,0,1,0,2,1,1
C,2023-02-01,30,1,0,,0,0,0,0,1,,0,0,1,1,2
D,2023-02-01,45,0,,,0,0,0,0,1,,0,4,3,3,2
E,2023-02-01,60,0,0.05,,0,0,0,20,0,31,0,2,0,2,0"""
EXPECTED_COLS = ["Customer_ID", "snapshot_date", "Age_imputed", "Age_missing", "debt_to_income",
                 "loan_to_income", "has_loans", "has_overdue", "high_utilization", "session_sum",
                 "no_clicks", "days_since_first_loan", "hist_bucket_idx", "Type_of_Loan_clean_idx",
                 "Credit_Mix_idx", "Payment_of_Min_Amount_idx", "Payment_Behaviour_idx"]


def _financials_csv():
    names = FINANCIALS_SCHEMA.fieldNames()
    lines = [",".join(names)]
    for row in FIN_ROWS:
        parts, cur, quoted = [], "", False
        for ch in row:
            if ch == '"':
                quoted = not quoted
                cur += ch
            elif ch == "," and not quoted:
                parts.append(cur)
                cur = ""
            else:
                cur += ch
        parts.append(cur)
        shown = dict(zip(FIN_SHOWN, parts))
        lines.append(",".join(shown.get(n, "1") for n in names))
    return "\n".join(lines) + "\n"


def _clicks_csv():
    header = ["Customer_ID", *FE_COLUMNS, "snapshot_date"]
    lines = [",".join(header)]
    for cid, date, f1, f2, f3 in CLICKS:
        lines.append(",".join([cid, f1, f2, *([f3] * 18), date]))
    return "\n".join(lines) + "\n"


def _ledger_csv():
    header = ("loan_id,Customer_ID,loan_start_date,tenure,installment_num,loan_amt,due_amt,"
              "paid_amt,overdue_amt,balance,snapshot_date,ingested_at")
    lines = [header]
    for i, (cid, date, amt, overdue, bal) in enumerate(LEDGER):
        lines.append(f"LN_{cid},{cid},{date},10,{i},{amt},0,0,{overdue},{bal},{date},"
                     f"{date}T12:00:00.000Z")
    return "\n".join(lines) + "\n"


def _parse(v):
    if v == "":
        return None
    try:
        return float(v)
    except ValueError:
        return v


@pytest.fixture(scope="module")
def golden_store(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    files = {"attributes": ATTRIBUTES, "financials": _financials_csv(),
             "clickstream": _clicks_csv(), "loan_daily": _ledger_csv()}
    paths = {}
    for name, text in files.items():
        folder = base / "csv" / name
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
        paths[name] = str(folder)
    gold = jobs.refresh(spark, paths, str(base / "store"), exact=True)
    return base, paths, gold


def test_golden_gold_rows(golden_store):
    _, _, gold = golden_store
    got = sorted((tuple(r[c] for c in EXPECTED_COLS) for r in gold.collect()),
                 key=lambda r: (r[0], str(r[1])))
    expected = [[_parse(v) for v in line.split(",")] for line in EXPECTED.splitlines()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and str(g[1]) == e[1]
        for gv, ev, col in zip(g[2:], e[2:], EXPECTED_COLS[2:]):
            if ev is None:
                assert gv is None, (g, col)
            else:
                assert gv is not None and math.isclose(gv, ev, rel_tol=1e-9), (g, col, ev)


def test_gold_index_metadata(golden_store):
    _, _, gold = golden_store
    meta = gold.schema["Credit_Mix_idx"].metadata["ml_attr"]
    assert meta["type"] == "nominal" and meta["vals"] == ["Good", "Bad", "unknown", "__unknown"]


def test_golden_statistics(spark, golden_store):
    base, _, _ = golden_store
    model = jobs.load_model(spark, Layout(str(base / "store")).model)
    assert model.age_median == 30
    assert model.utilization_p90 == 40
    assert model.history_cuts == (2.0, 10.5, 10.75)


def test_rerun_replaces_every_layer(spark, golden_store):
    base, paths, gold = golden_store
    again = jobs.refresh(spark, paths, str(base / "store"), exact=True)
    assert again.count() == 6
    assert jobs.read_gold(spark, Layout(str(base / "store")).gold).count() == 6
    bronze = spark.read.parquet(Layout(str(base / "store")).bronze("attributes"))
    assert bronze.count() == 7
    assert bronze.where("Age = '28_'").count() == 1


def test_refresh_removes_stale_partitions(spark, golden_store):
    base, paths, _ = golden_store
    layout = Layout(str(base / "store"))
    stale = jobs.read_gold(spark, layout.gold).limit(1).selectExpr(
        "* EXCEPT (snapshot_date)", "DATE'2099-01-01' AS snapshot_date")
    stale.write.mode("append").partitionBy("snapshot_date").parquet(layout.gold)
    assert jobs.read_gold(spark, layout.gold).where("snapshot_date = DATE'2099-01-01'").count() == 1
    jobs.refresh(spark, paths, layout.root, exact=True)
    fresh = jobs.read_gold(spark, layout.gold)
    assert fresh.where("snapshot_date = DATE'2099-01-01'").count() == 0
    assert fresh.count() == 6
