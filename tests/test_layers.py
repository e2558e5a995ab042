"""Stored layers, plans and the approximate gold path."""

import math

from pyspark.sql import functions as F

from featurelake.operators import ColumnClashError
from featurelake.plans import jobs, queries as q
from featurelake.plans.lending import build_silver, fit_statistics
from featurelake.plans.queries import load_sources
from featurelake.sources.io import date_between
from featurelake.sources.schemas import GOLD_COLUMNS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_has_no_python_and_date_filter_prunes(spark, tables_dir, tmp_path):
    silver_path, gold_path = str(tmp_path / "silver"), str(tmp_path / "gold")
    jobs.write_table(build_silver(load_sources(spark, tables_dir)), silver_path)
    model = jobs.build_gold(spark, silver_path, gold_path, exact=True)
    gold_plan = jobs.gold_features(spark.read.parquet(silver_path), model)
    plan = _plan(gold_plan)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    ranged = jobs.read_gold(spark, gold_path, date_between("snapshot_date", "2024-01-01", "2024-06-30"))
    text = _plan(ranged)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert ranged.columns == GOLD_COLUMNS
    dates = {r.snapshot_date.isoformat() for r in ranged.select("snapshot_date").distinct().collect()}
    assert dates and all("2024-01-01" <= d <= "2024-06-30" for d in dates)


def test_silver_and_gold_rows_match(spark, tables_dir):
    silver = q.silver_feature_store(spark, tables_dir)
    gold = q.gold_feature_store(spark, tables_dir)
    assert silver.count() == gold.count()
    flags = ["Age_missing", "has_loans", "has_overdue", "high_utilization", "no_clicks"]
    assert gold.where(" OR ".join(f"{c} IS NULL" for c in flags)).count() == 0


def test_approximate_statistics_within_rank_bound(spark, tables_dir):
    silver = q.silver_feature_store(spark, tables_dir)
    approx = fit_statistics(silver, exact=False)
    checks = {"age_median": ("Age", 0.5), "utilization_p90": ("Credit_Utilization_Ratio", 0.9),
              "history_q25": ("Credit_History_Age", 0.25),
              "history_q75": ("Credit_History_Age", 0.75)}
    for key, (col, p) in checks.items():
        v = F.col(col).cast("double")
        values = silver.where(v.isNotNull() & ~F.isnan(v)).select(v.alias("v"))
        n = values.count()
        below = values.where(F.col("v") < approx[key]).count()
        upto = values.where(F.col("v") <= approx[key]).count()
        lo, hi = math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n)
        assert below + 1 <= hi and upto >= lo, key


def test_silver_rejects_shared_column_names(spark, tables_dir):
    raw = load_sources(spark, tables_dir)
    raw["financials"] = raw["financials"].withColumn("Name", F.lit("x"))
    try:
        build_silver(raw)
    except ColumnClashError as ex:
        assert "Name" in str(ex)
    else:
        raise AssertionError("expected a clash")


def test_model_round_trip(spark, tables_dir, tmp_path):
    silver_path = str(tmp_path / "silver")
    jobs.write_table(build_silver(load_sources(spark, tables_dir)), silver_path)
    model = jobs.build_gold(spark, silver_path, str(tmp_path / "gold"), exact=True)
    jobs.save_model(model, str(tmp_path / "model"))
    loaded = jobs.load_model(spark, str(tmp_path / "model"))
    assert loaded.statistics_row() == model.statistics_row()
    assert loaded.sizes == model.sizes
    jobs.build_gold(spark, silver_path, str(tmp_path / "gold2"), model=loaded)
    a = jobs.read_gold(spark, str(tmp_path / "gold"))
    b = jobs.read_gold(spark, str(tmp_path / "gold2"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_plan_shares_key_partitioning(spark, tables_dir):
    """With broadcasts off, as for large tables: the key joins reuse one
    (customer, date) partitioning, and the first-loan pass reads only two
    ledger columns."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build_silver(load_sources(spark, tables_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("loan_daily.parquet") == 2
    assert "ReadSchema: struct<Customer_ID:string,snapshot_date:string>" in plan
    assert plan.count("SortMergeJoin") == 4
    assert "BroadcastExchange" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Three sources de-duplicated by whole row, three re-keyed for the joins, the spine keyed
    # by customer for the first-loan join, and the ledger's two grouped aggregates.
    assert len(exchanges) == 9
