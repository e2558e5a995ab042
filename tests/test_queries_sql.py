"""Every named query with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from compare import diff, duckdb_rows
from featurelake.plans import queries as q
from featurelake.plans import reference_sql as ref

QUERIES = {
    "parse_snapshot_date": q.parse_snapshot_date,
    "cast_int_columns": q.cast_int_columns,
    "cast_double_columns": q.cast_double_columns,
    "null_occupation_placeholder": q.null_occupation_placeholder,
    "null_credit_mix_token": q.null_credit_mix_token,
    "parse_credit_history_age": q.parse_credit_history_age,
    "collapse_loan_type": q.collapse_loan_type,
    "floor_bank_accounts": q.floor_bank_accounts,
    "clean_attributes": q.clean_attributes,
    "clean_financials": q.clean_financials,
    "clean_clickstream": q.clean_clickstream,
    "impute_age_median": q.impute_age_median,
    "impute_age_median_valid_only": q.impute_age_median_valid_only,
    "click_features": q.click_features,
    "debt_to_income": q.debt_to_income,
    "calendar_features": q.calendar_features,
    "feature_quantiles_exact": q.feature_quantiles_exact,
    "high_utilization_flag": q.high_utilization_flag,
    "credit_history_buckets": q.credit_history_buckets,
    "category_vocabulary": q.category_vocabulary,
    "index_categories": q.index_categories_query,
    "gold_fit_before_cutoff": q.gold_fit_before_cutoff,
    "gold_fitted_vocabulary": q.gold_fitted_vocabulary,
    "silver_feature_store": q.silver_feature_store,
    "gold_feature_store_exact": q.gold_feature_store_exact,
    "gold_feature_store_point_in_time": q.gold_feature_store_point_in_time,
    "loan_snapshot_rollup": q.loan_snapshot_rollup,
    "first_loan_date": q.first_loan_date,
    "days_since_first_loan": q.days_since_first_loan,
    "first_loan_date_point_in_time": q.first_loan_date_point_in_time,
    "loan_to_income_overdue": q.loan_to_income_overdue,
    "silver_join_fanout": q.silver_join_fanout,
    "spine_coverage_by_date": q.spine_coverage_by_date,
    "orphan_source_keys": q.orphan_source_keys,
    "portfolio_monthly_totals": q.portfolio_monthly_totals,
    "raw_value_quality_report": q.raw_value_quality_report,
    "duplicate_row_report": q.duplicate_row_report,
    "gold_feature_profile_by_date": q.gold_feature_profile_by_date,
    "gold_date_range_read": q.gold_date_range_read,
    "ledger_repeat_report": q.ledger_repeat_report,
    "late_ledger_arrivals": q.late_ledger_arrivals,
    "loan_vintage_curves": q.loan_vintage_curves,
    "scoring_time_skew": q.scoring_time_skew,
    "gold_model_drift": q.gold_model_drift,
    "ledger_as_known": q.ledger_as_known,
    "trailing_overdue_features": q.trailing_overdue_features,
    "time_to_first_overdue": q.time_to_first_overdue,
    "delinquency_forecast": q.delinquency_forecast,
    "loan_default_training_set": q.loan_default_training_set,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, tables_dir, name):
    sql = ref.reference_sql(name)
    assert sql is not None
    df = QUERIES[name](spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", ["silver_feature_store", "gold_feature_store_exact",
                                  "duplicate_row_report", "orphan_source_keys",
                                  "loan_vintage_curves", "scoring_time_skew", "gold_model_drift",
                                  "ledger_as_known", "trailing_overdue_features",
                                  "time_to_first_overdue", "delinquency_forecast",
                                  "loan_default_training_set"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.exists(f"{odd}/feature_attributes.parquet"):
        pytest.skip("no odd tables next to the scale folders")
    df = QUERIES[name](spark, odd)
    cols, expected = duckdb_rows(odd, ref.reference_sql(name))
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
