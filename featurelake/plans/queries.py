"""Named queries over a folder of source tables.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir``
holds ``feature_attributes.parquet``, ``feature_financials.parquet``,
``feature_clickstream.parquet`` and ``loan_daily.parquet``, and returns a
DataFrame. Queries that store a layer write it under a fresh folder in the
session's checkpoint folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions import (
    all_zero,
    bucketize,
    duration_years,
    flag,
    floor_at,
    null_if_in,
    null_if_matches,
    parse_date,
    ratio,
    row_sum,
)
from featurelake.operators import (
    exact_quantiles,
    fit_vocabulary,
    index_categories,
    vocabulary_sizes,
    zero_fill,
)
from featurelake.plans import activity, loan_history, monitoring, reports
from featurelake.plans.reference_sql import reference_sql
from featurelake.plans.default_risk import default_training_set
from featurelake.plans.jobs import build_gold, load_model, read_gold, save_model
from featurelake.plans.risk import overdue_risk
from featurelake.plans.risk_bins import overdue_risk_bins
from featurelake.sources.io import write_table
from featurelake.plans.lending import (
    AGE_PROB,
    CATEGORICAL_COLUMNS,
    CREDIT_MIX_MISSING,
    DATE,
    ENTITY,
    EPS,
    FINANCIAL_DOUBLE_COLUMNS,
    FINANCIAL_INT_COLUMNS,
    HISTORY_PROBS,
    KEYS,
    OCCUPATION_PLACEHOLDER,
    UTILIZATION_PROB,
    build_silver,
    calendar_features as add_calendar,
    clean_attributes as clean_attributes_table,
    clean_clickstream as clean_clickstream_table,
    clean_financials as clean_financials_table,
    clean_sources,
    convert_financials,
    first_loan_dates,
    fit_gold_model,
    fit_statistics,
    loan_rollup,
    loan_type_label,
    point_in_time_first_loan,
    spine_keys,
    with_history_bucket,
)
from featurelake.sources.io import date_between, read_table
from featurelake.sources.schemas import FE_COLUMNS, GOLD_COLUMNS, SOURCE_TABLES
from featurelake.sources.storage import fresh_location

def load_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw exports, keyed attributes, financials, clickstream, loan_daily."""
    return {name: read_table(spark, f"{tables_dir}/{table}.parquet")
            for name, table in SOURCE_TABLES.items()}


def _source(spark, tables_dir, name) -> DataFrame:
    return read_table(spark, f"{tables_dir}/{SOURCE_TABLES[name]}.parquet")


# ------------------------------------------------------------ column rules

def parse_snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row's snapshot_date text and its strict yyyy-MM-dd date."""
    parts = []
    for name, table in SOURCE_TABLES.items():
        df = _source(spark, tables_dir, name)
        parts.append(df.select(F.lit(table).alias("source_table"), ENTITY,
                               F.col(DATE).alias("raw_date"), parse_date(DATE).alias(DATE)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _typed_financials(spark, tables_dir, cols) -> DataFrame:
    raw = _source(spark, tables_dir, "financials")
    typed = convert_financials(raw.withColumn("__raw_date", F.col(DATE)))
    return typed.select(ENTITY, F.col("__raw_date").alias(DATE), *cols)


def cast_int_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer-valued financial columns as 32-bit integers, junk as NULL."""
    return _typed_financials(spark, tables_dir, FINANCIAL_INT_COLUMNS)


def cast_double_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The money, rate and ratio financial columns as doubles, junk as NULL."""
    return _typed_financials(spark, tables_dir, FINANCIAL_DOUBLE_COLUMNS)


def null_occupation_placeholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation, and NULL where it is only underscores."""
    df = _source(spark, tables_dir, "attributes")
    return df.select(ENTITY, DATE, "Occupation",
                     null_if_matches("Occupation", OCCUPATION_PLACEHOLDER).alias("Occupation_clean"))


def null_credit_mix_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit_Mix, and NULL where it is a single underscore or empty."""
    df = _source(spark, tables_dir, "financials")
    return df.select(ENTITY, DATE, "Credit_Mix",
                     null_if_in("Credit_Mix", CREDIT_MIX_MISSING).alias("Credit_Mix_clean"))


def parse_credit_history_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit history text as fractional years."""
    df = _source(spark, tables_dir, "financials")
    return df.select(ENTITY, DATE, "Credit_History_Age",
                     duration_years("Credit_History_Age").alias("Credit_History_Years"))


def collapse_loan_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan-type list reduced to Unknown, Multiple or one title-cased type."""
    df = _source(spark, tables_dir, "financials")
    return df.select(ENTITY, DATE, "Type_of_Loan",
                     loan_type_label("Type_of_Loan").alias("Type_of_Loan_clean"))


def floor_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank-account counts with negatives raised to 0 and NULL kept."""
    df = _source(spark, tables_dir, "financials")
    return df.select(ENTITY, DATE, "Num_Bank_Accounts",
                     floor_at("Num_Bank_Accounts", 0).alias("Num_Bank_Accounts_floored"))


# ------------------------------------------------------------ clean tables

def clean_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, de-duplicated and filled attributes spine."""
    return clean_attributes_table(_source(spark, tables_dir, "attributes"))


def clean_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, de-duplicated, normalised and filled financials."""
    return clean_financials_table(_source(spark, tables_dir, "financials"))


def clean_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and de-duplicated clickstream rows."""
    return clean_clickstream_table(_source(spark, tables_dir, "clickstream"))


# ------------------------------------------------------------ features

def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for queries that fit on it before they use it."""
    path = fresh_location(spark, name)
    write_table(df, path)
    return read_table(spark, path)


def _impute_age(df: DataFrame, median: float) -> DataFrame:
    age = F.col("Age")
    return df.select(ENTITY, DATE, "Age", flag(age < 0).alias("Age_missing"),
                     F.when(age < 0, F.lit(float(median))).otherwise(age.cast("double"))
                     .alias("Age_imputed"))


def impute_age_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age flagged when negative and imputed with the median over all rows."""
    spine = _stored(spark, clean_attributes(spark, tables_dir).select(*KEYS, "Age"), "ages")
    m = exact_quantiles(spine, {"Age": [AGE_PROB]})["Age"][0]
    return _impute_age(spine, m)


def impute_age_median_valid_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age flagged when negative and imputed with the median of valid ages."""
    spine = _stored(spark, clean_attributes(spark, tables_dir).select(*KEYS, "Age"), "ages")
    m = exact_quantiles(spine.where(F.col("Age") >= 0), {"Age": [AGE_PROB]})["Age"][0]
    return _impute_age(spine, m)


def click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled click scores, their row sum and an all-zero flag."""
    clicks = zero_fill(clean_clickstream(spark, tables_dir), FE_COLUMNS)
    return clicks.select(ENTITY, DATE, *FE_COLUMNS,
                         row_sum(FE_COLUMNS).alias("session_sum"),
                         all_zero(FE_COLUMNS).alias("no_clicks"))


def debt_to_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt over income with the small offset, and a strict variant."""
    fin = clean_financials(spark, tables_dir)
    return fin.select(ENTITY, DATE, "Outstanding_Debt", "Annual_Income",
                      ratio("Outstanding_Debt", "Annual_Income", EPS).alias("debt_to_income"),
                      ratio("Outstanding_Debt", "Annual_Income", 0).alias("debt_to_income_strict"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and ISO week of each spine key."""
    keys = spine_keys(clean_attributes(spark, tables_dir)).where(F.col(DATE).isNotNull())
    return add_calendar(keys)


def high_utilization_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilisation strictly above the table's exact 0.9 quantile."""
    fin = _stored(spark, clean_financials(spark, tables_dir)
                  .select(*KEYS, "Credit_Utilization_Ratio"), "utilization")
    u = exact_quantiles(fin, {"Credit_Utilization_Ratio": [UTILIZATION_PROB]})
    u = u["Credit_Utilization_Ratio"][0]
    return fin.select(ENTITY, DATE, "Credit_Utilization_Ratio",
                      F.lit(float(u)).alias("utilization_threshold"),
                      flag(F.col("Credit_Utilization_Ratio") > F.lit(float(u)))
                      .alias("high_utilization"))


def _history_cuts(fin: DataFrame) -> list[float]:
    return exact_quantiles(fin, {"Credit_History_Age": list(HISTORY_PROBS)})["Credit_History_Age"]


def credit_history_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-history length in four bins cut at the exact quartiles."""
    fin = _stored(spark, clean_financials(spark, tables_dir)
                  .select(*KEYS, "Credit_History_Age"), "history")
    cuts = _history_cuts(fin)
    return fin.select(ENTITY, DATE, "Credit_History_Age",
                      bucketize("Credit_History_Age", cuts).alias("hist_bucket"))


def _financials_with_bucket(spark, tables_dir) -> DataFrame:
    labels = [c for c in CATEGORICAL_COLUMNS if c != "hist_bucket"]  # that one is added here
    fin = _stored(spark, clean_financials(spark, tables_dir)
                  .select(*KEYS, "Credit_History_Age", *labels), "categories")
    return with_history_bucket(fin, _history_cuts(fin))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ranked vocabularies of the five categorical columns of the financials."""
    return fit_vocabulary(_financials_with_bucket(spark, tables_dir), CATEGORICAL_COLUMNS)


def index_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each categorical value of the financials replaced by its vocabulary index."""
    fin = _financials_with_bucket(spark, tables_dir)
    vocab = fit_vocabulary(fin, CATEGORICAL_COLUMNS).checkpoint(eager=True)
    indexed = index_categories(fin, vocab, vocabulary_sizes(vocab, CATEGORICAL_COLUMNS))
    return indexed.select(ENTITY, DATE, "Type_of_Loan_clean_idx", "Credit_Mix_idx",
                          "Payment_of_Min_Amount_idx", "Payment_Behaviour_idx",
                          "hist_bucket_idx")


# ------------------------------------------------------------ ledger

def loan_snapshot_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger totals per customer and snapshot date."""
    return loan_rollup(_source(spark, tables_dir, "loan_daily"))


def first_loan_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borrower's earliest ledger date over all time."""
    return first_loan_dates(loan_snapshot_rollup(spark, tables_dir))


def days_since_first_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the all-time first ledger date to each spine snapshot."""
    keys = spine_keys(clean_attributes(spark, tables_dir))
    joined = keys.join(first_loan_date(spark, tables_dir), ENTITY, "left")
    return joined.select(ENTITY, DATE, "first_loan_date",
                         F.datediff(DATE, "first_loan_date").alias("days_since_first_loan"))


def first_loan_date_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ledger date known on each spine snapshot, never from the future."""
    keys = spine_keys(clean_attributes(spark, tables_dir))
    out = point_in_time_first_loan(keys, first_loan_date(spark, tables_dir))
    return out.select(ENTITY, DATE, "first_loan_date", "days_since_first_loan")


def loan_to_income_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spine row and financial match: loan-to-income, and loan and overdue flags."""
    src = clean_sources(load_sources(spark, tables_dir))
    joined = (src.attributes.select(*KEYS)
              .join(src.financials.select(*KEYS, "Annual_Income"), KEYS, "left")
              .join(src.rollup, KEYS, "left"))
    return joined.select(
        ENTITY, DATE,
        ratio("total_loan_amount", "Annual_Income", EPS).alias("loan_to_income"),
        flag(F.col("total_loan_amount") > 0).alias("has_loans"),
        flag(F.col("total_overdue_amt") > 0).alias("has_overdue"))


def portfolio_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rollup totals per snapshot date across all borrowers."""
    return reports.portfolio_totals(loan_snapshot_rollup(spark, tables_dir))


def ledger_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installments that landed more than once."""
    return reports.repeated_installments(_source(spark, tables_dir, "loan_daily"))


def late_ledger_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger date, rows that landed more than 7 days after the date."""
    return reports.late_arrivals(_source(spark, tables_dir, "loan_daily"), lag_days=7)


def loan_vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of origination and installment, loans that are and ever were overdue."""
    return monitoring.vintage_curves(_source(spark, tables_dir, "loan_daily"))


def _dated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct spine keys with a date, stored because two steps read them."""
    keys = spine_keys(clean_attributes(spark, tables_dir)).where(F.col(DATE).isNotNull())
    return _stored(spark, keys, "keys")


def ledger_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's loans as every snapshot could have known them that day."""
    return loan_history.loans_as_known(_dated_keys(spark, tables_dir), _source(spark, tables_dir, "loan_daily"))


def trailing_overdue_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments missed in the last one, three and six months before every snapshot, as known then."""
    return loan_history.trailing_overdue(_dated_keys(spark, tables_dir),
                                         _source(spark, tables_dir, "loan_daily"), days=(31, 92, 184))


def time_to_first_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of loans still on time after each installment, per quarter of origination."""
    return loan_history.time_to_first_overdue(_source(spark, tables_dir, "loan_daily"))


# The day from which the delinquency forecast looks ahead.
FORECAST_DAY = "2024-06-30"


def delinquency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans expected and found in each overdue state one to six months after the forecast day."""
    return loan_history.delinquency_forecast(_source(spark, tables_dir, "loan_daily"), FORECAST_DAY)


def active_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers with ledger activity in every range of months, from stored daily summaries."""
    summaries = activity.daily_summaries(_source(spark, tables_dir, "loan_daily"))
    return activity.active_customers(_stored(spark, summaries, "activity"))


def scoring_time_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored loan features against those a run 7 days after the snapshot could have known."""
    return monitoring.scoring_skew(load_sources(spark, tables_dir), lag_days=7)


# ------------------------------------------------------------ quality reports

def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and conflicting keys per source table."""
    raw = load_sources(spark, tables_dir)
    return reports.duplicate_row_report({
        SOURCE_TABLES["attributes"]: (raw["attributes"], KEYS),
        SOURCE_TABLES["financials"]: (raw["financials"], KEYS),
        SOURCE_TABLES["clickstream"]: (raw["clickstream"], KEYS),
        SOURCE_TABLES["loan_daily"]: (raw["loan_daily"], ["loan_id", "installment_num"]),
    })


# Columns checked by the raw value report, with the rule that cleans each.
QUALITY_CHECKS = {
    "attributes": {"Age": "int", DATE: "date"},
    "financials": {
        DATE: "date", "Annual_Income": "double", "Monthly_Inhand_Salary": "double",
        "Num_of_Loan": "int", "Num_of_Delayed_Payment": "int", "Changed_Credit_Limit": "int",
        "Outstanding_Debt": "double", "Amount_invested_monthly": "double",
        "Monthly_Balance": "double", "Credit_History_Age": "duration",
    },
    "clickstream": {DATE: "date"},
    "loan_daily": {DATE: "date", "loan_start_date": "date"},
}


def raw_value_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and junk values per checked source column."""
    raw = load_sources(spark, tables_dir)
    return reports.raw_value_quality_report(
        {SOURCE_TABLES[n]: (raw[n], checks) for n, checks in QUALITY_CHECKS.items()})


def orphan_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source keys the spine join drops, per source table."""
    raw = load_sources(spark, tables_dir)
    spine = clean_attributes_table(raw["attributes"])
    return reports.orphan_keys(spine, {SOURCE_TABLES[n]: raw[n]
                                       for n in ("financials", "clickstream", "loan_daily")})


def silver_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine keys whose silver rows multiply."""
    return reports.join_fanout(clean_sources(load_sources(spark, tables_dir)))


def spine_coverage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spine date, keys covered by each source."""
    return reports.spine_coverage(clean_sources(load_sources(spark, tables_dir)))


# ------------------------------------------------------------ layers

def _stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, build_silver(load_sources(spark, tables_dir)), "silver")


def silver_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver wide table, written as Parquet and read back."""
    return _stored_silver(spark, tables_dir)


def _stored_gold(spark, tables_dir, exact, fit_before=None, point_in_time=False) -> DataFrame:
    root = fresh_location(spark, "gold")
    silver_path = f"{root}/silver"
    write_table(build_silver(load_sources(spark, tables_dir)), silver_path)
    model = build_gold(spark, silver_path, f"{root}/gold", exact=exact, fit_before=fit_before,
                       point_in_time=point_in_time)
    return read_gold(spark, f"{root}/gold", labels=model.labels)


def gold_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features with sketch quantiles, written partitioned by date and read back."""
    return _stored_gold(spark, tables_dir, exact=False)


def gold_feature_store_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features with exact quantiles, written partitioned by date and read back."""
    return _stored_gold(spark, tables_dir, exact=True)


def gold_feature_store_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gold features in which no value reads a ledger date after its snapshot.

    The all-time first-loan date makes a snapshot taken before a customer's
    first loan show a negative day count, which leaks the future into
    training rows; here that count is NULL instead.
    """
    return _stored_gold(spark, tables_dir, exact=True, point_in_time=True)


# Snapshots before this date fit the statistics reused for every snapshot.
FIT_CUTOFF = "2024-07-01"


def gold_fit_before_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features with every statistic fitted only on snapshots before the cutoff."""
    return _stored_gold(spark, tables_dir, exact=True, fit_before=FIT_CUTOFF)


def gold_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model saved before the cutoff against a refit on the snapshots since."""
    silver = _stored_silver(spark, tables_dir)
    cutoff = F.lit(FIT_CUTOFF).cast("date")
    path = fresh_location(spark, "model")
    save_model(fit_gold_model(silver.where(F.col(DATE) < cutoff), exact=True), path)
    refit = fit_gold_model(silver.where(F.col(DATE) >= cutoff), exact=True)
    return monitoring.model_drift(load_model(spark, path), refit)


def overdue_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of being overdue next month for every gold row since the cutoff."""
    gold = _stored_gold(spark, tables_dir, exact=True, fit_before=FIT_CUTOFF, point_in_time=True)
    return overdue_risk(gold, loan_snapshot_rollup(spark, tables_dir), FIT_CUTOFF)


def loan_default_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan with the features known before it started and whether its sixth payment was overdue."""
    silver = _stored_silver(spark, tables_dir)
    model = fit_gold_model(silver, exact=True, fit_rows=silver.where(F.col(DATE) < F.lit(FIT_CUTOFF).cast("date")))
    return default_training_set(silver, model, _source(spark, tables_dir, "loan_daily"))


def monotone_risk_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins of steadily rising or falling overdue risk for every numeric gold feature."""
    gold = _stored_gold(spark, tables_dir, exact=True, fit_before=FIT_CUTOFF, point_in_time=True)
    return overdue_risk_bins(gold, loan_snapshot_rollup(spark, tables_dir), FIT_CUTOFF)


def _quantile_row(spark, tables_dir, exact) -> DataFrame:
    silver = _stored_silver(spark, tables_dir)
    stats = fit_statistics(silver, exact=exact)
    return spark.createDataFrame(
        [stats], "age_median double, utilization_p90 double, history_q25 double, "
                 "history_q50 double, history_q75 double")


def feature_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gold statistics over silver."""
    return _quantile_row(spark, tables_dir, exact=True)


def feature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch gold statistics over silver, rank error 0.001."""
    return _quantile_row(spark, tables_dir, exact=False)


def gold_fitted_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vocabularies as the gold job fits them on silver."""
    silver = _stored_silver(spark, tables_dir)
    return fit_gold_model(silver, exact=True).vocabulary


# Inclusive snapshot-date range served by the range read.
RANGE_START, RANGE_END = "2024-01-01", "2024-06-30"


def gold_date_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gold rows in a date range, read from those partitions only."""
    root = fresh_location(spark, "gold")
    write_table(build_silver(load_sources(spark, tables_dir)), f"{root}/silver")
    model = build_gold(spark, f"{root}/silver", f"{root}/gold", exact=True)
    return read_gold(spark, f"{root}/gold", date_between(DATE, RANGE_START, RANGE_END),
                     labels=model.labels)


def gold_feature_profile_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and gold feature: counts, NULLs, mean and range."""
    gold = gold_feature_store_exact(spark, tables_dir)
    features = [c for c in GOLD_COLUMNS if c not in KEYS]
    return reports.feature_profile(gold, DATE, features)

