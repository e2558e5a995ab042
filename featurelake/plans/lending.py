"""The lending feature store: bronze exports to a silver wide table to gold features.

This module holds the lending configuration (column names, fills, the gold
column list) and composes the generic functions and operators into the
cleaning, assembly and feature steps. Every step is a lazy DataFrame
transform; only fitting statistics and writing layers run Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from featurelake.functions import (
    all_zero,
    bucketize,
    collapse_category,
    days_since,
    duration_years,
    flag,
    floor_at,
    month_of_year,
    null_if_in,
    null_if_matches,
    parse_date_any,
    ratio,
    row_sum,
    title_case,
    to_double,
    to_int,
    week_of_year,
)
from featurelake.operators import (
    as_of,
    convert_columns,
    dedup,
    enrich,
    fill_defaults,
    first_seen,
    fit_vocabulary,
    index_categories,
    quantiles,
    rollup_snapshots,
    select_features,
    vocabulary_labels,
    vocabulary_sizes,
    zero_fill,
)
from featurelake.sources.schemas import FE_COLUMNS, GOLD_COLUMNS

ENTITY = "Customer_ID"
DATE = "snapshot_date"
KEYS = [ENTITY, DATE]

# Financial columns converted to 32-bit integers and to doubles.
FINANCIAL_INT_COLUMNS = [
    "Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries",
]
FINANCIAL_DOUBLE_COLUMNS = [
    "Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly",
    "Monthly_Balance",
]

OCCUPATION_PLACEHOLDER = r"^_+\z"         # one or more underscores and nothing else
CREDIT_MIX_MISSING = ["_", ""]            # a single underscore, or empty text

ATTRIBUTE_FILLS = {"Age": -1, "Occupation": "unknown"}
FINANCIAL_FILLS = {
    "Annual_Income": 0.0, "Monthly_Inhand_Salary": 0.0, "Outstanding_Debt": 0.0,
    "Credit_Utilization_Ratio": 0.0, "Num_of_Loan": 0, "Num_Credit_Inquiries": 0,
    "Delay_from_due_date": 0, "Credit_Mix": "unknown",
}

ROLLUP_MEASURES = {
    "total_loan_amount": ("sum", "loan_amt"),
    "total_overdue_amt": ("sum", "overdue_amt"),
    "max_balance": ("max", "balance"),
}
ROLLUP_COLUMNS = [*ROLLUP_MEASURES, "num_installments"]

CATEGORICAL_COLUMNS = [
    "hist_bucket", "Type_of_Loan_clean", "Credit_Mix", "Payment_of_Min_Amount",
    "Payment_Behaviour",
]

EPS = 1e-9
AGE_PROB = 0.5
UTILIZATION_PROB = 0.9
HISTORY_PROBS = (0.25, 0.5, 0.75)


def _is_text(dtype) -> bool:
    return isinstance(dtype, StringType)


def _date(c, t):
    return parse_date_any(c, t)


def _int(c, t):
    return to_int(c, _is_text(t))


def _double(c, t):
    return to_double(c, _is_text(t))


# ---------------------------------------------------------------- cleaning

def as_declared(df: DataFrame, declared: StructType) -> DataFrame:
    """An export's declared columns in their order, then any it gained, unchanged.

    Columns that landed as text get their declared type, with NULL for cells
    that don't fit it. Those that cleaning parses from text by its own rules stay.
    """
    parsed_later = {*FINANCIAL_INT_COLUMNS, *FINANCIAL_DOUBLE_COLUMNS}
    found = dict(df.dtypes)
    known = [F.col(f.name) if f.name in parsed_later
             or found.get(f.name) == f.dataType.simpleString()
             else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared]
    return df.select(*known, *(c for c in df.columns if c not in declared.fieldNames()))


def convert_attributes(df: DataFrame) -> DataFrame:
    """Type the attributes export: date, integer Age, placeholder occupations NULL."""
    return convert_columns(df, {
        DATE: _date,
        "Age": _int,
        "Occupation": lambda c, t: null_if_matches(c, OCCUPATION_PLACEHOLDER),
    })


def finish_attributes(distinct: DataFrame) -> DataFrame:
    """Fill Age and Occupation on typed, already distinct attribute rows."""
    return fill_defaults(distinct, ATTRIBUTE_FILLS)


def clean_attributes(df: DataFrame) -> DataFrame:
    """The spine: typed, exact repeats dropped, then Age and Occupation filled.

    Repeats are compared after typing and before filling, so two rows that
    only the fill makes equal both stay.
    """
    return finish_attributes(dedup(convert_attributes(df)))


def convert_financials(df: DataFrame) -> DataFrame:
    """Type the financials export: dates, integers, doubles, durations, Credit_Mix."""
    converters = {DATE: _date}
    converters.update({c: _int for c in FINANCIAL_INT_COLUMNS})
    converters.update({c: _double for c in FINANCIAL_DOUBLE_COLUMNS})
    converters["Credit_History_Age"] = lambda c, t: duration_years(c)
    converters["Credit_Mix"] = lambda c, t: null_if_in(c, CREDIT_MIX_MISSING)
    return convert_columns(df, converters)


def loan_type_label(c="Type_of_Loan"):
    """Unknown, Multiple or the single loan type, title-cased."""
    return title_case(collapse_category(c, ("Not Specified",), (",", " and ")))


def finish_financials(distinct: DataFrame) -> DataFrame:
    """Floor, label and fill typed, already distinct financial rows."""
    normalised = distinct.withColumns({
        "Num_Bank_Accounts": floor_at("Num_Bank_Accounts", 0),
        "Type_of_Loan_clean": loan_type_label(),
    })
    return fill_defaults(normalised, FINANCIAL_FILLS)


def clean_financials(df: DataFrame) -> DataFrame:
    """Typed financials, exact repeats dropped, then normalised and filled."""
    return finish_financials(dedup(convert_financials(df)))


def convert_clickstream(df: DataFrame) -> DataFrame:
    """Clickstream with parsed dates; nothing else changes."""
    return convert_columns(df, {DATE: _date})


def clean_clickstream(df: DataFrame) -> DataFrame:
    """Clickstream with parsed dates and exact repeats dropped; no fills."""
    return dedup(convert_clickstream(df))


def parse_ledger_dates(df: DataFrame) -> DataFrame:
    """The ledger with its snapshot date parsed; nothing else changes."""
    return convert_columns(df, {DATE: _date})


def loan_rollup(ledger: DataFrame) -> DataFrame:
    """Ledger totals per customer and snapshot date; every row counts, repeats too."""
    return rollup_snapshots(parse_ledger_dates(ledger), KEYS, ROLLUP_MEASURES,
                            count_name="num_installments")


def first_loan_dates(rollup: DataFrame) -> DataFrame:
    """Earliest ledger date per customer over all time, from the rollup.

    The rollup holds every (customer, date) of the ledger, so taking the
    minimum there reads the ledger once for both results.
    """
    return first_seen(rollup, ENTITY, DATE, "first_loan_date")


# ---------------------------------------------------------------- silver

@dataclass
class CleanSources:
    """The four cleaned inputs of the silver table."""

    attributes: DataFrame
    financials: DataFrame
    clickstream: DataFrame
    rollup: DataFrame
    first_loan: DataFrame


def clean_sources(raw: Mapping[str, DataFrame]) -> CleanSources:
    """Clean the raw exports keyed attributes, financials, clickstream, loan_daily."""
    rollup = loan_rollup(raw["loan_daily"])
    return CleanSources(
        attributes=clean_attributes(raw["attributes"]),
        financials=clean_financials(raw["financials"]),
        clickstream=clean_clickstream(raw["clickstream"]),
        rollup=rollup,
        first_loan=first_loan_dates(rollup),
    )


def silver_columns(src: CleanSources) -> list[str]:
    """Silver column order: keys, then each source's own columns in join order."""
    cols = list(KEYS)
    for part in (src.attributes, src.financials, src.clickstream, src.rollup):
        cols += [c for c in part.columns if c not in KEYS]
    return cols + ["first_loan_date"]


def build_silver(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One wide row per spine row and source match, keyed by customer and date.

    The first-loan date is joined to the narrow spine first (by customer),
    so the wide joined rows are never shuffled again. Financials, clicks and
    the rollup are then joined on the same (customer, date) key, which lets
    Spark keep one hash partitioning for all three joins.
    """
    return assemble_silver(clean_sources(raw))


def assemble_silver(src: CleanSources) -> DataFrame:
    """Join cleaned sources into silver rows (see ``build_silver``)."""
    spine = enrich(src.attributes, src.first_loan, [ENTITY])
    joined = enrich(spine, src.financials, KEYS)
    joined = enrich(joined, src.clickstream, KEYS)
    joined = enrich(joined, src.rollup, KEYS)
    return joined.select(*silver_columns(src))


# ---------------------------------------------------------------- gold

@dataclass
class GoldModel:
    """Statistics fitted on silver and applied unchanged to any silver rows."""

    age_median: float
    utilization_p90: float
    history_cuts: tuple[float, float, float]
    vocabulary: DataFrame
    sizes: dict[str, int]
    labels: dict[str, list[str]] | None = None

    def statistics_row(self) -> dict[str, float]:
        return {
            "age_median": self.age_median,
            "utilization_p90": self.utilization_p90,
            "history_q25": self.history_cuts[0],
            "history_q50": self.history_cuts[1],
            "history_q75": self.history_cuts[2],
        }


def fit_statistics(silver: DataFrame, exact: bool = False) -> dict[str, float]:
    """Median age, 0.9 utilisation quantile and history quartiles in one job."""
    q = quantiles(silver, {
        "Age": [AGE_PROB],
        "Credit_Utilization_Ratio": [UTILIZATION_PROB],
        "Credit_History_Age": list(HISTORY_PROBS),
    }, exact=exact)
    return {
        "age_median": q["Age"][0],
        "utilization_p90": q["Credit_Utilization_Ratio"][0],
        "history_q25": q["Credit_History_Age"][0],
        "history_q50": q["Credit_History_Age"][1],
        "history_q75": q["Credit_History_Age"][2],
    }


def with_history_bucket(df: DataFrame, cuts) -> DataFrame:
    """Add hist_bucket 0-3 (upper edges inclusive, NULL in the top bucket)."""
    return df.withColumn("hist_bucket", bucketize("Credit_History_Age", cuts))


def fit_gold_model(silver: DataFrame, exact: bool = False,
                   fit_rows: DataFrame | None = None) -> GoldModel:
    """Fit every gold statistic: one quantile job, then one vocabulary job.

    ``fit_rows`` (default: all of ``silver``) chooses the population, for
    example only snapshots before a cutoff. The vocabulary is checkpointed
    to the session's checkpoint folder so applying it does not refit it.
    """
    rows = silver if fit_rows is None else fit_rows
    stats = fit_statistics(rows, exact=exact)
    cuts = (stats["history_q25"], stats["history_q50"], stats["history_q75"])
    bucketed = with_history_bucket(rows, cuts)
    vocabulary = fit_vocabulary(bucketed, CATEGORICAL_COLUMNS).checkpoint(eager=True)
    sizes = vocabulary_sizes(vocabulary, CATEGORICAL_COLUMNS)
    return GoldModel(
        age_median=stats["age_median"],
        utilization_p90=stats["utilization_p90"],
        history_cuts=cuts,
        vocabulary=vocabulary,
        sizes=sizes,
        labels=vocabulary_labels(vocabulary, sizes),
    )


def loan_features(loan_amount: str = "total_loan_amount", overdue: str = "total_overdue_amt",
                  first_loan: str | Column = "first_loan_date") -> dict[str, Column]:
    """The gold features that come from the ledger, by name."""
    return {
        "loan_to_income": ratio(loan_amount, "Annual_Income", EPS),
        "has_loans": flag(F.col(loan_amount) > 0),
        "has_overdue": flag(F.col(overdue) > 0),
        "days_since_first_loan": days_since(DATE, first_loan),
    }


def gold_features(silver: DataFrame, model: GoldModel, point_in_time: bool = False,
                  carried: Sequence[str] = ()) -> DataFrame:
    """The 37 gold columns for every silver row, with fitted values as literals.

    Columns named in ``carried`` are kept before them.

    With ``point_in_time`` the first-loan date counts only when it is not
    after the snapshot, so no feature reads a later ledger row.
    """
    age = F.col("Age")
    first_loan = "first_loan_date"
    if point_in_time:
        first_loan = as_of(F.col(first_loan), F.col(DATE))
    df = zero_fill(silver, FE_COLUMNS).withColumns({
        "Age_missing": flag(age < 0),
        "Age_imputed": F.when(age < 0, F.lit(float(model.age_median)))
                        .otherwise(age.cast("double")),
        "no_clicks": all_zero(FE_COLUMNS),
        "session_sum": row_sum(FE_COLUMNS),
        "debt_to_income": ratio("Outstanding_Debt", "Annual_Income", EPS),
        "high_utilization": flag(F.col("Credit_Utilization_Ratio")
                                 > F.lit(float(model.utilization_p90))),
        "hist_bucket": bucketize("Credit_History_Age", model.history_cuts),
        **loan_features(first_loan=first_loan),
    })
    df = index_categories(df, model.vocabulary, model.sizes, labels=model.labels)
    return select_features(df, [*carried, *GOLD_COLUMNS])


def calendar_features(df: DataFrame) -> DataFrame:
    """Month and ISO week of each snapshot date."""
    return df.withColumns({"month": month_of_year(DATE), "week_of_year": week_of_year(DATE)})


def point_in_time_first_loan(spine_keys: DataFrame, first_loan: DataFrame) -> DataFrame:
    """First ledger date as known on each snapshot, and the days since it."""
    joined = enrich(spine_keys, first_loan, [ENTITY])
    pit = as_of(F.col("first_loan_date"), F.col(DATE))
    return (joined.withColumn("first_loan_date", pit)
            .withColumn("days_since_first_loan", days_since(DATE, "first_loan_date")))


def spine_keys(attributes_clean: DataFrame) -> DataFrame:
    """Distinct (customer, date) keys of the cleaned spine."""
    return attributes_clean.select(*KEYS).distinct()
