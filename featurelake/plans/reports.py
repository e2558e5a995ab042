"""Data-quality and monitoring reports over the raw exports and the layers.

Each report is one or two grouped aggregations. Grouping runs a partial
aggregate before the shuffle, so no report gathers a table, a key or a
group into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurelake.functions import duration_years, parse_date, to_double, to_int
from featurelake.plans.lending import DATE, ENTITY, KEYS, CleanSources, parse_ledger_dates


def duplicate_rows(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Row count, distinct rows, distinct keys and keys carried by differing rows.

    Raw values compare exactly and NULL equals NULL.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("n").alias("rows"),
                                        F.count(F.lit(1)).alias("variants"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_keys"),
    )


def duplicate_row_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``duplicate_rows`` for each ``{name: (table, natural key)}``, one row each."""
    parts = [duplicate_rows(df, name, keys) for name, (df, keys) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rules that turn a raw value into NULL, by kind of column.
def _text(c: str) -> Column:
    return F.col(c).cast(StringType())


VALUE_RULES: dict[str, Callable[[str], Column]] = {
    "date": lambda c: parse_date(c),
    "int": lambda c: to_int(_text(c)),
    "double": lambda c: to_double(_text(c)),
    "duration": lambda c: duration_years(c),
}


def value_quality(df: DataFrame, table_name: str, checks: Mapping[str, str]) -> DataFrame:
    """Per checked column: rows, NULL values and non-NULL values a rule rejects.

    ``checks`` maps a column to a kind in ``VALUE_RULES``. One pass over the
    table computes every column's counts.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, (c, kind) in enumerate(checks.items()):
        converted = VALUE_RULES[kind](c)
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{i}"),
                 F.count(F.when(F.col(c).isNotNull() & converted.isNull(), 1)).alias(f"bad_{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("null_count"),
                     F.col(f"bad_{i}").alias("bad_count"))
            for i, c in enumerate(checks)]
    return (wide.select("row_count", F.inline(F.array(*rows)))
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_count",
                    "null_count", "bad_count"))


def raw_value_quality_report(tables: Mapping[str, tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """``value_quality`` for each ``{name: (table, checks)}``."""
    parts = [value_quality(df, name, checks) for name, (df, checks) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(spine_clean: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Source keys that match no spine row, with their raw row counts.

    Keys are (customer, parsed date); a key whose date does not parse never
    matches and is always listed. The anti-join keeps the spine side to its
    distinct keys only.
    """
    spine = spine_clean.select(*KEYS).where(F.col(DATE).isNotNull()).distinct()
    parts = []
    for name, raw in sources.items():
        keyed = (raw.select(F.col(ENTITY), parse_date(DATE).alias(DATE))
                 .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("row_count")))
        orphans = keyed.join(spine, on=KEYS, how="left_anti")
        parts.append(orphans.select(F.lit(name).alias("source_table"), *KEYS, "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name))


def join_fanout(src: CleanSources) -> DataFrame:
    """Spine keys whose silver rows multiply, with the row count from each side."""
    spine = _key_counts(src.attributes.where(F.col(DATE).isNotNull()), "spine_rows")
    fin = _key_counts(src.financials, "financial_rows")
    click = _key_counts(src.clickstream, "click_rows")
    out = (spine.join(fin, KEYS, "left").join(click, KEYS, "left")
           .fillna({"financial_rows": 0, "click_rows": 0}))
    silver_rows = (F.col("spine_rows") * F.greatest(F.col("financial_rows"), F.lit(1))
                   * F.greatest(F.col("click_rows"), F.lit(1)))
    return (out.withColumn("silver_rows", silver_rows.cast("long"))
            .where(F.col("silver_rows") > 1)
            .select(*KEYS, "spine_rows", "financial_rows", "click_rows", "silver_rows"))


def spine_coverage(src: CleanSources) -> DataFrame:
    """Per spine date, how many spine keys each source covers.

    Each source is reduced to its distinct keys (with a marker) before the
    joins, so every join is at most one-to-one on the key.
    """
    keys = src.attributes.select(*KEYS).where(F.col(DATE).isNotNull()).distinct()
    fin = src.financials.select(*KEYS).distinct().withColumn("has_fin", F.lit(1))
    click = src.clickstream.select(*KEYS).distinct().withColumn("has_click", F.lit(1))
    loans = src.rollup.select(*KEYS, F.lit(1).alias("has_loan"),
                              F.when(F.col("total_overdue_amt") > 0, 1).alias("has_overdue"))
    customers = src.first_loan.select(ENTITY, "first_loan_date",
                                      F.lit(1).alias("customer_has_loans"))
    joined = (keys.join(fin, KEYS, "left").join(click, KEYS, "left")
              .join(loans, KEYS, "left").join(customers, ENTITY, "left"))
    return joined.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("spine_keys"),
        F.count("has_fin").alias("keys_with_financials"),
        F.count("has_click").alias("keys_with_clicks"),
        F.count("has_loan").alias("keys_with_loans"),
        F.count("has_overdue").alias("keys_with_overdue"),
        F.count(F.when(F.col("customer_has_loans").isNull(), 1)).alias("keys_without_customer_loans"),
        F.count(F.when(F.col(DATE) < F.col("first_loan_date"), 1)).alias("keys_before_first_loan"),
    )


def portfolio_totals(rollup: DataFrame) -> DataFrame:
    """Per ledger date (mid-month and NULL included): keys and summed rollup totals."""
    return rollup.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_loan_amount").alias("total_loan_amount"),
        F.sum("total_overdue_amt").alias("total_overdue_amt"),
        F.sum("num_installments").cast("long").alias("num_installments"),
    )


def late_arrivals(ledger: DataFrame, lag_days: int = 7,
                  landed_col: str = "ingested_at") -> DataFrame:
    """Per ledger date: rows, rows landed after midnight UTC plus ``lag_days``, max delay.

    Times are compared as epoch microseconds, so the session time zone does
    not matter. A NULL date has no midnight: its late count is 0 and its
    delay NULL.
    """
    day_us = 86_400_000_000
    midnight_us = F.unix_date(F.col(DATE)).cast("long") * F.lit(day_us)
    landed_us = F.unix_micros(F.col(landed_col))
    late = landed_us > midnight_us + F.lit(lag_days * day_us)
    return (parse_ledger_dates(ledger).groupBy(DATE)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(landed_us).alias("__landed"))
            .select(DATE, "row_count", "late_rows",
                    F.floor((F.col("__landed") - midnight_us) / 1_000_000).cast("long")
                    .alias("max_delay_seconds")))


def repeated_installments(ledger: DataFrame, keys: Sequence[str] = ("loan_id", "installment_num"),
                          landed_col: str = "ingested_at") -> DataFrame:
    """Ledger installments carried by two or more rows, exact repeats or restatements."""
    per_row = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(landed_col).alias("first_ingested_at"),
        F.max(landed_col).alias("last_ingested_at"),
        F.sum(F.col("overdue_amt") * F.col("n")).alias("overdue_amt_sum"),
    )
    return per_key.where(F.col("row_count") >= 2)


PROFILE_FEATURES = 16


def feature_profile(df: DataFrame, date_col: str, features: Sequence[str]) -> DataFrame:
    """Per non-NULL date and feature: rows, NULLs, mean, min and max as doubles.

    Wide aggregations per date, then unpivoted, so rows are not multiplied by
    the number of features before the shuffle. Each covers ``PROFILE_FEATURES``
    features, which keeps its fields few enough for generated code.
    """
    parts = [_profile(df, date_col, features[at:at + PROFILE_FEATURES])
             for at in range(0, len(features), PROFILE_FEATURES)]
    return reduce(DataFrame.unionByName, parts)


def _profile(df: DataFrame, date_col: str, features: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(features):
        v = F.col(c).cast("double")
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"z{i}"),
                 F.avg(v).alias(f"a{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"z{i}").alias("null_count"),
                     F.col(f"a{i}").alias("mean_value"), F.col(f"lo{i}").alias("min_value"),
                     F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(features)]
    return (wide.select(date_col, "row_count", F.inline(F.array(*rows)))
            .select(date_col, "feature", "row_count", "null_count", "mean_value",
                    "min_value", "max_value"))


__all__ = [
    "VALUE_RULES", "duplicate_row_report", "duplicate_rows", "feature_profile", "join_fanout",
    "late_arrivals", "orphan_keys", "portfolio_totals", "raw_value_quality_report",
    "repeated_installments", "spine_coverage", "value_quality",
]
