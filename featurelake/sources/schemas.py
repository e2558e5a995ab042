"""Declared schemas of the four lending exports and of the gold table.

Declaring the schema lets a CSV be read in one pass, with no inference scan,
and keeps dirty text (``34_``) as text instead of silently changing a
column's type from one export to the next.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
          "double": DoubleType(), "date": DateType(), "timestamp": TimestampType()}


def schema_of(ddl: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` with simple type names."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


FE_COLUMNS = [f"fe_{i}" for i in range(1, 21)]

ATTRIBUTES_SCHEMA = schema_of(
    "Customer_ID string, Name string, Age string, SSN string, Occupation string, "
    "snapshot_date string")

FINANCIALS_SCHEMA = schema_of(
    "Customer_ID string, Annual_Income string, Monthly_Inhand_Salary string, "
    "Num_Bank_Accounts bigint, Num_Credit_Card bigint, Interest_Rate bigint, "
    "Num_of_Loan string, Type_of_Loan string, Delay_from_due_date bigint, "
    "Num_of_Delayed_Payment string, Changed_Credit_Limit string, "
    "Num_Credit_Inquiries bigint, Credit_Mix string, Outstanding_Debt string, "
    "Credit_Utilization_Ratio double, Credit_History_Age string, "
    "Payment_of_Min_Amount string, Total_EMI_per_month double, "
    "Amount_invested_monthly string, Payment_Behaviour string, "
    "Monthly_Balance string, snapshot_date string")

CLICKSTREAM_SCHEMA = schema_of(
    "Customer_ID string, " + ", ".join(f"{c} bigint" for c in FE_COLUMNS)
    + ", snapshot_date string")

LOAN_DAILY_SCHEMA = schema_of(
    "loan_id string, Customer_ID string, loan_start_date string, tenure bigint, "
    "installment_num bigint, loan_amt double, due_amt double, paid_amt double, "
    "overdue_amt double, balance double, snapshot_date string, ingested_at timestamp")

# Declared schema of each export, by the name the lending job uses for it.
SOURCE_SCHEMAS = {
    "attributes": ATTRIBUTES_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "clickstream": CLICKSTREAM_SCHEMA,
    "loan_daily": LOAN_DAILY_SCHEMA,
}

# File name (without extension) of each export in a folder of tables.
SOURCE_TABLES = {
    "attributes": "feature_attributes",
    "financials": "feature_financials",
    "clickstream": "feature_clickstream",
    "loan_daily": "loan_daily",
}

GOLD_SCHEMA = schema_of(
    "Customer_ID string, snapshot_date date, Age_imputed double, Age_missing int, "
    "debt_to_income double, loan_to_income double, has_loans int, has_overdue int, "
    "high_utilization int, session_sum bigint, "
    + ", ".join(f"{c} bigint" for c in FE_COLUMNS)
    + ", no_clicks int, days_since_first_loan int, hist_bucket_idx double, "
    "Type_of_Loan_clean_idx double, Credit_Mix_idx double, "
    "Payment_of_Min_Amount_idx double, Payment_Behaviour_idx double")

GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()
