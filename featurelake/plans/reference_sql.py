"""DuckDB SQL that states what each named query returns.

The statements run over the four source tables registered as views under
their own names (``feature_attributes``, ``feature_financials``,
``feature_clickstream``, ``loan_daily``). They restate every rule directly
in SQL, independently of the Spark code, and serve as its test. Queries
whose result is only bounded, not fixed (sketch quantiles), have none.

DuckDB differs from Spark in a few ways the SQL spells out: integer casts
round (so values are truncated first), ``1_000`` parses as a number (so
text is checked against the same patterns first), there is no ``initcap``,
and double division by zero is not NULL.
"""

from __future__ import annotations

# --------------------------------------------------------------- value rules


def parsed_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
            f"THEN try_cast(trunc(try_cast(trim({c}) AS DOUBLE)) AS INTEGER) END")


def _double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, "
            f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN try_cast(trim({c}) AS DOUBLE) END")


def _years(c: str) -> str:
    return (f"(try_cast(regexp_extract({c}, '([0-9]+)\\s*Years', 1) AS DOUBLE) + "
            f"try_cast(regexp_extract({c}, '([0-9]+)\\s*Months', 1) AS DOUBLE) / 12.0)")


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def _loan_label(c: str) -> str:
    raw = (f"CASE WHEN {c} IS NULL OR {c} = 'Not Specified' THEN 'Unknown' "
           f"WHEN contains({c}, ',') OR contains({c}, ' and ') THEN 'Multiple' ELSE {c} END")
    return _title(f"({raw})")


def _fill(c: str, value: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, {value})"


FE = [f"fe_{i}" for i in range(1, 21)]
FE_LIST = ", ".join(FE)

# --------------------------------------------------------------- clean tables

CLEAN_ATTRIBUTES_CTE = f"""
attr_conv AS (
  SELECT Customer_ID, Name, {_int('Age')} AS Age, SSN,
         CASE WHEN regexp_full_match(Occupation, '_+') THEN NULL ELSE Occupation END AS Occupation,
         {parsed_date('snapshot_date')} AS snapshot_date
  FROM feature_attributes),
attr_clean AS (
  SELECT Customer_ID, Name, coalesce(Age, -1) AS Age, SSN,
         coalesce(Occupation, 'unknown') AS Occupation, snapshot_date
  FROM (SELECT DISTINCT * FROM attr_conv))"""

FIN_INT = ["Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Delay_from_due_date",
           "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries"]
FIN_INT_TEXT = ["Num_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit"]
FIN_DOUBLE = ["Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Outstanding_Debt",
              "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly",
              "Monthly_Balance"]
FIN_DOUBLE_TEXT = ["Annual_Income", "Monthly_Inhand_Salary", "Outstanding_Debt",
                   "Amount_invested_monthly", "Monthly_Balance"]


def _fin_int(c: str) -> str:
    return _int(c) if c in FIN_INT_TEXT else f"try_cast({c} AS INTEGER)"


def _fin_double(c: str) -> str:
    return _double(c) if c in FIN_DOUBLE_TEXT else f"{c}::DOUBLE"


CLEAN_FINANCIALS_CTE = f"""
fin_conv AS (
  SELECT Customer_ID,
         {_fin_double('Annual_Income')} AS Annual_Income,
         {_fin_double('Monthly_Inhand_Salary')} AS Monthly_Inhand_Salary,
         {_fin_int('Num_Bank_Accounts')} AS Num_Bank_Accounts,
         {_fin_int('Num_Credit_Card')} AS Num_Credit_Card,
         {_fin_double('Interest_Rate')} AS Interest_Rate,
         {_fin_int('Num_of_Loan')} AS Num_of_Loan,
         Type_of_Loan,
         {_fin_int('Delay_from_due_date')} AS Delay_from_due_date,
         {_fin_int('Num_of_Delayed_Payment')} AS Num_of_Delayed_Payment,
         {_fin_int('Changed_Credit_Limit')} AS Changed_Credit_Limit,
         {_fin_int('Num_Credit_Inquiries')} AS Num_Credit_Inquiries,
         CASE WHEN Credit_Mix IN ('_', '') THEN NULL ELSE Credit_Mix END AS Credit_Mix,
         {_fin_double('Outstanding_Debt')} AS Outstanding_Debt,
         {_fin_double('Credit_Utilization_Ratio')} AS Credit_Utilization_Ratio,
         {_years('Credit_History_Age')} AS Credit_History_Age,
         Payment_of_Min_Amount,
         {_fin_double('Total_EMI_per_month')} AS Total_EMI_per_month,
         {_fin_double('Amount_invested_monthly')} AS Amount_invested_monthly,
         Payment_Behaviour,
         {_fin_double('Monthly_Balance')} AS Monthly_Balance,
         {parsed_date('snapshot_date')} AS snapshot_date
  FROM feature_financials),
fin_clean AS (
  SELECT Customer_ID,
         {_fill('Annual_Income', '0.0')} AS Annual_Income,
         {_fill('Monthly_Inhand_Salary', '0.0')} AS Monthly_Inhand_Salary,
         CASE WHEN Num_Bank_Accounts < 0 THEN 0 ELSE Num_Bank_Accounts END AS Num_Bank_Accounts,
         Num_Credit_Card, Interest_Rate,
         coalesce(Num_of_Loan, 0) AS Num_of_Loan,
         Type_of_Loan,
         coalesce(Delay_from_due_date, 0) AS Delay_from_due_date,
         Num_of_Delayed_Payment, Changed_Credit_Limit,
         coalesce(Num_Credit_Inquiries, 0) AS Num_Credit_Inquiries,
         coalesce(Credit_Mix, 'unknown') AS Credit_Mix,
         {_fill('Outstanding_Debt', '0.0')} AS Outstanding_Debt,
         {_fill('Credit_Utilization_Ratio', '0.0')} AS Credit_Utilization_Ratio,
         Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month,
         Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, snapshot_date,
         {_loan_label('Type_of_Loan')} AS Type_of_Loan_clean
  FROM (SELECT DISTINCT * FROM fin_conv))"""

CLEAN_CLICKSTREAM_CTE = f"""
click_clean AS (
  SELECT DISTINCT Customer_ID, {FE_LIST}, {parsed_date('snapshot_date')} AS snapshot_date
  FROM feature_clickstream)"""

LEDGER_CTE = f"""
ledger AS (
  SELECT * REPLACE ({parsed_date('snapshot_date')} AS snapshot_date) FROM loan_daily),
rollup AS (
  SELECT Customer_ID, snapshot_date, sum(loan_amt) AS total_loan_amount,
         sum(overdue_amt) AS total_overdue_amt, max(balance) AS max_balance,
         count(*) AS num_installments
  FROM ledger GROUP BY Customer_ID, snapshot_date),
first_loan AS (
  SELECT Customer_ID, min(snapshot_date) AS first_loan_date FROM ledger GROUP BY Customer_ID)"""

SILVER_COLUMNS = (
    "a.Customer_ID, a.snapshot_date, a.Name, a.Age, a.SSN, a.Occupation, "
    "f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, "
    "f.Interest_Rate, f.Num_of_Loan, f.Type_of_Loan, f.Delay_from_due_date, "
    "f.Num_of_Delayed_Payment, f.Changed_Credit_Limit, f.Num_Credit_Inquiries, f.Credit_Mix, "
    "f.Outstanding_Debt, f.Credit_Utilization_Ratio, f.Credit_History_Age, "
    "f.Payment_of_Min_Amount, f.Total_EMI_per_month, f.Amount_invested_monthly, "
    "f.Payment_Behaviour, f.Monthly_Balance, f.Type_of_Loan_clean, "
    + ", ".join(f"c.{c}" for c in FE)
    + ", r.total_loan_amount, r.total_overdue_amt, r.max_balance, r.num_installments, "
    "d.first_loan_date")

SILVER_CTE = f"""{CLEAN_ATTRIBUTES_CTE},{CLEAN_FINANCIALS_CTE},{CLEAN_CLICKSTREAM_CTE},{LEDGER_CTE},
silver AS (
  SELECT {SILVER_COLUMNS}
  FROM attr_clean a
  LEFT JOIN fin_clean f ON f.Customer_ID = a.Customer_ID AND f.snapshot_date = a.snapshot_date
  LEFT JOIN click_clean c ON c.Customer_ID = a.Customer_ID AND c.snapshot_date = a.snapshot_date
  LEFT JOIN rollup r ON r.Customer_ID = a.Customer_ID AND r.snapshot_date = a.snapshot_date
  LEFT JOIN first_loan d ON d.Customer_ID = a.Customer_ID)"""


def _quantile(table: str, col: str, p: float, where: str = "TRUE") -> str:
    """Smallest observed value with at least p*n of the n values at or below it."""
    return f"""(SELECT min(v) FROM (
      SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM (
        SELECT {col}::DOUBLE AS v, count(*) AS c FROM {table}
        WHERE ({where}) AND {col} IS NOT NULL AND NOT isnan({col}::DOUBLE) GROUP BY 1))
      WHERE cum >= {p} * n)"""


def _stats_cte(table: str, where: str = "TRUE") -> str:
    return f"""stats AS (
  SELECT {_quantile(table, 'Age', 0.5, where)} AS age_median,
         {_quantile(table, 'Credit_Utilization_Ratio', 0.9, where)} AS utilization_p90,
         {_quantile(table, 'Credit_History_Age', 0.25, where)} AS history_q25,
         {_quantile(table, 'Credit_History_Age', 0.5, where)} AS history_q50,
         {_quantile(table, 'Credit_History_Age', 0.75, where)} AS history_q75)"""


def _bucket(c: str) -> str:
    return (f"CASE WHEN {c} <= (SELECT history_q25 FROM stats) THEN 0 "
            f"WHEN {c} <= (SELECT history_q50 FROM stats) THEN 1 "
            f"WHEN {c} <= (SELECT history_q75 FROM stats) THEN 2 ELSE 3 END")


CATEGORICAL = ["hist_bucket", "Type_of_Loan_clean", "Credit_Mix", "Payment_of_Min_Amount",
               "Payment_Behaviour"]


def _vocabulary_cte(table: str, where: str = "TRUE") -> str:
    labels = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS label FROM {table} WHERE {where}"
        for c in CATEGORICAL)
    return f"""vocab AS (
  SELECT column_name, label, label_count,
         (row_number() OVER (PARTITION BY column_name
                             ORDER BY label_count DESC, label ASC) - 1)::DOUBLE AS label_index
  FROM (SELECT column_name, label, count(*) AS label_count
        FROM ({labels}) WHERE label IS NOT NULL GROUP BY column_name, label)),
vocab_size AS (
  SELECT {', '.join(f"count(*) FILTER (WHERE column_name = '{c}') AS {c}" for c in CATEGORICAL)}
  FROM vocab)"""


def _index(table_alias: str, c: str) -> str:
    return (f"coalesce((SELECT label_index FROM vocab v WHERE v.column_name = '{c}' "
            f"AND v.label = {table_alias}.{c}::VARCHAR), "
            f"(SELECT {c} FROM vocab_size)::DOUBLE)")


def _gold_select(src: str, point_in_time: bool = False) -> str:
    fe_filled = [f"coalesce({c}, 0)" for c in FE]
    first_loan = ("CASE WHEN first_loan_date <= snapshot_date THEN first_loan_date END"
                  if point_in_time else "first_loan_date")
    return f"""SELECT Customer_ID, snapshot_date,
    CASE WHEN Age < 0 THEN (SELECT age_median FROM stats) ELSE Age::DOUBLE END AS Age_imputed,
    CASE WHEN Age < 0 THEN 1 ELSE 0 END AS Age_missing,
    Outstanding_Debt / nullif(Annual_Income + 1e-9, 0) AS debt_to_income,
    total_loan_amount / nullif(Annual_Income + 1e-9, 0) AS loan_to_income,
    CASE WHEN total_loan_amount > 0 THEN 1 ELSE 0 END AS has_loans,
    CASE WHEN total_overdue_amt > 0 THEN 1 ELSE 0 END AS has_overdue,
    CASE WHEN Credit_Utilization_Ratio > (SELECT utilization_p90 FROM stats) THEN 1 ELSE 0 END
      AS high_utilization,
    ({' + '.join(fe_filled)})::BIGINT AS session_sum,
    {', '.join(f'coalesce({c}, 0)::BIGINT AS {c}' for c in FE)},
    CASE WHEN {' AND '.join(f'{c} = 0' for c in fe_filled)} THEN 1 ELSE 0 END AS no_clicks,
    (snapshot_date - {first_loan})::INTEGER AS days_since_first_loan,
    {_index('b', 'hist_bucket')} AS hist_bucket_idx,
    {_index('b', 'Type_of_Loan_clean')} AS Type_of_Loan_clean_idx,
    {_index('b', 'Credit_Mix')} AS Credit_Mix_idx,
    {_index('b', 'Payment_of_Min_Amount')} AS Payment_of_Min_Amount_idx,
    {_index('b', 'Payment_Behaviour')} AS Payment_Behaviour_idx
  FROM {src} b"""


def _gold_sql(fit_where: str = "TRUE", row_where: str = "TRUE",
              point_in_time: bool = False) -> str:
    return f"""WITH {SILVER_CTE},
{_stats_cte('silver', fit_where)},
bucketed AS (SELECT *, {_bucket('Credit_History_Age')} AS hist_bucket FROM silver),
{_vocabulary_cte('bucketed', fit_where)}
SELECT * FROM ({_gold_select('bucketed', point_in_time)}) WHERE {row_where}"""


# --------------------------------------------------------------- queries

PARSE_SNAPSHOT_DATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, Customer_ID, snapshot_date AS raw_date, "
    f"{parsed_date('snapshot_date')} AS snapshot_date FROM {t}"
    for t in ("feature_attributes", "feature_financials", "feature_clickstream", "loan_daily"))

CAST_INT_COLUMNS_SQL = (
    "SELECT Customer_ID, snapshot_date, "
    + ", ".join(f"{_fin_int(c)} AS {c}" for c in FIN_INT)
    + " FROM feature_financials")

CAST_DOUBLE_COLUMNS_SQL = (
    "SELECT Customer_ID, snapshot_date, "
    + ", ".join(f"{_fin_double(c)} AS {c}" for c in FIN_DOUBLE)
    + " FROM feature_financials")

NULL_OCCUPATION_PLACEHOLDER_SQL = """
SELECT Customer_ID, snapshot_date, Occupation,
       CASE WHEN regexp_full_match(Occupation, '_+') THEN NULL ELSE Occupation END
         AS Occupation_clean
FROM feature_attributes"""

NULL_CREDIT_MIX_TOKEN_SQL = """
SELECT Customer_ID, snapshot_date, Credit_Mix,
       CASE WHEN Credit_Mix IN ('_', '') THEN NULL ELSE Credit_Mix END AS Credit_Mix_clean
FROM feature_financials"""

PARSE_CREDIT_HISTORY_AGE_SQL = f"""
SELECT Customer_ID, snapshot_date, Credit_History_Age,
       {_years('Credit_History_Age')} AS Credit_History_Years
FROM feature_financials"""

COLLAPSE_LOAN_TYPE_SQL = f"""
SELECT Customer_ID, snapshot_date, Type_of_Loan, {_loan_label('Type_of_Loan')} AS Type_of_Loan_clean
FROM feature_financials"""

FLOOR_BANK_ACCOUNTS_SQL = """
SELECT Customer_ID, snapshot_date, Num_Bank_Accounts,
       CASE WHEN Num_Bank_Accounts < 0 THEN 0 ELSE try_cast(Num_Bank_Accounts AS INTEGER) END
         AS Num_Bank_Accounts_floored
FROM feature_financials"""

CLEAN_ATTRIBUTES_SQL = f"WITH {CLEAN_ATTRIBUTES_CTE} SELECT * FROM attr_clean"
CLEAN_FINANCIALS_SQL = f"WITH {CLEAN_FINANCIALS_CTE} SELECT * FROM fin_clean"
CLEAN_CLICKSTREAM_SQL = f"WITH {CLEAN_CLICKSTREAM_CTE} SELECT * FROM click_clean"


def _impute_sql(where: str) -> str:
    return f"""WITH {CLEAN_ATTRIBUTES_CTE},
m AS (SELECT {_quantile('attr_clean', 'Age', 0.5, where)} AS median)
SELECT Customer_ID, snapshot_date, Age, CASE WHEN Age < 0 THEN 1 ELSE 0 END AS Age_missing,
       CASE WHEN Age < 0 THEN (SELECT median FROM m) ELSE Age::DOUBLE END AS Age_imputed
FROM attr_clean"""


IMPUTE_AGE_MEDIAN_SQL = _impute_sql("TRUE")
IMPUTE_AGE_MEDIAN_VALID_ONLY_SQL = _impute_sql("Age >= 0")

CLICK_FEATURES_SQL = f"""WITH {CLEAN_CLICKSTREAM_CTE}
SELECT Customer_ID, snapshot_date, {', '.join(f'coalesce({c}, 0) AS {c}' for c in FE)},
       ({' + '.join(f'coalesce({c}, 0)' for c in FE)})::BIGINT AS session_sum,
       CASE WHEN {' AND '.join(f'coalesce({c}, 0) = 0' for c in FE)} THEN 1 ELSE 0 END AS no_clicks
FROM click_clean"""

DEBT_TO_INCOME_SQL = f"""WITH {CLEAN_FINANCIALS_CTE}
SELECT Customer_ID, snapshot_date, Outstanding_Debt, Annual_Income,
       Outstanding_Debt / nullif(Annual_Income + 1e-9, 0) AS debt_to_income,
       Outstanding_Debt / nullif(Annual_Income, 0) AS debt_to_income_strict
FROM fin_clean"""

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE}
SELECT DISTINCT Customer_ID, snapshot_date, month(snapshot_date)::INTEGER AS month,
       weekofyear(snapshot_date)::INTEGER AS week_of_year
FROM attr_clean WHERE snapshot_date IS NOT NULL"""

FEATURE_QUANTILES_EXACT_SQL = f"""WITH {SILVER_CTE}, {_stats_cte('silver')}
SELECT * FROM stats"""

HIGH_UTILIZATION_FLAG_SQL = f"""WITH {CLEAN_FINANCIALS_CTE},
t AS (SELECT {_quantile('fin_clean', 'Credit_Utilization_Ratio', 0.9)} AS u)
SELECT Customer_ID, snapshot_date, Credit_Utilization_Ratio, (SELECT u FROM t) AS utilization_threshold,
       CASE WHEN Credit_Utilization_Ratio > (SELECT u FROM t) THEN 1 ELSE 0 END AS high_utilization
FROM fin_clean"""

_FIN_BUCKETED = f"""{CLEAN_FINANCIALS_CTE},
stats AS (SELECT {_quantile('fin_clean', 'Credit_History_Age', 0.25)} AS history_q25,
                 {_quantile('fin_clean', 'Credit_History_Age', 0.5)} AS history_q50,
                 {_quantile('fin_clean', 'Credit_History_Age', 0.75)} AS history_q75),
bucketed AS (SELECT *, {_bucket('Credit_History_Age')} AS hist_bucket FROM fin_clean)"""

CREDIT_HISTORY_BUCKETS_SQL = f"""WITH {_FIN_BUCKETED}
SELECT Customer_ID, snapshot_date, Credit_History_Age, hist_bucket FROM bucketed"""

CATEGORY_VOCABULARY_SQL = f"""WITH {_FIN_BUCKETED}, {_vocabulary_cte('bucketed')}
SELECT column_name, label, label_count, label_index FROM vocab"""

INDEX_CATEGORIES_SQL = f"""WITH {_FIN_BUCKETED}, {_vocabulary_cte('bucketed')}
SELECT Customer_ID, snapshot_date,
       {_index('b', 'Type_of_Loan_clean')} AS Type_of_Loan_clean_idx,
       {_index('b', 'Credit_Mix')} AS Credit_Mix_idx,
       {_index('b', 'Payment_of_Min_Amount')} AS Payment_of_Min_Amount_idx,
       {_index('b', 'Payment_Behaviour')} AS Payment_Behaviour_idx,
       {_index('b', 'hist_bucket')} AS hist_bucket_idx
FROM bucketed b"""

SILVER_FEATURE_STORE_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

GOLD_FEATURE_STORE_EXACT_SQL = _gold_sql()

GOLD_FEATURE_STORE_POINT_IN_TIME_SQL = _gold_sql(point_in_time=True)

GOLD_FIT_BEFORE_CUTOFF_SQL = _gold_sql(fit_where="snapshot_date < DATE '2024-07-01'")

GOLD_DATE_RANGE_READ_SQL = _gold_sql(
    row_where="snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'")

GOLD_FITTED_VOCABULARY_SQL = f"""WITH {SILVER_CTE},
{_stats_cte('silver')},
bucketed AS (SELECT *, {_bucket('Credit_History_Age')} AS hist_bucket FROM silver),
{_vocabulary_cte('bucketed')}
SELECT column_name, label, label_count, label_index FROM vocab"""

_GOLD_FEATURES = [
    "Age_imputed", "Age_missing", "debt_to_income", "loan_to_income", "has_loans",
    "has_overdue", "high_utilization", "session_sum", *FE, "no_clicks",
    "days_since_first_loan", "hist_bucket_idx", "Type_of_Loan_clean_idx", "Credit_Mix_idx",
    "Payment_of_Min_Amount_idx", "Payment_Behaviour_idx",
]

_PROFILE_LONG = "\n  UNION ALL\n".join(
    f"  SELECT snapshot_date, '{c}' AS feature, {c}::DOUBLE AS value FROM gold "
    f"WHERE snapshot_date IS NOT NULL" for c in _GOLD_FEATURES)

GOLD_FEATURE_PROFILE_BY_DATE_SQL = f"""WITH gold AS ({_gold_sql()}),
long AS (
{_PROFILE_LONG})
SELECT snapshot_date, feature, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM long GROUP BY snapshot_date, feature"""

LOAN_SNAPSHOT_ROLLUP_SQL = f"WITH {LEDGER_CTE} SELECT * FROM rollup"

FIRST_LOAN_DATE_SQL = f"WITH {LEDGER_CTE} SELECT * FROM first_loan"

DAYS_SINCE_FIRST_LOAN_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE},{LEDGER_CTE}
SELECT k.Customer_ID, k.snapshot_date, d.first_loan_date,
       (k.snapshot_date - d.first_loan_date)::INTEGER AS days_since_first_loan
FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM attr_clean) k
LEFT JOIN first_loan d ON d.Customer_ID = k.Customer_ID"""

FIRST_LOAN_DATE_POINT_IN_TIME_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE},{LEDGER_CTE},
known AS (
  SELECT k.Customer_ID, k.snapshot_date,
         (SELECT min(l.snapshot_date) FROM ledger l
          WHERE l.Customer_ID = k.Customer_ID AND l.snapshot_date <= k.snapshot_date)
           AS first_loan_date
  FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM attr_clean) k)
SELECT Customer_ID, snapshot_date, first_loan_date,
       (snapshot_date - first_loan_date)::INTEGER AS days_since_first_loan
FROM known"""

LOAN_TO_INCOME_OVERDUE_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE},{CLEAN_FINANCIALS_CTE},{LEDGER_CTE}
SELECT a.Customer_ID, a.snapshot_date,
       r.total_loan_amount / nullif(f.Annual_Income + 1e-9, 0) AS loan_to_income,
       CASE WHEN r.total_loan_amount > 0 THEN 1 ELSE 0 END AS has_loans,
       CASE WHEN r.total_overdue_amt > 0 THEN 1 ELSE 0 END AS has_overdue
FROM attr_clean a
LEFT JOIN fin_clean f ON f.Customer_ID = a.Customer_ID AND f.snapshot_date = a.snapshot_date
LEFT JOIN rollup r ON r.Customer_ID = a.Customer_ID AND r.snapshot_date = a.snapshot_date"""

SILVER_JOIN_FANOUT_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE},{CLEAN_FINANCIALS_CTE},{CLEAN_CLICKSTREAM_CTE},
s AS (SELECT Customer_ID, snapshot_date, count(*) AS n FROM attr_clean
      WHERE snapshot_date IS NOT NULL GROUP BY ALL),
f AS (SELECT Customer_ID, snapshot_date, count(*) AS n FROM fin_clean GROUP BY ALL),
c AS (SELECT Customer_ID, snapshot_date, count(*) AS n FROM click_clean GROUP BY ALL),
j AS (SELECT s.Customer_ID, s.snapshot_date, s.n AS spine_rows, coalesce(f.n, 0) AS financial_rows,
             coalesce(c.n, 0) AS click_rows
      FROM s LEFT JOIN f USING (Customer_ID, snapshot_date)
             LEFT JOIN c USING (Customer_ID, snapshot_date))
SELECT *, spine_rows * greatest(financial_rows, 1) * greatest(click_rows, 1) AS silver_rows
FROM j WHERE spine_rows * greatest(financial_rows, 1) * greatest(click_rows, 1) > 1"""

SPINE_COVERAGE_BY_DATE_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE},{CLEAN_FINANCIALS_CTE},{CLEAN_CLICKSTREAM_CTE},{LEDGER_CTE},
k AS (SELECT DISTINCT Customer_ID, snapshot_date FROM attr_clean WHERE snapshot_date IS NOT NULL)
SELECT k.snapshot_date, count(*) AS spine_keys,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fin_clean f WHERE f.Customer_ID = k.Customer_ID
                                 AND f.snapshot_date = k.snapshot_date)) AS keys_with_financials,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM click_clean c WHERE c.Customer_ID = k.Customer_ID
                                 AND c.snapshot_date = k.snapshot_date)) AS keys_with_clicks,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rollup r WHERE r.Customer_ID = k.Customer_ID
                                 AND r.snapshot_date = k.snapshot_date)) AS keys_with_loans,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rollup r WHERE r.Customer_ID = k.Customer_ID
                                 AND r.snapshot_date = k.snapshot_date
                                 AND r.total_overdue_amt > 0)) AS keys_with_overdue,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loan_daily l
                                     WHERE l.Customer_ID = k.Customer_ID)) AS keys_without_customer_loans,
  count(*) FILTER (WHERE k.snapshot_date < (SELECT d.first_loan_date FROM first_loan d
                                            WHERE d.Customer_ID = k.Customer_ID))
    AS keys_before_first_loan
FROM k GROUP BY k.snapshot_date"""

ORPHAN_SOURCE_KEYS_SQL = f"""WITH {CLEAN_ATTRIBUTES_CTE}
""" + "\nUNION ALL\n".join(f"""SELECT '{t}' AS source_table, Customer_ID, d AS snapshot_date, count(*) AS row_count
FROM (SELECT Customer_ID, {parsed_date('snapshot_date')} AS d FROM {t}) s
WHERE NOT EXISTS (SELECT 1 FROM attr_clean a WHERE a.Customer_ID = s.Customer_ID
                  AND a.snapshot_date IS NOT NULL AND a.snapshot_date = s.d)
GROUP BY Customer_ID, d""" for t in ("feature_financials", "feature_clickstream", "loan_daily"))

PORTFOLIO_MONTHLY_TOTALS_SQL = f"""WITH {LEDGER_CTE}
SELECT snapshot_date, count(*) AS customers, sum(total_loan_amount) AS total_loan_amount,
       sum(total_overdue_amt) AS total_overdue_amt, sum(num_installments)::BIGINT AS num_installments
FROM rollup GROUP BY snapshot_date"""


def _quality(table: str, col: str, rule: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({rule}) IS NULL) AS bad_count "
            f"FROM {table}")


RAW_VALUE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality("feature_attributes", "Age", _int("Age")),
    _quality("feature_attributes", "snapshot_date", parsed_date("snapshot_date")),
    _quality("feature_financials", "snapshot_date", parsed_date("snapshot_date")),
    *[_quality("feature_financials", c, _double(c)) for c in
      ("Annual_Income", "Monthly_Inhand_Salary", "Outstanding_Debt", "Amount_invested_monthly",
       "Monthly_Balance")],
    *[_quality("feature_financials", c, _int(c)) for c in FIN_INT_TEXT],
    _quality("feature_financials", "Credit_History_Age", _years("Credit_History_Age")),
    _quality("feature_clickstream", "snapshot_date", parsed_date("snapshot_date")),
    _quality("loan_daily", "snapshot_date", parsed_date("snapshot_date")),
    _quality("loan_daily", "loan_start_date", parsed_date("loan_start_date")),
])


def _duplicates(table: str, keys: str) -> str:
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {table})
                         GROUP BY {keys} HAVING count(*) > 1)) AS conflicting_keys"""


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join([
    _duplicates("feature_attributes", "Customer_ID, snapshot_date"),
    _duplicates("feature_financials", "Customer_ID, snapshot_date"),
    _duplicates("feature_clickstream", "Customer_ID, snapshot_date"),
    _duplicates("loan_daily", "loan_id, installment_num"),
])

LEDGER_REPEAT_REPORT_SQL = """
WITH g AS (SELECT loan_id, installment_num, count(*) AS row_count,
                  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
                  sum(overdue_amt) AS overdue_amt_sum
           FROM loan_daily GROUP BY loan_id, installment_num HAVING count(*) >= 2),
d AS (SELECT loan_id, installment_num, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM loan_daily) GROUP BY loan_id, installment_num)
SELECT g.loan_id, g.installment_num, g.row_count, d.distinct_rows, g.first_ingested_at,
       g.last_ingested_at, g.overdue_amt_sum
FROM g JOIN d USING (loan_id, installment_num)"""

LATE_LEDGER_ARRIVALS_SQL = f"""
WITH l AS (SELECT {parsed_date('snapshot_date')} AS d, epoch_us(ingested_at) AS landed FROM loan_daily)
SELECT d AS snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE landed > epoch_us(d::TIMESTAMP) + 7 * 86400000000) AS late_rows,
       floor((max(landed) - epoch_us(d::TIMESTAMP)) / 1000000)::BIGINT AS max_delay_seconds
FROM l GROUP BY d"""


LOAN_VINTAGE_CURVES_SQL = f"""
WITH start AS (SELECT loan_id, date_trunc('month', min({parsed_date('loan_start_date')}))::DATE AS vintage
               FROM loan_daily GROUP BY loan_id),
latest AS (SELECT loan_id, installment_num, overdue_amt FROM loan_daily
           QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY loan_id, installment_num)),
inst AS (SELECT loan_id, installment_num, max(overdue_amt) AS amt FROM latest GROUP BY ALL),
first_overdue AS (SELECT loan_id, min(installment_num) AS since FROM inst WHERE amt > 0
                  GROUP BY loan_id)
SELECT vintage, installment_num, count(*) AS loans,
       count(*) FILTER (WHERE amt > 0) AS overdue_loans,
       count(*) FILTER (WHERE since <= installment_num) AS ever_overdue_loans,
       count(*) FILTER (WHERE since <= installment_num) / count(*) AS ever_overdue_rate,
       sum(amt) AS overdue_amt
FROM inst JOIN start USING (loan_id) LEFT JOIN first_overdue USING (loan_id)
GROUP BY vintage, installment_num"""

_SKEW_FEATURES = {  # final and scored value of every loan feature
    "loan_to_income": ("total_loan_amount / nullif(Annual_Income + 1e-9, 0)",
                       "known_amt / nullif(Annual_Income + 1e-9, 0)"),
    "has_loans": ("(coalesce(total_loan_amount, 0) > 0)::INTEGER",
                  "(coalesce(known_amt, 0) > 0)::INTEGER"),
    "has_overdue": ("(coalesce(total_overdue_amt, 0) > 0)::INTEGER",
                    "(coalesce(known_overdue, 0) > 0)::INTEGER"),
    "days_since_first_loan": ("snapshot_date - first_loan_date", "snapshot_date - known_first"),
}

_SKEW_LONG = "\n  UNION ALL\n".join(
    f"  SELECT snapshot_date, '{name}' AS feature, ({final})::DOUBLE AS f, ({scored})::DOUBLE AS s "
    "FROM both_known" for name, (final, scored) in _SKEW_FEATURES.items())

SCORING_TIME_SKEW_SQL = f"""WITH {SILVER_CTE},
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM silver WHERE snapshot_date IS NOT NULL),
known AS (
  SELECT k.Customer_ID, k.snapshot_date, min(l.snapshot_date) AS known_first,
         sum(l.loan_amt) FILTER (WHERE l.snapshot_date = k.snapshot_date) AS known_amt,
         sum(l.overdue_amt) FILTER (WHERE l.snapshot_date = k.snapshot_date) AS known_overdue
  FROM keys k JOIN ledger l ON l.Customer_ID = k.Customer_ID
   AND epoch_us(l.ingested_at) <= epoch_us(k.snapshot_date::TIMESTAMP) + 7 * 86400000000
  GROUP BY ALL),
both_known AS (SELECT * FROM silver LEFT JOIN known USING (Customer_ID, snapshot_date)
               WHERE snapshot_date IS NOT NULL),
long AS (
{_SKEW_LONG})
SELECT snapshot_date, feature, count(*) AS row_count,
       count(*) FILTER (WHERE (f IS NULL) <> (s IS NULL)
                        OR abs(f - s) > 1e-9 * greatest(abs(f), abs(s))) AS changed_rows,
       avg(s) AS scored_mean, avg(f) AS final_mean
FROM long GROUP BY snapshot_date, feature"""


def _fit_sql(where: str) -> str:
    """Values and shares of the model fitted on some silver rows, one row per item and label."""
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS item, NULL::VARCHAR AS label, {c} AS value, NULL::DOUBLE AS share FROM stats"
        for c in ("age_median", "utilization_p90", "history_q25", "history_q50", "history_q75"))
    return f"""(WITH part AS (SELECT * FROM silver WHERE {where}), {_stats_cte('part')},
bucketed AS (SELECT *, {_bucket('Credit_History_Age')} AS hist_bucket FROM part),
{_vocabulary_cte('bucketed')}
{values} UNION ALL
SELECT column_name, label, label_index,
       label_count / sum(label_count) OVER (PARTITION BY column_name) FROM vocab)"""


GOLD_MODEL_DRIFT_SQL = f"""WITH {SILVER_CTE},
saved AS {_fit_sql("snapshot_date < DATE '2024-07-01'")},
refit AS {_fit_sql("snapshot_date >= DATE '2024-07-01'")},
pairs AS (
  SELECT coalesce(s.item, r.item) AS item, coalesce(s.label, r.label) AS label,
         s.value AS saved_value, r.value AS refit_value, s.share AS s, r.share AS r
  FROM saved s FULL JOIN refit r ON s.item = r.item AND s.label IS NOT DISTINCT FROM r.label)
SELECT item, label, saved_value, refit_value, refit_value - saved_value AS value_change,
       CASE WHEN label IS NOT NULL THEN coalesce(s, 0) END AS saved_share,
       CASE WHEN label IS NOT NULL THEN coalesce(r, 0) END AS refit_share,
       CASE WHEN label IS NOT NULL THEN coalesce(r, 0) - coalesce(s, 0) END AS share_change
FROM pairs"""


# --------------------------------------------------------------- ledger history

_MIDNIGHT = "epoch_us(ingested_at) <= epoch_us(k.snapshot_date::TIMESTAMP)"
_DATED_KEYS = f"""{CLEAN_ATTRIBUTES_CTE},
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM attr_clean WHERE snapshot_date IS NOT NULL)"""

LEDGER_AS_KNOWN_SQL = f"""WITH {_DATED_KEYS},
known AS (
  SELECT k.Customer_ID, k.snapshot_date, loan_id, installment_num, ingested_at, loan_amt, overdue_amt, balance
  FROM keys k JOIN loan_daily l ON l.Customer_ID = k.Customer_ID AND {_MIDNIGHT}),
highest AS (
  SELECT * FROM known
  QUALIFY installment_num = max(installment_num) OVER (PARTITION BY Customer_ID, snapshot_date, loan_id)),
latest AS (
  SELECT * FROM highest
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY Customer_ID, snapshot_date, loan_id))
SELECT Customer_ID, snapshot_date, loan_id, installment_num, ingested_at AS known_at,
       max(loan_amt) AS loan_amt, max(overdue_amt) AS overdue_amt, max(balance) AS balance
FROM latest GROUP BY ALL"""

_TRAILING = ", ".join(
    f"coalesce(sum(missed) FILTER (WHERE due_on >= snapshot_date - {n}), 0) AS missed_amt_{n}d, "
    f"count(*) FILTER (WHERE missed > 0 AND due_on >= snapshot_date - {n}) AS missed_installments_{n}d"
    for n in (31, 92, 184))

TRAILING_OVERDUE_FEATURES_SQL = f"""WITH {_DATED_KEYS},
known AS (
  SELECT k.Customer_ID, k.snapshot_date, loan_id, installment_num, {parsed_date('l.snapshot_date')} AS due_on,
         ingested_at, due_amt - paid_amt AS gap
  FROM keys k JOIN loan_daily l ON l.Customer_ID = k.Customer_ID AND {_MIDNIGHT}),
latest AS (
  SELECT * FROM known QUALIFY ingested_at = max(ingested_at) OVER (
    PARTITION BY Customer_ID, snapshot_date, loan_id, installment_num, due_on)),
installments AS (
  SELECT Customer_ID, snapshot_date, loan_id, installment_num, due_on,
         greatest(coalesce(max(gap), 0), 0) AS missed
  FROM latest WHERE due_on < snapshot_date GROUP BY ALL)
SELECT Customer_ID, snapshot_date, {_TRAILING}
FROM keys LEFT JOIN installments USING (Customer_ID, snapshot_date) GROUP BY ALL"""

_LATEST_INSTALLMENTS = f"""
inst AS (
  SELECT Customer_ID, loan_id, installment_num AS n, max(overdue_amt) AS overdue, max(due_amt) AS due,
         max(tenure) AS tenure, min({parsed_date('snapshot_date')}) AS due_on,
         min({parsed_date('loan_start_date')}) AS started
  FROM (SELECT * FROM loan_daily QUALIFY ingested_at = max(ingested_at) OVER (
          PARTITION BY Customer_ID, loan_id, installment_num)) GROUP BY ALL)"""

TIME_TO_FIRST_OVERDUE_SQL = f"""WITH {_LATEST_INSTALLMENTS},
loans AS (
  SELECT date_trunc('quarter', min(started))::DATE AS quarter, min(n) FILTER (WHERE overdue > 0) AS late,
         max(n) AS last FROM inst GROUP BY Customer_ID, loan_id),
steps AS (SELECT DISTINCT quarter, coalesce(late, last) AS n FROM loans),
counted AS (
  SELECT s.quarter, s.n, count(*) AS at_risk, count(*) FILTER (WHERE late = s.n) AS first_overdue,
         count(*) FILTER (WHERE late IS NULL AND last = s.n) AS unfinished
  FROM steps s JOIN loans l ON l.quarter IS NOT DISTINCT FROM s.quarter AND coalesce(late, last) >= s.n
  GROUP BY ALL)
SELECT quarter, n AS installment_num, at_risk, first_overdue, unfinished,
       product(1 - first_overdue / at_risk) OVER (PARTITION BY quarter ORDER BY n) AS on_time_share
FROM counted"""

# Each loan's probabilities are carried on one by one here, instead of those of all alike.
DELINQUENCY_FORECAST_SQL = f"""WITH RECURSIVE {_LATEST_INSTALLMENTS},
known AS (
  SELECT *, CASE WHEN overdue IS NULL OR due IS NULL THEN NULL WHEN overdue <= 0 THEN 0
                 WHEN overdue <= due THEN 1 WHEN overdue <= 2 * due THEN 2 ELSE 3 END AS state FROM inst),
moved AS (
  SELECT a.n, a.state, b.state AS to_state, count(*) AS loans
  FROM known a JOIN known b ON a.Customer_ID = b.Customer_ID AND a.loan_id = b.loan_id AND b.n = a.n + 1
  WHERE a.state IS NOT NULL AND b.state IS NOT NULL AND b.due_on <= DATE '2024-06-30' GROUP BY ALL),
moves AS (SELECT *, loans / sum(loans) OVER (PARTITION BY n, state) AS share FROM moved),
running AS (
  SELECT * FROM (SELECT * FROM known WHERE due_on <= DATE '2024-06-30'
                 QUALIFY n = max(n) OVER (PARTITION BY Customer_ID, loan_id)) WHERE state IS NOT NULL),
ahead AS (
  SELECT 0 AS h, n, tenure, state, count(*)::DOUBLE AS loans FROM running GROUP BY ALL
  UNION ALL
  SELECT h + 1, a.n + 1, tenure, coalesce(m.to_state, a.state), a.loans * coalesce(share, 1)
  FROM ahead a LEFT JOIN moves m ON m.n = a.n AND m.state = a.state WHERE h < 6 AND a.n < tenure),
actual AS (
  SELECT k.n - r.n AS h, k.state, count(*) AS loans FROM running r
  JOIN known k ON k.Customer_ID = r.Customer_ID AND k.loan_id = r.loan_id AND k.n BETWEEN r.n + 1 AND r.n + 6
  WHERE k.n <= r.tenure GROUP BY ALL)
SELECT c.h::INTEGER AS months_ahead, c.state::INTEGER AS state, coalesce(e.loans, 0) AS expected_loans,
       coalesce(actual.loans, 0) AS actual_loans
FROM (SELECT h, state FROM range(1, 7) hs(h), range(4) ss(state)) c
LEFT JOIN (SELECT h, state, sum(loans) AS loans FROM ahead GROUP BY ALL) e ON e.h = c.h AND e.state = c.state
LEFT JOIN actual ON actual.h = c.h AND actual.state = c.state"""


_BEFORE_CUTOFF = "snapshot_date < DATE '2024-07-01'"
_LOAN_GOLD = _gold_select("scored").replace("SELECT Customer_ID", "SELECT loan_id, Customer_ID", 1)
LOAN_DEFAULT_TRAINING_SET_SQL = f"""WITH {SILVER_CTE},
{_stats_cte('silver', _BEFORE_CUTOFF)},
bucketed AS (SELECT *, {_bucket('Credit_History_Age')} AS hist_bucket FROM silver),
{_vocabulary_cte('bucketed', _BEFORE_CUTOFF)},
loans AS (
  SELECT Customer_ID, loan_id, min({parsed_date('loan_start_date')}) AS loan_start_date
  FROM loan_daily GROUP BY ALL HAVING min({parsed_date('loan_start_date')}) IS NOT NULL),
outcomes AS (
  SELECT Customer_ID, loan_id, (max(overdue_amt) > 0)::INTEGER AS outcome FROM (
    SELECT * FROM loan_daily WHERE installment_num = 6
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY Customer_ID, loan_id)) GROUP BY ALL),
seen AS (
  SELECT l.*, max(s.snapshot_date) AS snapshot_date
  FROM loans l JOIN silver s ON s.Customer_ID = l.Customer_ID AND s.snapshot_date < l.loan_start_date GROUP BY ALL),
known AS (
  SELECT t.Customer_ID, t.loan_id, t.snapshot_date, min(g.snapshot_date) AS known_first,
         sum(g.loan_amt) FILTER (WHERE g.snapshot_date = t.snapshot_date) AS known_amt,
         sum(g.overdue_amt) FILTER (WHERE g.snapshot_date = t.snapshot_date) AS known_overdue
  FROM seen t LEFT JOIN ledger g ON g.Customer_ID = t.Customer_ID
   AND epoch_us(g.ingested_at) <= epoch_us(t.loan_start_date::TIMESTAMP)
  GROUP BY ALL),
scored AS (
  SELECT b.* REPLACE (known_amt AS total_loan_amount, known_overdue AS total_overdue_amt,
                      known_first AS first_loan_date), k.loan_id
  FROM known k JOIN bucketed b ON b.Customer_ID = k.Customer_ID AND b.snapshot_date = k.snapshot_date),
gold AS ({_LOAN_GOLD})
SELECT loan_id, Customer_ID, loan_start_date, gold.* EXCLUDE (loan_id, Customer_ID), outcome
FROM loans LEFT JOIN gold USING (Customer_ID, loan_id) LEFT JOIN outcomes USING (Customer_ID, loan_id)"""


def reference_sql(name: str) -> str | None:
    """The SQL kept for query ``name``, or None when its result is not fixed."""
    return globals().get(f"{name.upper()}_SQL")
