"""Edge cases of the scalar functions, under both ANSI settings."""

import datetime as dt

from pyspark.sql import functions as F

from featurelake.functions import (
    all_zero,
    bucketize,
    collapse_category,
    duration_years,
    floor_at,
    null_if_in,
    null_if_matches,
    parse_date,
    ratio,
    row_sum,
    title_case,
    to_double,
    to_int,
    week_of_year,
)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date(spark, ansi):
    got = values(spark, ["2023-01-02", "2023-1-2", "2023-02-30", "2023-01-02 10:00:00",
                         "01/01/2023", None, ""], "v string", parse_date)
    assert got == [dt.date(2023, 1, 2), None, None, None, None, None, None]


def test_to_int_truncates_and_rejects_junk(spark, ansi):
    assert values(spark, ["11.87", "-1.9", "+3", "007", ".5", " 4 "], "v string", to_int) \
        == [11, -1, 3, 7, 0, 4]
    assert values(spark, ["28_", "1e3", "1_000", "3000000000", "", "_", ".", None],
                  "v string", to_int) == [None] * 8


def test_to_double(spark, ansi):
    got = values(spark, ["34847.84", "-1.5e2", "34847.84_", "__10000__",
                         "__-333333333333333333333333333__", "NaN", "Infinity", None],
                 "v string", to_double)
    assert got == [34847.84, -150.0, None, None, None, None, None, None]


def test_null_if_matches_placeholder(spark):
    got = values(spark, ["_", "____", "a_b", "", " Doctor", None], "v string",
                 lambda c: null_if_matches(c, r"^_+\z"))
    assert got == [None, None, "a_b", "", " Doctor", None]


def test_null_if_in_tokens(spark):
    got = values(spark, ["_", "", "__", "Good", None], "v string",
                 lambda c: null_if_in(c, ["_", ""]))
    assert got == [None, None, "__", "Good", None]


def test_duration_years(spark, ansi):
    got = values(spark, ["10 Years and 6 Months", "3Months 2Years", "5 Years",
                         "1 Year and 3 Months", "NA", None], "v string", duration_years)
    assert got == [10.5, 2.25, None, None, None, None]


def test_collapse_and_title_case(spark):
    rows = [None, "Not Specified", "not specified", "A and B", "A,B", "credit-builder LOAN",
            "Not Specified, and Auto Loan", "Brand"]
    got = values(spark, rows, "v string", lambda c: title_case(collapse_category(c)))
    assert got == ["Unknown", "Unknown", "Not Specified", "Multiple", "Multiple",
                   "Credit-builder Loan", "Multiple", "Brand"]


def test_floor_at_keeps_null(spark, ansi):
    assert values(spark, [-3, 5, None, 1500], "v bigint", floor_at) == [0, 5, None, 1500]


def test_ratio_offset_and_strict(spark, ansi):
    df = spark.createDataFrame([(1000.0, 50000.0), (5.0, 0.0), (None, 1.0)], "n double, d double")
    loose = [r[0] for r in df.select(ratio("n", "d")).collect()]
    strict = [r[0] for r in df.select(ratio("n", "d", 0)).collect()]
    assert abs(loose[0] - 0.02) < 1e-12 and abs(loose[1] - 5e9) < 1e-3 and loose[2] is None
    assert strict == [0.02, None, None]


def test_click_flags(spark):
    df = spark.createDataFrame([(5, -5), (0, 0), (None, 0)], "a bigint, b bigint")
    filled = df.select(F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"))
    got = filled.select(row_sum(["a", "b"]), all_zero(["a", "b"])).collect()
    assert [tuple(r) for r in got] == [(0, 0), (0, 1), (0, 1)]


def test_bucketize_upper_edges_and_null(spark):
    got = values(spark, [3.0, 4.0, 8.0, 9.0, None], "v double",
                 lambda c: bucketize(c, [3.0, 5.0, 8.0]))
    assert got == [0, 1, 2, 3, 3]
    assert values(spark, [2.0, 3.0], "v double", lambda c: bucketize(c, [2.0, 2.0, 3.0])) == [0, 2]


def test_iso_week(spark):
    got = values(spark, [dt.date(2023, 1, 1), dt.date(2024, 12, 30)], "v date", week_of_year)
    assert got == [52, 1]
