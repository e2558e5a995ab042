"""Properties: cast rules against a plain statement of them, and exact
quantiles that do not depend on how rows are partitioned."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelake.functions import to_double, to_int
from featurelake.operators import exact_quantiles

INT_RULE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*")
DOUBLE_RULE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def int_rule(text):
    if text is None or not INT_RULE.fullmatch(text):
        return None
    value = math.trunc(float(text))
    return value if -2**31 <= value < 2**31 else None


def double_rule(text):
    if text is None or not DOUBLE_RULE.fullmatch(text):
        return None
    return float(text)


texts = st.one_of(
    st.none(),
    st.from_regex(r"[ ]?[+-]?[0-9]{0,12}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,3})?_?[ ]?", fullmatch=True),
    st.sampled_from(["_", "__10000__", "NaN", "Infinity", "1_000", "", ".", "34_", "0x10", "1d"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_casts_follow_the_stated_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(to_int("v").alias("i"), to_double("v").alias("d")).collect()
    assert [r.i for r in got] == [int_rule(v) for v in values]
    assert [r.d for r in got] == [double_rule(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=200),
       st.integers(1, 9))
def test_exact_quantiles_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    present = sorted(v for v in values if v is not None)
    if not present:
        return
    probs = [0.1, 0.25, 0.5, 0.9]
    one = exact_quantiles(df.coalesce(1), {"x": probs})["x"]
    many = exact_quantiles(df.repartition(parts, F.rand(7)), {"x": probs})["x"]
    expected = [next(v for i, v in enumerate(present, 1) if i >= p * len(present)) for p in probs]
    assert one == many == [float(v) for v in expected]
