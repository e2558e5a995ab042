"""Table operators: de-duplication, fills, roll-ups, joins, quantiles, vocabularies."""

import math
import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators import (
    ColumnClashError,
    EmptyColumnError,
    approximate_quantiles,
    dedup,
    enrich,
    exact_quantiles,
    fill_defaults,
    fit_vocabulary,
    index_categories,
    latest_versions,
    rollup_snapshots,
    vocabulary_labels,
    vocabulary_sizes,
)


def brute_quantile(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(vals)
    for i, v in enumerate(vals, start=1):
        if i >= p * n:
            return v


def test_fill_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (2.0,)], "x double")
    assert [r.x for r in fill_defaults(df, {"x": 0.0}).collect()] == [0.0, 0.0, 2.0]


def test_dedup_whole_rows_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "k int, v string")
    assert dedup(df).count() == 2


def test_rollup_counts_repeats_and_rejects_text(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("A", None), ("B", None)],
                               "k string, x double")
    out = {r.k: (r.s, r.n) for r in rollup_snapshots(df, ["k"], {"s": ("sum", "x")}, "n").collect()}
    assert out == {"A": (2.0, 3), "B": (None, 1)}
    text = spark.createDataFrame([("A", "9")], "k string, x string")
    with pytest.raises(TypeError):
        rollup_snapshots(text, ["k"], {"m": ("max", "x")})


def test_enrich_multiplies_and_detects_clash(spark):
    spine = spark.createDataFrame([("A", 1)], "k string, d int")
    fin = spark.createDataFrame([("A", 1, 1.0), ("A", 1, 2.0)], "k string, d int, f double")
    click = spark.createDataFrame([("A", 1, 7), ("A", 1, 8), ("A", 1, 9)], "k string, d int, c int")
    assert enrich(enrich(spine, fin, ["k", "d"]), click, ["k", "d"]).count() == 6
    with pytest.raises(ColumnClashError):
        enrich(spine.withColumn("f", F.lit(0)), fin, ["k", "d"])


def test_quantiles_observed_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert exact_quantiles(df, {"x": [0.5]})["x"] == [2.0]
    nan = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (float("nan"),),
                                 (float("nan"),), (None,)], "x double")
    assert exact_quantiles(nan, {"x": [0.5]})["x"] == [1.0]
    assert approximate_quantiles(nan, {"x": [0.5]})["x"] == [1.0]
    ten = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    assert exact_quantiles(ten, {"x": [0.9]})["x"] == [9.0]


def test_exact_quantiles_bracketed_path_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up values: a heavy repeated value plus many distinct ones and some NULLs.
    vals = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 1500 + [None] * 10
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    probs = [0.1, 0.25, 0.5, 0.9, 0.999]
    small = exact_quantiles(df, {"x": probs})["x"]
    bracketed = exact_quantiles(df, {"x": probs}, max_distinct=50, accuracy=200)["x"]
    expected = [brute_quantile(vals, p) for p in probs]
    assert small == expected
    assert bracketed == expected


def test_approximate_quantiles_within_rank_bound(spark):
    rng = random.Random(3)
    vals = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    got = approximate_quantiles(df, {"x": [0.25, 0.5, 0.9]})["x"]
    ordered = sorted(vals)
    n = len(vals)
    for p, v in zip([0.25, 0.5, 0.9], got):
        rank = ordered.index(v) + 1
        assert math.floor((p - 0.001) * n) <= rank <= math.ceil((p + 0.001) * n)


def test_empty_column_names_it(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "Age double")
    with pytest.raises(EmptyColumnError, match="Age"):
        exact_quantiles(df, {"Age": [0.5]})
    with pytest.raises(EmptyColumnError, match="Age"):
        approximate_quantiles(df, {"Age": [0.5]})


def test_vocabulary_ranks_and_unseen(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", "Z", None]], "x string")
    vocab = fit_vocabulary(df, ["x"])
    ranks = {r.label: r.label_index for r in vocab.collect()}
    assert ranks == {"a": 0.0, "b": 1.0, "Z": 2.0, "c": 3.0}
    sizes = vocabulary_sizes(vocab, ["x"])
    probe = spark.createDataFrame([("a",), (None,), ("new",)], "x string")
    got = [r.x_idx for r in index_categories(probe, vocab, sizes).collect()]
    assert sorted(got) == [0.0, 4.0, 4.0]
    nulls = spark.createDataFrame([(None,), (None,)], "x string")
    v2 = fit_vocabulary(nulls, ["x"])
    out = index_categories(nulls, v2, vocabulary_sizes(v2, ["x"]))
    assert [r.x_idx for r in out.collect()] == [0.0, 0.0]
    shuffled = index_categories(probe, vocab, sizes, max_broadcast_labels=0)
    assert sorted(r.x_idx for r in shuffled.collect()) == [0.0, 4.0, 4.0]


def test_index_columns_carry_nominal_metadata(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", None]], "x string")
    vocab = fit_vocabulary(df, ["x"])
    sizes = vocabulary_sizes(vocab, ["x"])

    labels = vocabulary_labels(vocab, sizes)
    assert labels == {"x": ["b", "a"]}
    out = index_categories(df, vocab, sizes, labels=labels)
    meta = out.schema["x_idx"].metadata
    assert meta == {"ml_attr": {"type": "nominal", "name": "x_idx", "vals": ["b", "a", "__unknown"]}}
    assert vocabulary_labels(vocab, sizes, max_labels=1) == {"x": 2}


def test_sorted_ranking_matches_window_ranking(spark):
    rng = random.Random(11)
    # Made-up labels with many ties in count, in two columns.
    rows = [(f"L{rng.randint(0, 300)}", f"M{rng.randint(0, 40)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(6)
    window = {(r.column_name, r.label): (r.label_count, r.label_index)
              for r in fit_vocabulary(df, ["a", "b"]).collect()}
    sorted_ = {(r.column_name, r.label): (r.label_count, r.label_index)
               for r in fit_vocabulary(df, ["a", "b"], max_window_labels=10).collect()}
    assert window == sorted_
    for col in ("a", "b"):
        ranks = sorted(v[1] for k, v in window.items() if k[0] == col)
        assert ranks == [float(i) for i in range(len(ranks))]


def test_median_counts_sentinels_unless_excluded(spark):
    ages = spark.createDataFrame([(-1,), (-1,), (-1,), (30,), (40,)], "Age int")
    assert exact_quantiles(ages, {"Age": [0.5]})["Age"] == [-1.0]
    assert exact_quantiles(ages.where("Age >= 0"), {"Age": [0.5]})["Age"] == [30.0]
    assert approximate_quantiles(ages, {"Age": [0.5]})["Age"] == [-1.0]


def test_large_vocabularies_keep_nominal_metadata(spark):
    rows = spark.range(100_001).select(F.concat(F.lit("l"), "id").alias("x"))
    vocabulary = fit_vocabulary(rows, ["x"])
    sizes = vocabulary_sizes(vocabulary, ["x"])
    out = index_categories(rows, vocabulary, sizes, labels=vocabulary_labels(vocabulary, sizes))
    assert out.schema["x_idx"].metadata == {
        "ml_attr": {"type": "nominal", "name": "x_idx", "num_vals": 100_002}}


def test_latest_versions_keep_ties_and_drop_null_keys(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "tied"), ("b", None, "undated"),
            ("b", 1, "only"), (None, 5, "no key")]
    df = spark.createDataFrame(rows, "k string, version int, v string")
    assert {r.v for r in latest_versions(df, ["k"], "version").collect()} == {"new", "tied", "only"}
    assert latest_versions(df.where("false"), ["k"], "version").count() == 0
