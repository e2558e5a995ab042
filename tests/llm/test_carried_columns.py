"""Columns of the caller come back unchanged, whatever their names; odd labels and URLs do no harm."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from featurelake.llm import bpe, language, quality, substrings, toxicity, url_filter

NAMES = ["_id", "_text", "_row", "_digest", "_url", "_time", "_language", "row", "row_key", "url", "time", "by",
         "found", "_cut", "_known", "a.b", "pattern", "Score"]


@pytest.fixture(scope="module")
def docs(spark):
    text = "the same words stand here again and again " * 6
    rows = [(i, f"{text} {i}", dt.datetime(2024, 1, 1), "http://a.example/x", *(f"{n}{i}" for n in NAMES[:-3]),
             f"c{i}", f"d{i}", f"e{i}") for i in range(4)]
    names = ", ".join(f"`{n}` string" for n in NAMES)
    return spark.createDataFrame(rows, f"doc_id long, text string, seen timestamp, page string, {names}")


def same_columns(before, after, but=()):
    kept = [f"`{c}`" for c in before.columns if c not in but]
    assert [c for c in after.columns if c in before.columns] == before.columns
    assert sorted(before.select(kept).collect()) == sorted(after.select(kept).collect())


def test_operators_leave_other_columns_alone(spark, docs):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    same_columns(docs, bpe.encode(docs, vocabulary, chunk_chars=100, overlap_chars=20))
    same_columns(docs, substrings.remove_repeated_passages(docs), but=["text"])
    model = language.fit_languages(docs.withColumn("lang", F.lit("en")))
    same_columns(docs, language.predict_language(docs, model), but=["Score"])
    entries = spark.createDataFrame([("a.example", None, True)], "pattern string, changed_at timestamp, listed boolean")
    blocked = url_filter.filter_urls(docs, entries, url_col="page", time_col="seen")
    same_columns(docs, blocked)
    assert blocked.where("blocked").count() == 4


def test_labels_other_than_none_or_one_are_left_out(spark):
    texts = ["vile trash", "kind words", "vile", "kind"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [(i, (1, 0, 1, 0)[i % 4]) for i in range(40)]
    fit = lambda rows: toxicity.fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
    odd = fit([*labels[:36], (36, 7), (37, -1), (38, None)])
    assert (odd.weights == fit(labels[:36]).weights).all()


def plain_blocks(url, when, entries):
    """The longest pattern listed then whose host or folder holds the URL."""
    host, _, path = url.split("//")[1].partition("/")
    state = {}
    for pattern, at, listed in sorted(entries, key=lambda e: e[1]):
        if at <= when:
            state[pattern.strip("/")] = listed
    covers = [p for p, listed in state.items() if listed and (
        (f"{host}/{path}/".startswith(f"{p}/")) if "/" in p else f".{host}".endswith(f".{p}"))]
    return min(covers, key=lambda p: (-len(p), p), default=None)


def test_url_lists_match_a_plain_walk(spark):
    day = lambda k: dt.datetime(2024, 1, 1 + k)
    entries = [(p, day((7 * i + j) % 20), j != 1) for i, p in enumerate(
        ["b.example/x/", "b.example", "b.example/x/y", "example", "a.b.example/x", "c.test/"]) for j in range(3)]
    urls = [f"http://{h}/{p}" for h in ("b.example", "a.b.example", "c.test", "d.test")
            for p in ("", "x", "x/y", "x/y/z", "xy")]
    cases = [(u, day(k)) for u in urls for k in range(0, 25, 3)]
    found = url_filter.filter_urls(
        spark.createDataFrame(cases, "url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, changed_at timestamp, listed boolean")).collect()
    assert {(r.url, r.fetched_at): r.blocked_by for r in found} == {
        case: plain_blocks(*case, entries) for case in cases}


def test_a_url_with_many_folders_costs_little(spark):
    entries = spark.createDataFrame([("a.example/x/x", None, True)], "pattern string, changed_at timestamp, listed boolean")
    long = spark.createDataFrame([("http://a.example/" + "x/" * 20_000, dt.datetime(2024, 1, 1))],
                                 "url string, fetched_at timestamp")
    assert url_filter.filter_urls(long, entries).first().blocked_by == "a.example/x/x"
    began = time.monotonic()
    url_filter.filter_urls(long, entries).first()
    assert time.monotonic() - began < 20  # the square of the folders took far longer
