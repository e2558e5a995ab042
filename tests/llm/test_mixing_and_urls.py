"""Source mixing and dated URL lists over small made-up tables."""

import datetime as dt

from featurelake.llm import mixing, url_filter


def test_targets_stop_at_room_and_go_to_the_rest(spark):
    rows = [("a", 100, 5.0), ("b", 1_000, 2.0), ("c", 1_000, 1.0), ("d", 0, 5.0)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sources, 1.0, 2).collect()}
    assert found["a"] == 200 and found["d"] == 0
    assert abs(found["b"] - 1_900 * 2 / 3) < 1e-6 and abs(found["c"] - 1_900 / 3) < 1e-6


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([("a", 61), ("b", 30), ("c", 1)], "source string, quota int")
    shards = mixing.split_quotas(quotas, 2, 1).toPandas()
    assert shards.groupby("source").quota.sum().to_dict() == {"a": 61, "b": 30, "c": 1}
    assert shards.groupby("shard").quota.sum().tolist() == [23] * 4


def test_mix_takes_whole_documents_near_targets(spark):
    rows = [(i, None if i % 50 == 7 else "w " * (1 + i * 37 % 90), [None, "a", "b", "c"][i % 4], "x")
            for i in range(800)] + [(5_000, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weights = spark.createDataFrame([(None, 1.0), ("a", 5.0), ("b", 2.0), ("c", 1.0), ("empty", 1.0)],
                                    "source string, weight double")
    plan = mixing.plan_mix(docs, weights, share=1.5, block_docs=16)
    table = plan.toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    assert len(table) == len(rows) and table.shards.map(len).max() <= 2
    table["taken"] = table["size"] * table.shards.map(len)
    by_source = table.groupby(table.source.fillna("none")).agg(
        taken=("taken", "sum"), target=("target", "max"), size=("size", "sum"))
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1e-6
    assert (abs(by_source.taken - by_source.target) <= 90 / 2).all()  # half of the longest document
    mixed = mixing.draw_mix(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == table.shards.map(len).sum()
    again = mixing.plan_mix(docs.repartition(5), weights, share=1.5, block_docs=16)
    assert {r.doc_id: r.shards for r in again.collect()} == dict(zip(table.doc_id, table.shards.map(list)))
    assert mixing.plan_mix(docs.where("false"), weights).count() == 0


def test_captures_are_judged_as_of_their_fetch_time(spark):
    day = lambda k: dt.datetime(2024, 1, k)
    entries = spark.createDataFrame(
        [("bad.example", day(5), True), ("bad.example", day(10), False), ("a.example/x", day(1), True),
         ("always.example", None, True), (None, day(1), True), ("bad.example", day(5), True)],
        "pattern string, changed_at timestamp, listed boolean")
    cases = [("http://www.BAD.example/p", 4, None), ("http://www.BAD.example/p", 5, "bad.example"),
             ("https://u:p@bad.example.:80?q", 9, "bad.example"), ("http://bad.example/", 10, None),
             ("http://notbad.example/", 7, None), ("http://a.example/x/y#z", 2, "a.example/x"),
             ("http://a.example/xy", 2, None), ("http://always.example", 1, "always.example"),
             ("no url", 6, None), (None, 6, None), ("", 6, None), ("http://bad.example/", None, None)]
    captures = spark.createDataFrame([(i, u, k and day(k), "old") for i, (u, k, _) in enumerate(cases * 2)],
                                     "page_id long, url string, fetched_at timestamp, blocked string")
    found = url_filter.filter_urls(captures, entries).orderBy("page_id").collect()
    assert [r.blocked_by for r in found] == [c[2] for c in cases * 2]
    assert all(r.blocked == (r.blocked_by is not None) for r in found)
    assert not any(r.blocked for r in url_filter.filter_urls(captures, entries.where("false")).collect())


def test_listed_folders_keep_their_case(spark):
    day = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([("A.Example/Docs", day, True), ("B.example", day, True)],
                                    "pattern string, changed_at timestamp, listed boolean")
    cases = {"http://a.example/Docs/x": "a.example/Docs", "http://a.example/docs/x": None,
             "http://b.Example/Docs": "b.example"}
    captures = spark.createDataFrame([(u, day) for u in cases], "url string, fetched_at timestamp")
    found = url_filter.filter_urls(captures, entries).collect()
    assert {r.url: r.blocked_by for r in found} == cases
