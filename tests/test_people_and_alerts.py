"""Linked registrations, components and alerts for absent customers, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from featurelake.operators.components import connected_components
from featurelake.plans.people import link_people
from featurelake.streaming.alerts import read_snapshot_alerts, start_snapshot_alerts


@pytest.mark.parametrize("hub_links", [1_000_000, 6])
def test_components_with_hubs_and_chains(spark, hub_links):
    links = ([(f"h{k:03}", "a") for k in range(60)] + [("z", f"h{k:03}") for k in range(0, 60, 2)]
             + [(f"m{k:02}", f"m{k + 1:02}") for k in range(30)] + [("q", "q"), ("m03", "m02")])
    found = connected_components(spark.createDataFrame(links, "a string, b string"), hub_links=hub_links)
    expected = {f"h{k:03}": "a" for k in range(60)} | {"a": "a", "z": "a"} | {f"m{k:02}": "m00" for k in range(31)}
    assert {r.node: r.component for r in found.collect()} == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_linked_people_match_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(2)  # made-up names and numbers
    names = ["ab", "b", "a", "anna", "nana", "annabel", "anabel l", "maria stone", "mario stne", "maria  ston", "x" * 30]
    numbers = ["111-22-3333", "111-22-3334", "111-23-3334", "911-22-3333", "#F%$D@*&8", None, "111-22-33333"]
    rows = [(f"C{int(random.integers(0, 70))}", " " * (k % 2) + str(random.choice(names)).title(),
             f"{int(random.integers(100, 106))}-22-{int(random.integers(3330, 3336))}") for k in range(55)]
    rows += [(f"D{k}", name, number) for k, (name, number) in enumerate(
        [(n, s) for n in (None, "", "  ", "Zed") for s in numbers])]
    usable = [(i, n.strip(" ").lower(), s) for i, n, s in rows
              if n and n.strip(" ") and s and len(s) == 11 and s[3] == s[6] == "-"]
    near = [(i, j) for i, n, s in usable for j, m, t in usable
            if (s == t and edits(n, m) <= 2) or (n == m and sum(a != b for a, b in zip(s, t)) == 1)]
    group, before = {i: i for i, _, _ in rows}, None
    while group != before:
        before = dict(group)
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    sizes = {p: list(group.values()).count(p) for p in group.values()}
    found = link_people(spark.createDataFrame(rows, "Customer_ID string, Name string, SSN string")).collect()
    assert {r.Customer_ID: (r.person_id, r.linked_ids) for r in found} == {i: (p, sizes[p]) for i, p in group.items()}
    assert max(sizes.values()) > 2 and len(found) == len(group)


def test_each_absence_raises_one_alert_across_restarts(spark, tmp_path):
    schema = "Customer_ID string, snapshot_date string"
    deliveries = [
        [("stays", "2024-01-05"), ("leaves", "2024-01-09"), ("leaves", "2024-01-31"), ("returns", "2024-01-02")],
        [("stays", "2024-02-05"), ("stays", "2024-02-05"), ("leaves", "not a date")],
        [("stays", "2024-03-01")],
        [("stays", "2024-04-01"), ("returns", "2024-04-08")],
        [("stays", "2024-05-01")],
        [("stays", "2024-06-01"), ("late", "2024-05-20")]]
    found = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        start_snapshot_alerts(stream, f"{tmp_path}/alerts", f"{tmp_path}/state").awaitTermination()
        found.append(read_snapshot_alerts(spark, f"{tmp_path}/alerts").count())
    d = dt.date
    assert sorted(map(tuple, read_snapshot_alerts(spark, f"{tmp_path}/alerts").collect())) == [
        ("leaves", d(2024, 2, 1), d(2024, 1, 31)), ("returns", d(2024, 2, 1), d(2024, 1, 2)),
        ("returns", d(2024, 5, 1), d(2024, 4, 8))]
    assert found == [0, 0, 2, 2, 2, 3]


def test_alerts_keep_no_state_of_single_customers_in_spark(spark, tmp_path):
    schema = "Customer_ID string, snapshot_date string"
    rows = [(f"C{k}", f"2024-0{m}-01") for k in range(40) for m in (1, 2, 3) if m == 1 or k % m]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in")
    stream = start_snapshot_alerts(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"),
                                   f"{tmp_path}/alerts", f"{tmp_path}/state")
    stream.awaitTermination()
    assert not any(p["stateOperators"] for p in stream.recentProgress)
    assert read_snapshot_alerts(spark, f"{tmp_path}/alerts").count() == 20
