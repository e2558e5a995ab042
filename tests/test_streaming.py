"""Streaming roll-ups and landing end equal to the batch results, across a restart.

The ledger and click rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from featurelake.plans.lending import clean_clickstream
from featurelake.sources.schemas import CLICKSTREAM_SCHEMA
from featurelake.streaming import (
    read_landed_clickstream,
    start_clickstream_landing,
)


def _ledger_rows():
    t0 = dt.datetime(2023, 1, 2)
    rows = []
    for i in range(40):
        day = dt.date(2023, 1 + i % 6, 1 if i % 3 else 15)
        cust = "CUS_0xhot" if i % 2 else f"CUS_0x{i % 5}"
        overdue = None if i % 11 == 0 else float(i * 10)
        rows.append((f"LN_{i % 7}", cust, day.isoformat(), 10, i % 10, 1000.0, 100.0, 50.0,
                     overdue, float(9000 - i), day.isoformat(), t0 + dt.timedelta(days=i)))
    rows.append(rows[3])                                   # an exact repeat
    late = list(rows[5])
    late[10], late[11] = "2022-12-01", t0 + dt.timedelta(days=90)   # late, earlier date
    rows.append(tuple(late))
    bad = list(rows[6])
    bad[10] = "2023-1-1"                                   # a date that does not parse
    rows.append(tuple(bad))
    return rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(spark, df, folder, parts):
    for i in range(parts):
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def test_clickstream_landing_keeps_each_row_once(spark, tmp_path):
    base = [("CUS_0xa", *([1] * 20), "2023-01-01"), ("CUS_0xa", *([2] * 20), "2023-01-01"),
            ("CUS_0xb", *([None] * 20), "2023-02-01"), ("CUS_0xc", *([0] * 20), "01/01/2023")]
    rows = base + base + [base[2]]
    clicks = spark.createDataFrame(rows, CLICKSTREAM_SCHEMA)
    incoming = str(tmp_path / "in")
    for chunk in (rows[:3], rows[3:6], rows[6:]):
        spark.createDataFrame(chunk, CLICKSTREAM_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(CLICKSTREAM_SCHEMA).parquet(incoming)
        start_clickstream_landing(stream, str(tmp_path / "sink"), str(tmp_path / "ck")).awaitTermination()
    landed = read_landed_clickstream(spark, str(tmp_path / "sink"))
    _same(landed, clean_clickstream(clicks))
    assert landed.count() == 4
