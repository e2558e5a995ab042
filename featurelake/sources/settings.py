"""Session settings that suit wide tables, in force only while a job runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
WIDE_TABLE_SETTINGS = {
    # The JVM never compiles longer methods. Spark's one method for a stage of wide rows
    # often is longer and would be interpreted, which takes several times as long.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # Shuffles start with so many partitions, of which adaptive execution joins small ones.
    # So the share of a task doesn't grow with the tables where few partitions are configured.
    PARTITIONS: 400,
}


@contextmanager
def wide_table_settings(spark: SparkSession) -> Iterator[None]:
    """Run the jobs inside with settings for wide tables; what the session has set itself stays.

    Results don't depend on them. Streams started inside keep them.
    """
    added = {key: value for key, value in WIDE_TABLE_SETTINGS.items() if spark.conf.get(key, None) is None}
    if int(spark.conf.get("spark.sql.shuffle.partitions")) >= WIDE_TABLE_SETTINGS[PARTITIONS]:
        added.pop(PARTITIONS, None)
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)
