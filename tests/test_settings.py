"""Jobs over wide tables: their settings end with them, and their tasks don't grow with the tables."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from featurelake.plans.jobs import clean_and_join
from featurelake.sources.schemas import SOURCE_SCHEMAS
from featurelake.sources.settings import WIDE_TABLE_SETTINGS, wide_table_settings

LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def session(spark, **settings):
    names = {name: "spark.sql." + name.replace("__", ".") for name in settings}
    before = {name: spark.conf.get(names[name], None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(names[name], value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(names[name])
            else:
                spark.conf.set(names[name], value)


def rows_of(spark, source, n):
    """Made-up rows of a source, one for each of ``n`` customers."""
    known = {"Customer_ID": F.concat(F.lit("C"), "id"), "snapshot_date": F.lit("2024-01-01")}
    return spark.range(n).select(*(
        known.get(f.name, F.lit(None) if f.dataType.typeName() == "timestamp" else F.col("id"))
        .cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[source]))


def test_settings_end_with_the_job_and_leave_the_users_own(spark):
    assert all(spark.conf.get(key, None) is None for key in WIDE_TABLE_SETTINGS)
    with session(spark, codegen__hugeMethodLimit="5000"):
        with wide_table_settings(spark):
            assert spark.conf.get(LIMIT) == "5000"
        assert spark.conf.get(LIMIT) == "5000"
    assert all(spark.conf.get(key, None) is None for key in WIDE_TABLE_SETTINGS)


def test_silver_is_written_by_more_tasks_than_few_shuffle_partitions(spark, tmp_path):
    paths = {source: str(tmp_path / source) for source in SOURCE_SCHEMAS}
    for source, path in paths.items():
        rows_of(spark, source, 2000).write.parquet(path)
    silver = str(tmp_path / "silver")
    with session(spark, shuffle__partitions="1", autoBroadcastJoinThreshold="-1",
                 adaptive__advisoryPartitionSizeInBytes="20k",
                 adaptive__coalescePartitions__minPartitionSize="1k"):
        clean_and_join(spark, paths, silver)
    stored = spark.read.parquet(silver)
    assert stored.count() == 2000
    assert len(stored.inputFiles()) > 4
