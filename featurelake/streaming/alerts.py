"""Alerts for customers whose next monthly snapshot fails to arrive.

Every micro-batch stores one row for each customer who is still expected, with
the latest snapshot date, beside the alerts that it raised. The next one joins
these rows with what has arrived since. An alert is raised once a snapshot of a
later month than the missing one has arrived from any customer. A batch that is
replayed after a stop replaces what it stored before, so a restart neither loses
nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructType

from featurelake.functions import parse_date
from featurelake.plans.lending import DATE, ENTITY
from featurelake.sources.schemas import schema_of
from featurelake.streaming.sinks import GENERATION, read_sink

ALERT_SCHEMA = schema_of(f"{ENTITY} string, missing_month date, last_snapshot_date date")
#: A stored row is an alert if it was raised, and else a customer still expected in that month.
STORED_SCHEMA = (StructType([*ALERT_SCHEMA.fields]).add("raised", BooleanType())
                 .add(GENERATION, LongType()))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    stored = read_sink(spark, path, STORED_SCHEMA)
    return spark.createDataFrame([], STORED_SCHEMA) if stored is None else stored


def expected_and_missed(arrivals: DataFrame, expected: DataFrame) -> DataFrame:
    """Which customers fail to arrive in the month after one they arrived in, and who is still expected.

    ``expected`` holds the latest date of customers who arrived earlier. Arrivals
    of months before the newest of those come too late to count.
    """
    month = F.trunc(DATE, "month")
    newest_before = expected.agg(F.max(DATE)).first()[0]
    if newest_before is not None:
        arrivals = arrivals.where(month >= F.lit(newest_before.replace(day=1)))
    newest = max(filter(None, (newest_before, arrivals.agg(F.max(DATE)).first()[0])), default=None)
    following = F.lead("month").over(Window.partitionBy(ENTITY).orderBy("month"))
    return (arrivals.unionByName(expected).groupBy(ENTITY, month.alias("month"))
            .agg(F.max(DATE).alias("last_snapshot_date"))
            .withColumn("following", following).withColumn("missing_month", F.add_months("month", 1))
            .where("following IS NULL OR following > missing_month")
            .withColumn("raised", F.col("following").isNotNull()
                        | (F.col("missing_month") < F.trunc(F.lit(newest).cast("date"), "month")))
            .select(*ALERT_SCHEMA.fieldNames(), "raised"))


def start_snapshot_alerts(attributes_stream: DataFrame, sink_path: str, checkpoint_path: str,
                          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Add an alert at ``sink_path`` for every month in which a customer drops out.

    The stream delivers month after month, the rows of a month in any order.
    Rows without a valid snapshot date don't count as an arrival. A customer who
    stays away gets one alert, and another one after returning and leaving again.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        expected = (_stored(batch.sparkSession, sink_path)
                    .where((F.col(GENERATION) == batch_id - 1) & ~F.col("raised"))
                    .select(ENTITY, F.col("last_snapshot_date").alias(DATE)))
        (expected_and_missed(batch, expected).write.mode("overwrite").partitionBy("raised")
         .parquet(f"{sink_path}/{GENERATION}={batch_id}"))

    arrivals = attributes_stream.select(ENTITY, parse_date(DATE).alias(DATE)).where(F.col(DATE).isNotNull())
    writer = (arrivals.writeStream.outputMode("append").foreachBatch(store)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_snapshot_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The alerts raised so far (none before the first batch)."""
    return _stored(spark, sink_path).where("raised").select(*ALERT_SCHEMA.fieldNames())
