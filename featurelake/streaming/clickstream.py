"""Landing clickstream rows from a stream, each distinct row once.

Streaming ``dropDuplicates`` keeps a digest of every row seen so far in the
state store, not the row, so a repeat arriving in any later batch, or after a
restart, is dropped. The Parquet file sink commits each batch's files in its
own log together with the checkpoint, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelake.plans.lending import convert_clickstream


def start_clickstream_landing(click_stream: DataFrame, sink_path: str, checkpoint_path: str,
                              available_now: bool = True,
                              name: str | None = None) -> StreamingQuery:
    """Append the cleaned, never-before-seen clickstream rows to ``sink_path``."""
    rows = convert_clickstream(click_stream)
    digest = F.sha2(F.to_json(F.struct(*rows.columns)), 256)  # leaves NULL fields out by name
    distinct = rows.withColumn("__digest", digest).dropDuplicates(["__digest"]).drop("__digest")
    writer = (distinct.writeStream.outputMode("append")
              .format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed_clickstream(spark: SparkSession, sink_path: str) -> DataFrame:
    """The landed rows; only files committed by the sink's log are read."""
    return spark.read.parquet(sink_path)
