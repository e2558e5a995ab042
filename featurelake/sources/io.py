"""Reading and writing stored layers.

Only this module touches paths. Writes always replace what is there
(``overwrite``), so rerunning a job never appends. Spark's file commit
protocol stages task output and publishes it at job commit, so a stopped
write leaves no visible partial files; the next overwrite clears the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = False, as_text: bool = False) -> DataFrame:
    """Read comma-separated text with a header row.

    With ``schema`` the file is read once and typed as declared. Without it
    Spark infers types, which costs a second full pass. ``as_text`` keeps every
    cell as delivered, under whatever columns the header names. An empty unquoted
    field is NULL and a quoted empty field is empty text; values are not
    trimmed. Files are split across tasks; ``multi_line=True`` allows quoted
    values that span lines, at the price of reading each file in one task.
    """
    reader = (spark.read.option("header", True)
              .option("mode", "PERMISSIVE")
              .option("multiLine", multi_line)
              .option("escape", '"')
              .option("nullValue", None)
              .option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        reader = reader.option("inferSchema", not as_text)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a stored Parquet layer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str | Sequence[str],
                      dynamic: bool = False) -> None:
    """Replace the Parquet table at ``path``, one directory per partition value.

    Rows are rebalanced by the partition columns first, so each directory
    gets a few evenly sized files instead of one file per task and value,
    and adaptive execution splits a large partition over several tasks
    rather than funnelling it through one. With ``dynamic=True`` only the
    partitions present in ``df`` are replaced. NULL values land in Hive's
    default partition.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     where: Column | None = None) -> DataFrame:
    """Read a partitioned table back with its columns in ``schema`` order.

    Spark lists partition columns last; the declared schema restores the
    original order and types. A filter on a partition column in ``where``
    becomes a partition filter, so other directories are never listed or read.
    """
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*schema.fieldNames())


def date_between(col: str, start: str, end: str) -> Column:
    """Inclusive date range predicate on ``col``."""
    return (F.col(col) >= F.lit(start).cast("date")) & (F.col(col) <= F.lit(end).cast("date"))
