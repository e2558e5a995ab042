"""Frequency-ranked category vocabularies and the index lookup that uses them.

A vocabulary is a DataFrame ``(column_name, label, label_count, label_index)``:
per column, labels ranked by count descending and then by label in binary
(code-point) order, zero-based. NULL is never a label. Indexing maps a
label to its rank and a NULL or unseen label to the column's label count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.tables import melt

VOCABULARY_SCHEMA = "column_name string, label string, label_count bigint, label_index double"

# A column's vocabulary of up to this many labels is broadcast to the join;
# a larger one uses a shuffled join instead.
MAX_BROADCAST_LABELS = 1_000_000

# Up to this many labels in total are named in the ML metadata of index columns;
# beyond it the metadata says how many there are, and the vocabulary names them.
MAX_METADATA_LABELS = 100_000
UNKNOWN_LABEL = "__unknown"


# Vocabularies up to this many labels in total are ranked with one window
# task per column; larger ones with a distributed sort.
MAX_WINDOW_LABELS = 2_000_000


def fit_vocabulary(df: DataFrame, cols: Sequence[str],
                   max_window_labels: int = MAX_WINDOW_LABELS) -> DataFrame:
    """Count labels of ``cols`` in one pass and rank them per column.

    Counting is a partial aggregate, so a dominant label is reduced on the
    map side. The counts are checkpointed and their size checked: up to
    ``max_window_labels`` labels in total, a window per column ranks them
    (one task holds one column's labels); beyond it the ranks come from a
    distributed sort, so no task ever holds a whole vocabulary.
    """
    labels = melt(df, cols, "column_name", "label").where(F.col("label").isNotNull())
    counts = (labels.groupBy("column_name", "label")
              .agg(F.count(F.lit(1)).alias("label_count")).checkpoint(eager=True))
    total = counts.count()
    if total <= max_window_labels:
        w = Window.partitionBy("column_name").orderBy(F.desc("label_count"), F.asc("label"))
        return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))
    return _rank_by_sort(counts)


def _rank_by_sort(counts: DataFrame) -> DataFrame:
    """Zero-based rank per column from a global sort, without a per-column task.

    The sort range-partitions the rows, so partition ``i`` holds only rows
    ordered before those of partition ``i + 1``, and within a partition
    ``monotonically_increasing_id`` counts rows in order. Partition sizes
    (one row per partition) give each partition's offset; a column's first
    global position (one row per column) turns positions into ranks.
    """
    spark = counts.sparkSession
    ordered = (counts.orderBy("column_name", F.desc("label_count"), F.asc("label"))
               .withColumn("__part", F.spark_partition_id())
               .withColumn("__row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    parts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("n"),
                                          F.min("__row").alias("first")).collect()
    offsets, running = [], 0
    for r in sorted(parts, key=lambda r: r["__part"]):
        offsets.append((r["__part"], running, r["first"]))
        running += r["n"]
    offset_df = spark.createDataFrame(offsets, "__part int, offset long, first long")
    positioned = (ordered.join(F.broadcast(offset_df), "__part")
                  .withColumn("__pos", F.col("offset") + F.col("__row") - F.col("first")))
    starts = positioned.groupBy("column_name").agg(F.min("__pos").alias("__start"))
    return (positioned.join(F.broadcast(starts), "column_name")
            .select("column_name", "label", "label_count",
                    (F.col("__pos") - F.col("__start")).cast("double").alias("label_index")))


def vocabulary_sizes(vocabulary: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Number of labels per column (0 for a column without labels)."""
    found = {r["column_name"]: int(r["n"]) for r in
             vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: found.get(c, 0) for c in cols}


def vocabulary_labels(vocabulary: DataFrame, sizes: Mapping[str, int],
                      max_labels: int = MAX_METADATA_LABELS) -> dict[str, list[str] | int]:
    """Labels of each column in index order, or only their number beyond ``max_labels`` in total.

    The sizes are known before anything is collected, so the driver never
    receives an unbounded vocabulary.
    """
    if sum(sizes.values()) > max_labels:
        return dict(sizes)
    labels: dict[str, list[str]] = {c: [] for c in sizes}
    for r in vocabulary.orderBy("column_name", "label_index").collect():
        if r["column_name"] in labels:
            labels[r["column_name"]].append(r["label"])
    return labels


def nominal_metadata(name: str, labels: list[str] | int) -> dict:
    """ML attribute metadata of a nominal index column; the extra index is ``__unknown``.

    With a number in place of the labels the metadata holds how many indexes
    there are, which is all that MLlib needs to treat the column as categorical.
    """
    known = ({"num_vals": labels + 1} if isinstance(labels, int)
             else {"vals": [*labels, UNKNOWN_LABEL]})
    return {"ml_attr": {"type": "nominal", "name": name, **known}}


def index_categories(df: DataFrame, vocabulary: DataFrame, sizes: Mapping[str, int],
                     suffix: str = "_idx",
                     max_broadcast_labels: int = MAX_BROADCAST_LABELS,
                     labels: Mapping[str, list[str] | int] | None = None) -> DataFrame:
    """Add ``<col><suffix>`` for every column in ``sizes``.

    The index is the label's rank as a double; NULL and labels missing from
    the vocabulary get ``sizes[col]``. A column's vocabulary is broadcast when its
    known size is at most ``max_broadcast_labels``, so the wide table is only
    shuffled for columns with large vocabularies. With ``labels`` (from
    ``vocabulary_labels``) each index column carries nominal ML metadata, so
    MLlib treats it as categorical.
    """
    out = df
    for col, size in sizes.items():
        lookup = (vocabulary.where(F.col("column_name") == col)
                  .select(F.col("label").alias(f"__label_{col}"),
                          F.col("label_index").alias(f"__index_{col}")))
        if size <= max_broadcast_labels:
            lookup = F.broadcast(lookup)
        index = F.coalesce(F.col(f"__index_{col}"), F.lit(float(size)))
        if labels is not None:
            index = index.alias(f"{col}{suffix}",
                                metadata=nominal_metadata(f"{col}{suffix}", labels[col]))
        out = (out.join(lookup, F.col(col).cast("string") == F.col(f"__label_{col}"), "left")
               .withColumn(f"{col}{suffix}", index)
               .drop(f"__label_{col}", f"__index_{col}"))
    return out
