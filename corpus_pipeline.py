"""Turn a table of documents into token ids for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it kept. Its
result is stored before the next stage reads it, so a lost executor or a stopped
run costs no more than the stage at hand. The first stage gives every row a
``row_key`` (in place of a column of that name), by which the others tell rows
apart: ids may be missing or repeated. All other columns of the documents stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import bpe, mixing, simhash, substrings, toxicity
from featurelake.llm.columns import packed, unpacked
from featurelake.llm.queries import default_vocabulary, source_weights, table
from featurelake.sources.storage import fresh_location

TOXIC_FROM = 0.3


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, distinct and in the order of ids; rows without an id come last.

    Store the result before using the keys: they may differ when computed again.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col("row_key")]
    return (docs.withColumn("row_key", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("row_key", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones doesn't find toxic, with row keys."""
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    keyed = with_row_keys(docs)
    scored = toxicity.score_toxicity(keyed.select(packed(keyed.columns).alias("row"), "text"), model)
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = simhash.near_duplicates(docs, id_col="row_key", shingle_words=4, max_distance=4)
    copies = groups.where("row_key != component_id").select("row_key")
    return docs.join(copies, "row_key", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand earlier; documents that are nothing else go."""
    # Texts travel beside the packed columns, not in them as well.
    others = [c for c in docs.columns if c not in ("text", "row_key")]
    rows = docs.select(packed(others).alias("row"), "row_key", "text")
    cut = substrings.remove_repeated_passages(rows, window_words=20, id_col="row_key")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.where("n_removed = 0 OR n_removed < n_words").select(
        unpacked(docs.columns, "row", {"text": F.col("text"), "row_key": F.col("row_key"), "n_chars": length}))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources come near their weights, some twice and some not at all."""
    plan = mixing.plan_mix(docs, source_weights(docs), share=1.5, max_passes=2, id_col="row_key")
    return mixing.draw_mix(docs, plan, id_col="row_key")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    vocabulary = default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"),
                          "token_ids", (F.col("decoded") == text).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
