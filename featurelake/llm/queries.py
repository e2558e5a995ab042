"""The operators of this package applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page or vector, with figures and digests in place of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm import (
    bpe,
    collocations,
    embeddings,
    filter_audit,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    toxicity,
)

#: The rank file of the vocabulary, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_vocabulary() -> bpe.Vocabulary:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document, learned from three quarters of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name one."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(fold("doc_id", 5) != 0))
    return language.predict_language(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many tokens its text has, and digests of the ids and the decoded bytes."""
    vocabulary = default_vocabulary()
    encoded = bpe.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded.drop("text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4,
                                   max_distance=4)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies every embedding has and which of them is kept."""
    return embeddings.near_duplicates(table(spark, tables_dir, "embeddings"), min_cosine=0.93)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words stand in passages seen earlier, and a digest of the others."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = substrings.remove_repeated_passages(docs, window_words=20)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and so on for the sources in the order of their names, NULL last."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(in_order)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place - 1) % 3 + 1)
        .alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = table(spark, tables_dir, "documents")
    plan = mixing.plan_mix(docs, source_weights(docs), share=1.5, max_passes=2)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every source in each of their orders.

    A: short, B: repetitive, C: loud, D: symbols, E: the text of a smaller id.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", digest.alias("digest"),
        filter_audit.text_failures("text").alias("fails")).checkpoint()  # texts are read once
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = filter_audit.repeated_texts(docs, "doc_id", "digest").join(labels, "doc_id", "left")
    failures = {"A": F.col("fails.short"), "B": F.col("fails.repetitive"), "C": F.col("fails.loud"),
                "D": F.col("fails.symbols"), "E": F.col("is_repeat")}
    return filter_audit.audit_filters(marked, failures, F.col("source"),
                                      {"good": F.col("good"), "toxic": F.col("toxic")})


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), default_vocabulary(),
                                  max_tokens=1_024, end_id=2)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"), min_count=30, top=2_000)
