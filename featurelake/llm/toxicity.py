"""Toxicity scores from a linear model over character n-grams.

The features are which hashed n-grams a text holds, each scaled by its naive
Bayes log-count ratio: how much likelier toxic texts hold it than others. A
logistic regression over the scaled features is then trained on labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.ngrams import hashed_ngrams
from featurelake.llm.sampling import bounded_sample, texts_of


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (most are 0) and a bias."""

    weights: np.ndarray
    bias: float
    orders: tuple[int, ...]
    bits: int


def held_buckets(text: str, orders: Sequence[int], bits: int, of: np.ndarray) -> np.ndarray:
    """The distinct buckets among ``of`` (a mask) that the whole text has n-grams in."""
    found = [b[of[b]] for b in hashed_ngrams(text, orders, bits)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int,
                     smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of how much likelier a toxic text holds it than a clean one."""
    return (np.log((toxic + smoothing) / (n_toxic + 2 * smoothing))
            - np.log((clean + smoothing) / (n_clean + 2 * smoothing)))


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
                 penalty: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression over sparse 0/1 rows times ``scale``, by accelerated gradient steps."""
    n = len(rows)
    columns = np.concatenate(rows).astype(np.int64)
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    values = scale[columns]
    weights = np.zeros(len(scale))
    mean = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    bias = float(np.log(mean / (1 - mean)))
    norms = np.bincount(owner, values**2, n)
    rate = 4 / (norms.mean() + 1 + 4 * penalty / n)
    ahead, ahead_bias, momentum = weights.copy(), bias, 1.0
    for _ in range(steps):
        margin = np.bincount(owner, values * ahead[columns], n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        slope = np.bincount(columns, values * error[owner], len(scale)) + penalty * ahead / n
        stepped, stepped_bias = ahead - rate * slope, ahead_bias - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead = stepped + pull * (stepped - weights)
        ahead_bias = stepped_bias + pull * (stepped_bias - bias)
        weights, bias, momentum = stepped, stepped_bias, following
    return weights * scale, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 orders: Sequence[int] = (5, 6), bits: int = 20, sample_rows: int = 12_000,
                 least_z: float = 4.0, max_features: int = 30_000,
                 penalty: float = 1.0) -> ToxicityModel:
    """Train on the texts of at most ``sample_rows`` labelled documents.

    Spark counts how many toxic and clean texts hold each n-gram and keeps the
    ``max_features`` that tell them apart best (a two-proportion z of
    ``least_z`` or more). The driver gets those and, per sampled text, which of
    them it holds, and fits the regression. Only labels 0 and 1
    are used. Without both labels the model gives every text the same score.
    """
    orders = tuple(orders)
    picked = bounded_sample(labels.where(F.col(label_col).isin(0, 1))
                            .select(id_col, F.col(label_col).cast("int").alias("label")),
                            id_col, sample_rows)
    texts = (texts_of(docs, picked, id_col, text_col)
             .select("label", F.col(text_col).alias("text")))
    everything = np.ones(1 << bits, bool)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 1 << bits), np.int32)
        rows = np.zeros(2, np.int64)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                held[label, held_buckets(text, orders, bits, everything)] += 1
                rows[label] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield pd.DataFrame({"bucket": np.append(used, -1),
                            "clean": np.append(held[0, used], rows[0]),
                            "toxic": np.append(held[1, used], rows[1])})

    counted = (texts.mapInPandas(count, "bucket int, clean long, toxic long")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counted = counted.checkpoint()
    n_clean, n_toxic = counted.where("bucket = -1").select("clean", "toxic").first() or (0, 0)
    blank = ToxicityModel(np.zeros(1 << bits, np.float32),
                          float(np.log((n_toxic + 0.5) / (n_clean + 0.5))), orders, bits)
    if not n_clean or not n_toxic:
        return blank
    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    gap = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean)
    z = gap / F.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic) + 1e-12)
    telling = (counted.where("bucket >= 0").withColumn("z", z).where(F.col("z") >= least_z)
               .orderBy(F.desc("z"), "bucket").limit(max_features).toPandas())
    if telling.empty:
        return blank
    ratios = np.zeros(1 << bits)
    ratios[telling["bucket"]] = log_count_ratios(
        telling["toxic"].to_numpy(), telling["clean"].to_numpy(), n_toxic, n_clean)
    kept = docs.sparkSession.sparkContext.broadcast(ratios != 0)

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [held_buckets(t, orders, bits, kept.value).astype(np.int32).tobytes()
                     for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "held": found})

    rows = texts.mapInPandas(select, "label int, held binary").toPandas().sort_values("held")
    weights, bias = fit_logistic([np.frombuffer(b, np.int32) for b in rows["held"]],
                                 rows["label"].to_numpy(np.float64), ratios, penalty)
    return ToxicityModel(weights.astype(np.float32), bias, orders, bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add to every row the probability (0 to 1) that its whole text is toxic.

    NULL and empty texts hold no n-gram and get the score of the bias alone.
    A column of the same name is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        weighty = m.weights != 0
        for texts in batches:
            margins = [m.bias + m.weights[held_buckets(t or "", m.orders, m.bits, weighty)].sum()
                       for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))), dtype="float64")

    return docs.withColumn(score_col, score(text_col))
