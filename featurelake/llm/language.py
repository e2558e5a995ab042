"""Language identification with naive Bayes over hashed character n-grams.

A multinomial model: every n-gram of a text adds its log-probability under
each language. N-grams fall into a fixed number of buckets, so the matrix of
log-probabilities has a size known in advance and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.columns import packed, unpacked
from featurelake.llm.ngrams import hashed_ngrams
from featurelake.llm.sampling import bounded_sample, texts_of

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, language]``, a prior per language and what the n-grams are."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray
    orders: tuple[int, ...]
    bits: int


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", orders: Sequence[int] = (1, 2, 3), bits: int = 16,
                  sample_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over at most ``sample_rows`` labelled documents.

    Rows with a NULL language are not used. Tasks count their own documents and
    Spark adds the counts, so what reaches the driver is one number per language
    and bucket. Without a labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    picked = bounded_sample(labelled.select(id_col, F.col(lang_col).alias("language")),
                            id_col, sample_rows)
    orders = tuple(orders)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["language"], batch["text"]):
                into = totals.setdefault(lang, np.zeros(1 << bits, np.int64))
                rows[lang] = rows.get(lang, 0) + 1
                for buckets in hashed_ngrams(text, orders, bits):
                    np.add.at(into, buckets, 1)
        for lang, into in totals.items():
            used = np.flatnonzero(into)
            yield pd.DataFrame({"language": lang, "bucket": np.append(used, -1),
                                "n": np.append(into[used], rows[lang])})

    counted = (texts_of(docs, picked, id_col, text_col)
               .select("language", F.col(text_col).alias("text"))
               .mapInPandas(count, "language string, bucket int, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    grams = np.zeros((1 << bits, len(languages)))
    rows = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own = counted[counted["language"] == lang]
        is_total = own["bucket"] == -1
        rows[k] = own.loc[is_total, "n"].sum()
        grams[own.loc[~is_total, "bucket"], k] = own.loc[~is_total, "n"]
    grams += smoothing
    log_prob = np.log(grams / grams.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, np.log(rows / max(rows.sum(), 1)), log_prob, orders, bits)


def most_likely(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a whole text and its posterior probability."""
    if not model.languages or text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = model.log_prior.copy()
    for buckets in hashed_ngrams(text, model.orders, model.bits):
        total += model.log_prob[buckets].sum(axis=0, dtype=np.float64)
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every row.

    A text that is NULL or has no letter gets ``und`` and 0. Columns of the
    same names are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([most_likely(t, shared.value) for t in texts],
                               columns=["lang", "score"])

    found = docs.select(packed(docs.columns).alias("row"), predict(text_col).alias("found"))
    return found.select(unpacked(docs.columns, "row", {
        lang_col: F.col("found.lang"), score_col: F.col("found.score")}))
