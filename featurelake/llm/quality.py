"""Quality scores from an additive model of text measures and pairs of them.

A generalised additive model with pairwise interactions: each measure is cut
into bins, and shallow trees, boosted one measure at a time in turn, add up to
one lookup table per measure. Tables over pairs of measures then learn what
single ones cannot. A score adds one table entry per measure and pair, so every
part of it can be read off.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.sampling import bounded_sample, texts_of

MEASURES = ["log_words", "word_length", "upper", "symbols", "digits", "distinct_words",
            "repeated_neighbours", "repeated_lines", "line_words"]

UPPER = string.ascii_uppercase.encode()
SYMBOLS = string.punctuation.encode()
DIGITS = string.digits.encode()


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; NULL and blank texts measure 0 throughout."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n = len(words)
    held = sum(map(len, words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / held
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [float(np.log1p(n)), held / n, share(UPPER), share(SYMBOLS), share(DIGITS),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), n / len(lines)]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per measure, a table per measure and one per interacting pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    bias: float


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, one column per measure."""
    return np.column_stack([np.searchsorted(e, values[:, k], side="right")
                            for k, e in enumerate(edges)])


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two for the largest gain, and that gain."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1e-9
    gain = g[:-1]**2 / w[:-1] + (g[-1] - g[:-1])**2 / (w[-1] - w[:-1] + 1e-6)
    return (int(gain.argmax()) + 1, float(gain.max() - g[-1]**2 / w[-1])) if len(gain) else (0, 0.0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """A tree of depth two over a row of bins, as one step value per bin."""
    middle, _ = best_cut(gradient, weight)
    cuts = {0, middle, len(gradient)}
    for low, high in ((0, middle), (middle, len(gradient))):
        if high - low > 1:
            cuts.add(low + best_cut(gradient[low:high], weight[low:high])[0])
    cuts = sorted(cuts)
    step = np.zeros(len(gradient))
    for low, high in zip(cuts, cuts[1:]):
        step[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + ridge)
    return step


def fit_tables(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150,
               rate: float = 0.15, n_pairs: int = 6, ridge: float = 2.0) -> QualityModel:
    """Boost the tables of single measures in turn, then those of the pairs that gain most."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
             for column in values.T]
    at = binned(values, edges)
    sizes = [len(e) + 1 for e in edges]
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(mean / (1 - mean)))
    margin = np.full(len(labels), bias)
    tables = [np.zeros(size) for size in sizes]

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return (np.bincount(cells, labels - chance, size),
                np.bincount(cells, chance * (1 - chance), size))

    for _ in range(rounds):
        for k, size in enumerate(sizes):
            step = rate * shallow_tree(*sums(at[:, k], size), ridge)
            tables[k] += step
            margin += step[at[:, k]]

    def cells_of(i: int, j: int) -> np.ndarray:
        return at[:, i] * sizes[j] + at[:, j]

    gains = {}
    for i, j in combinations(range(len(sizes)), 2):
        gradient, weight = sums(cells_of(i, j), sizes[i] * sizes[j])
        gains[i, j] = float((gradient**2 / (weight + ridge)).sum())
    pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    pair_tables = [np.zeros((sizes[i], sizes[j])) for i, j in pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(pairs, pair_tables):
            cells = cells_of(i, j)
            gradient, weight = (s.reshape(table.shape) for s in sums(cells, table.size))
            row, _ = best_cut(gradient.sum(axis=1), weight.sum(axis=1))
            step = np.zeros_like(table)
            for part in (slice(0, row), slice(row, None)):
                if gradient[part].size:
                    step[part] = rate * shallow_tree(gradient[part].sum(axis=0),
                                                     weight[part].sum(axis=0), ridge)
            table += step
            margin += step.ravel()[cells]
    return QualityModel(edges, tables, pairs, pair_tables, bias)


def chance(values: np.ndarray, model: QualityModel) -> np.ndarray:
    """The probability of good quality for rows of measures."""
    at = binned(values, model.edges)
    margin = np.full(len(values), model.bias)
    for k, table in enumerate(model.tables):
        margin += table[at[:, k]]
    for (i, j), table in zip(model.pairs, model.pair_tables):
        margin += table[at[:, i], at[:, j]]
    return 1 / (1 + np.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                sample_rows: int = 20_000) -> QualityModel:
    """Train on the measures of at most ``sample_rows`` labelled documents.

    Spark measures the whole texts; the driver gets one short row of numbers
    per sampled document. Rows with a NULL label are not used. Without any
    labelled row the model gives every text one half.
    """
    picked = bounded_sample(labels.where(F.col(label_col).isNotNull())
                            .select(id_col, F.col(label_col).cast("double").alias("label")),
                            id_col, sample_rows)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measure(t) for t in batch["text"]], columns=MEASURES)
            yield rows.assign(label=batch["label"].to_numpy())

    schema = ", ".join(f"{name} double" for name in [*MEASURES, "label"])
    rows = (texts_of(docs, picked, id_col, text_col)
            .select("label", F.col(text_col).alias("text"))
            .mapInPandas(measured, schema).toPandas().sort_values([*MEASURES, "label"]))
    if rows.empty:
        none = [np.zeros(0) for _ in MEASURES]
        return QualityModel(none, [np.zeros(1) for _ in MEASURES], [], [], 0.0)
    return fit_tables(rows[MEASURES].to_numpy(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add to every row the probability (0 to 1) that its whole text is of good quality.

    NULL and blank texts are scored like any other, by measures of 0. A column
    of the same name is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))
            yield pd.Series(chance(values, shared.value))

    return docs.withColumn(score_col, score(text_col))
