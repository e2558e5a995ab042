"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose hashed ids are smallest.

    The same rows give the same sample wherever they lie, and any input order
    or partitioning is fine. Only ids are compared; rows without one are left out.
    """
    order = F.xxhash64(id_col)
    return rows.where(F.col(id_col).isNotNull()).orderBy(order, id_col).limit(limit)


def texts_of(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts of a bounded sample's documents, beside the sample's own columns.

    The sample is broadcast: its row limit bounds its size. Ids are taken to be
    distinct; documents that share one get each other's labels.
    """
    return (docs.select(id_col, F.coalesce(text_col, F.lit("")).alias(text_col))
            .join(F.broadcast(sample), id_col))
