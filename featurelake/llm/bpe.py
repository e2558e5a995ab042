"""Byte-level BPE encoding and decoding with a ready-made vocabulary.

Most texts are encoded where they lie. A very long text is cut into overlapping
chunks that separate tasks split into pre-tokens. Neighbouring chunks are
stitched at the first pre-token start that both find in their overlap: from
there on they agree. The pieces between the stitches are encoded in parallel
and their ids put together in order. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.columns import packed, unpacked

#: The pattern that public byte-level vocabularies of 50,000 merges split text by.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token by rank, and the pattern that splits text before merging.

    What is built from them is built once per Python process and never sent.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=self.pattern,
                                 mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def starts(self) -> regex.Pattern:
        """The pattern with white space spelled out as the Unicode property."""
        spelled = self.pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        return regex.compile(spelled)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def in_parts(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """Arrow batches a few rows at a time, so that little beside the batch is in memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def piece_starts(chunk: str, vocabulary: Vocabulary) -> np.ndarray:
    """Where pre-tokens start in a chunk, in characters, if no white space stands before.

    How white space is split depends on what follows it, so no piece may end with any.
    """
    found = (m.start() for m in vocabulary.starts.finditer(chunk))
    return np.fromiter((k for k in found if not k or not chunk[k - 1].isspace()), np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
           ids_col: str = "token_ids", chunk_chars: int = 32_768,
           overlap_chars: int = 1_024) -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    NULL and empty texts get an empty array. Special tokens are not
    recognised: their strings are ordinary text. Texts over ``chunk_chars``
    take the way of chunks; equal ones among them are encoded once. A column of
    the same name is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_one = shared.value.encoding.encode_ordinary
        for texts in in_parts(batches):
            ids = [encode_one(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    docs = docs.drop(ids_col)
    is_long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(ids_col, ids_of(text_col))
    long = docs.where(is_long).select(packed(docs.columns).alias("row"), F.col(text_col).alias("text"),
                                      F.sha2(text_col, 256).alias("_digest"))
    pieces = split_long_texts(long.select("_digest", "text"), shared, chunk_chars, overlap_chars)
    encoded = (pieces.withColumn("ids", ids_of("text")).groupBy("_digest")
               .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))),
                                          lambda p: p["ids"])).alias("all_ids")))
    found = long.join(encoded, "_digest").select(unpacked(docs.columns, "row", {ids_col: F.col("all_ids")}))
    return short.unionByName(found)


def split_long_texts(texts: DataFrame, vocabulary, chunk_chars: int,
                     overlap_chars: int) -> DataFrame:
    """Cut texts (``_digest``, ``text``) into pieces that can be encoded one by one.

    Returns ``_digest``, ``piece`` (in order) and ``text``; the pieces of a text
    make it up exactly and start at its own pre-tokens. Where an overlap holds
    no common start, as in a run of letters longer than it, the chunks from
    there to the end form one piece.
    """
    @F.pandas_udf("head array<int>, tail array<int>")
    def shared_starts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for chunks in batches:
            starts = [piece_starts(c, vocabulary.value) for c in chunks]
            yield pd.DataFrame({
                "head": [s[s < overlap_chars] for s in starts],
                "tail": [s[s >= chunk_chars] - chunk_chars for s in starts]})

    length = F.length("text")
    last = F.floor((length - 1) / chunk_chars).cast("int")
    chunks = (texts.groupBy("_digest").agg(F.first("text").alias("text"))
              .select("_digest", "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
              .select("_digest", "chunk",
                      substring("text", F.col("chunk") * chunk_chars,
                                F.lit(chunk_chars + overlap_chars)).alias("text"))
              .repartition("_digest", "chunk")
              .withColumn("starts", shared_starts("text")))
    in_order = Window.partitionBy("_digest").orderBy("chunk")
    # The first start in common of this chunk's head and its predecessor's tail.
    met = F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(in_order)))
    cut = (chunks.withColumn("begin", F.when(F.col("chunk") == 0, 0).otherwise(met))
           .withColumn("synced", F.min(F.col("begin").isNotNull()).over(in_order))
           .withColumn("begin", F.when(F.col("synced"), F.col("begin")).otherwise(0))
           .withColumn("piece", F.sum(F.col("synced").cast("int")).over(in_order))
           .withColumn("end", F.when(F.lead("synced").over(in_order),
                                     F.lead("begin").over(in_order) + chunk_chars)
                       .otherwise(chunk_chars)))
    parts = cut.select("_digest", "piece", "chunk",
                       substring("text", F.col("begin"), F.col("end") - F.col("begin")).alias("text"))
    in_piece = F.sort_array(F.collect_list(F.struct("chunk", "text")))
    return parts.groupBy("_digest", "piece").agg(
        F.array_join(F.transform(in_piece, lambda p: p["text"]), "").alias("text"))


def substring(text: str, start: Column, length: Column) -> Column:
    """``length`` characters of a column from ``start``, counted from 0."""
    return F.substring(F.col(text), start + 1, length)


def decode(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for.

    They need not be valid UTF-8 when the ids were cut out of a longer text. A
    NULL or empty array gives no bytes; an id outside the vocabulary is an error.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.token_bytes.__getitem__
        for arrays in in_parts(batches):
            ends = np.cumsum([0, *arrays.value_lengths().fill_null(0).to_pylist()])
            ids = arrays.flatten().to_numpy(zero_copy_only=False)
            yield pa.array([b"".join(map(token, ids[i:j].tolist())) for i, j in zip(ends, ends[1:])],
                           pa.binary())

    return rows.withColumn(bytes_col, bytes_of(ids_col))
