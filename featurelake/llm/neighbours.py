"""Nearest neighbours by cosine through randomly rotated one-bit codes.

Every vector is scaled to length 1, turned by one random rotation and reduced
to the signs of its components, packed into words, with a number that says how
well the signs follow it. Counting bits that a code shares with a query gives an
estimate of their inner product, with a bound on its error. Only codes travel to
the queries; vectors are fetched for those that may be among the nearest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.embeddings import is_usable, unit

#: Bits that the components of a rotated query are rounded to.
QUERY_BITS = 4
#: Fewer codes than this are not worth a task of their own.
LEAST_CODES = 4_096


@lru_cache(maxsize=8)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims]).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def turned(vectors: np.ndarray, code_bits: int, seed: int) -> np.ndarray:
    """Vectors scaled to length 1, filled up with zeros to whole words of bits and rotated."""
    dims = vectors.shape[1]
    bits = -(-max(dims, code_bits) // 64) * 64
    return unit(vectors) @ rotation(bits, seed)[:dims]


def sign_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed signs of rotated vectors and the inner product of each vector with its signs."""
    follow = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    return np.packbits(rotated >= 0, axis=1), np.minimum(follow, 1)


class Codes:
    """Packed codes that queries are held against."""

    def __init__(self, codes: np.ndarray, follow: np.ndarray):
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        self.ones = np.bitwise_count(self.words).sum(axis=0, dtype=np.float32)
        self.follow = follow.astype(np.float32)
        self.bits = 64 * len(self.words)
        #: Standard error of an estimate for a vector at a right angle to the query.
        self.error = np.sqrt((1 - follow**2) / (self.bits - 1)) / follow

    def estimates(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """The cosine of each coded vector with a rotated query, and the error from rounding the query."""
        low = query.min()
        step = (query.max() - low) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((query - low) / step).astype(np.uint8)
        planes = np.packbits(levels >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None] & 1, axis=1).view(np.uint64)
        shared = np.bitwise_count(self.words & planes[:, :, None]).sum(axis=1, dtype=np.uint16)
        weights = (step * 2.0**np.arange(QUERY_BITS)).astype(np.float32)
        positive = weights @ shared.astype(np.float32) + np.float32(low) * self.ones
        whole = low * self.bits + step * levels.sum(dtype=np.int64)
        return (2 * positive - whole) / (self.follow * np.sqrt(self.bits)), step / np.sqrt(12)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       id_col: str = "vec_id", vector_col: str = "embedding", bound: float = 2.5,
                       code_bits: int = 256, seed: int = 11, block_rows: int = 262_144) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, itself left out.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the exact
    cosine; ties go to the smaller id. Queries are rows like vectors, and share
    ids with them where they are the same. Rows without an id or a usable vector
    take no part. A query with fewer candidates gets all of them, and none gets
    no row. Vectors meet queries of their own length only. Rows that share an id
    are vectors of their own, none of which is a neighbour of a query of that id;
    a query that is repeated with another vector is answered for each.

    Codes and queries are dealt into blocks, and each block of queries meets
    each block of codes in one task, twice. First the likeliest few of each query
    are compared exactly, which shows how near its neighbours are at least. Then
    all vectors are compared whose estimate comes within ``bound`` standard errors
    of that. More ``code_bits`` make codes larger and let fewer vectors through.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.where(is_usable(vector_col) & F.col(id_col).isNotNull())
                .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                        F.size(vector_col).alias("dims")))

    @F.pandas_udf("code binary, follow double")
    def code_of(batch: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "follow": 0.0}, index=batch.index)
        for _, group in batch.groupby(batch.map(len)):
            codes, follow = sign_codes(turned(np.stack(group).astype(np.float64), code_bits, seed))
            out.loc[group.index, "code"] = pd.Series([c.tobytes() for c in codes], group.index)
            out.loc[group.index, "follow"] = follow
        return out

    # Of equal vectors only those with the smallest ids can be among the nearest, one being the query.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    own = (usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
           .drop("copy").checkpoint().withColumn("row", F.monotonically_increasing_id()))
    asked = usable(queries).checkpoint().withColumn("query", F.monotonically_increasing_id())
    codes = own.select("row", "id", "dims", code_of("vector").alias("coded")).select(
        "row", "id", "dims", "coded.*").checkpoint()

    n_codes, cores = codes.count(), vectors.sparkSession.sparkContext.defaultParallelism
    own_blocks = max(1, -(-n_codes // block_rows), min(cores, n_codes // LEAST_CODES))
    asked_blocks = max(1, -(-asked.count() // block_rows))
    dealt = lambda row, blocks: F.pmod(F.xxhash64(row), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cell = ["dims", "asked_block", "block"]
    held = codes.withColumn("block", dealt("row", own_blocks)).withColumn("asked_block", every(asked_blocks))

    def likely(asking: DataFrame) -> DataFrame:
        """Pairs of ``query`` and ``row`` with their estimate: all that may come within ``reach``,
        or the likeliest few of a block where that is not known."""
        def search(coded: pa.Table, asking: pa.Table) -> pa.Table:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(coded) and len(asking):
                block = Codes(np.frombuffer(b"".join(coded["code"].to_pylist()), np.uint8).reshape(len(coded), -1),
                              coded["follow"].to_numpy())
                ids, rows = coded["id"].to_numpy(), coded["row"].to_numpy()
                for query, own_id, reach, rotated in zip(
                        asking["query"].to_pylist(), asking["id"].to_pylist(), asking["reach"].to_pylist(),
                        turned(stacked(asking["vector"]), code_bits, seed)):
                    estimate, rounding = block.estimates(rotated)
                    estimate[ids == own_id] = -np.inf
                    if reach is None:
                        chosen = np.argpartition(-estimate, min(4 * k, len(ids)) - 1)[:4 * k]
                        chosen = chosen[estimate[chosen] > -np.inf]
                    else:
                        error = np.sqrt(block.error**2 * max(0.0, 1 - reach**2) + rounding**2)
                        chosen = np.flatnonzero(estimate >= reach - bound * error)
                    found.append((np.full(len(chosen), query), rows[chosen], estimate[chosen]))
            return pa.table([np.concatenate(c) for c in zip(*found)], ["query", "row", "estimate"])

        asking = asking.withColumn("asked_block", dealt("query", asked_blocks)).withColumn("block", every(own_blocks))
        return held.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(
            search, "query long, row long, estimate double")

    cosine = F.arrow_udf(cosines, "double")

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.select("query", "row").join(own.select("row", "id", "vector"), "row")
                .join(asked.select("query", F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query")
                .select("query", "query_id", "row", "id", cosine("vector", "asked").alias("score")))

    def best(rows: DataFrame, n: int, *order) -> DataFrame:
        in_order = Window.partitionBy("query").orderBy(*order)
        return rows.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= n)

    first = best(likely(asked.withColumn("reach", F.lit(None).cast("double"))), 4 * k, F.desc("estimate"), "row")
    first = compared(first).checkpoint()
    reach = best(first, k, F.desc("score"), "id").where(F.col("rank") == k).select("query", F.col("score").alias("reach"))
    # Queries without k candidates have been compared with all of them.
    more = likely(asked.join(reach, "query")).join(first.select("query", "row"), ["query", "row"], "left_anti")
    return best(first.unionByName(compared(more)), k, F.desc("score"), "id").select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def cosines(a: pa.Array, b: pa.Array) -> pa.Array:
    """The cosine of the vectors in each row, which have the same length, in double precision."""
    starts = np.cumsum(np.append(0, a.value_lengths().to_numpy()))[:-1]
    x, y = (v.flatten().to_numpy().astype(np.float64) for v in (a, b))
    total = lambda products: np.add.reduceat(products, starts) if len(starts) else products
    return pa.array(total(x * y) / np.sqrt(total(x * x)) / np.sqrt(total(y * y)))


def stacked(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)
