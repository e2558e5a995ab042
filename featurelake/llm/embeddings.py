"""Near-duplicate embeddings: Euclidean hashing finds candidates, cosines decide.

Vectors are scaled to length 1, where a cosine fixes a distance. Each table
projects them on random directions and cuts the projections into steps, so
close vectors tend to share a bucket. The more vectors there are to compare, the
finer the buckets are cut and the more tables make up for it, so a vector meets a
few strangers in a bucket however large the corpus is.

Only ids and the signs of 64 further projections travel to the buckets. Vectors
whose signs are like those of another in the bucket are fetched then, and
compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.components import connected_components
from featurelake.llm.groups import spanning_links


def is_usable(vector_col: str) -> Column:
    """Whether a vector has a direction: not NULL, empty or zero, every component finite."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


#: Buckets that may be too large for one task.
MAX_LARGE_BUCKETS = 100_000
#: Cells of up to so many members are compared many at a time.
SMALL_CELL = 32


@lru_cache(maxsize=8)
def projections(dims: int, tables: int, hashes: int, width: float, seed: int) -> tuple:
    """Random directions and offsets of every table, and factors to mix a bucket's steps."""
    random = np.random.default_rng([seed, dims])
    return (random.normal(size=(dims, tables * hashes)), random.uniform(0, width, tables * hashes),
            random.integers(1, 2**62, hashes, dtype=np.int64) | 1)


def buckets(vectors: np.ndarray, tables: int, hashes: int, width: float, seed: int) -> np.ndarray:
    """The bucket of every unit vector in every table, as a mixed 32-bit number."""
    directions, offsets, factors = projections(vectors.shape[1], tables, hashes, width, seed)
    steps = np.floor((vectors @ directions + offsets) / width).astype(np.int64)
    return ((steps.reshape(-1, tables, hashes) * factors).sum(axis=2) >> 31).astype(np.int32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def meeting_chance(distance: float, width: float) -> float:
    """The chance that two vectors this far apart fall on the same step of a projection."""
    t = width / distance
    beyond = math.erfc(t / math.sqrt(2))
    return 1 - beyond - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def hash_tables(vectors: int, min_cosine: float, width: float, recall: float,
                strangers: float = 3.0) -> tuple[int, int]:
    """How many tables to use and how many projections in each.

    Of ``vectors`` unrelated ones about ``strangers`` share a bucket with a given
    vector; a pair at ``min_cosine`` shares one in some table with a probability
    of ``recall``.
    """
    near = meeting_chance(math.sqrt(2 - 2 * min(min_cosine, 0.9999)), width)
    far = meeting_chance(math.sqrt(2), width)
    hashes = max(1, math.ceil(math.log(strangers / max(vectors, 1)) / math.log(far)))
    return math.ceil(math.log(1 - recall) / math.log1p(-near**hashes)), hashes


def most_unlike(min_cosine: float) -> int:
    """Signs out of 64 that differ at most in a pair of ``min_cosine``, but for one in 10,000."""
    share = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    return math.ceil(64 * share + 4 * math.sqrt(64 * share * (1 - share)))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = 0.93, recall: float = 0.99,
                    width: float = 2.0, seed: int = 7, part_rows: int = 4_096) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per vector: its id, ``n_links`` (how many other vectors it
    is linked with), ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (whether that is its own). Equal vectors are
    compared once and counted as often as they occur. A vector that is NULL or
    zero or holds a NULL or non-finite component, and one without a label or an
    id, links with nothing. Vectors of different length never link.

    A pair just at ``min_cosine`` is found with a probability of ``recall``, and a
    closer one almost surely. Buckets of more than ``part_rows`` vectors are
    compared part by part in several tasks.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                       F.col(label_col).alias("label"))
    usable = is_usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    distinct = (rows.where(usable).groupBy("label", "vector")
                .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("dims", F.size("vector")).checkpoint()
                .withColumn("row", F.monotonically_increasing_id()))
    compared = distinct.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    largest, total = compared.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tables, hashes = hash_tables(largest, min_cosine, width, recall)

    @F.pandas_udf("buckets array<int>, signs long")
    def marks_of(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"buckets": None, "signs": 0}, index=vectors.index)
        for dims, group in vectors.groupby(vectors.map(len)):
            own = unit(np.stack(group).astype(np.float64))
            found = buckets(own, tables, hashes, width, seed)
            out.loc[group.index, "buckets"] = pd.Series(list(found), group.index)
            turned = own @ projections(dims, 1, 64, width, seed + 1)[0] >= 0
            out.loc[group.index, "signs"] = np.packbits(turned, axis=1).view(np.int64).ravel()
        return out

    marked = distinct.withColumn("marks", marks_of("vector"))
    placed = (marked.select("row", "label", "dims", "marks.signs", F.posexplode("marks.buckets").alias("table", "bucket"))
              .select("row", "signs", "table", F.xxhash64("label", "dims", "table", "bucket").alias("key")))
    # At most MAX_LARGE_BUCKETS buckets can hold more than this, which bounds the broadcast.
    most = max(part_rows, -(-total * tables // MAX_LARGE_BUCKETS))
    large = (placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
             .select("key", F.ceil(F.col("n") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    cells = (placed.join(F.broadcast(large), "key", "left")
             .select("*", F.pmod(F.xxhash64("row"), parts).cast("int").alias("part"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .groupBy(F.xxhash64("key", low, high).alias("cell"), (low != high).alias("crossed"))
             .agg(F.collect_list(F.struct("row", "part", "table", "signs")).alias("members"))
             .where(F.size("members") > 1))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, crossed = batch.column("members"), batch.column("crossed").to_numpy(zero_copy_only=False)
            flat, size = members.flatten(), members.value_lengths().to_numpy()
            column = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
            keep = have_partner(column("signs").view(np.uint64), np.where(np.repeat(crossed, size), column("part"), -1),
                                size, most_unlike(min_cosine))
            cell = np.repeat(np.arange(len(size)), size)[keep]
            yield pa.RecordBatch.from_arrays(
                [batch.column("cell").take(pa.array(cell)), pa.array(crossed[cell]),
                 *(pa.array(column(c)[keep]) for c in ("part", "table", "row"))],
                ["cell", "crossed", "part", "table", "row"])

    met = cells.mapInArrow(alike, "cell long, crossed boolean, part int, table int, row long")
    vectors = marked.select("row", "label", "dims", "first_id", "copies", "vector", "marks.buckets")
    fetched = (met.join(vectors, "row").groupBy("cell", "crossed", "label", "dims")
               .agg(F.collect_list(F.struct("part", "first_id", "copies", "vector", "buckets", "table"))
                    .alias("members")).where(F.size("members") > 1).select("dims", "crossed", "members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            large = batch.column("members").value_lengths().to_numpy() > SMALL_CELL
            dims = batch.column("dims").to_numpy()
            parts = [linked_in_small_cells(batch.filter(pa.array(~large & (dims == d))), min_cosine)
                     for d in np.unique(dims[~large])]
            more = batch.filter(pa.array(large))
            parts += [linked(members.values, crossed.as_py(), min_cosine)
                      for crossed, members in zip(more.column("crossed"), more.column("members"))]
            for part in parts:
                yield pa.RecordBatch.from_pandas(part, preserve_index=False)

    found = fetched.mapInArrow(compare, "a long, b long, links long").checkpoint()
    grouped = connected_components(found.where("b IS NOT NULL"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = (distinct.join(counts, F.col("first_id") == F.col("a"), "left")
              .join(grouped, F.col("first_id") == F.col("node"), "left")
              .select("label", "vector",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    own = F.when(usable, F.struct("label", "vector"))
    joined = rows.withColumn("own", own).join(
        groups.select(F.struct("label", "vector").alias("own"), "n_links", "component_id"), "own", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col),
                         F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.cast("long").alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def pairs_in_cells(sizes: np.ndarray, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of members of the same cell, about ``at_once`` at a time, as places in the whole.

    ``sizes`` says how many members each cell has, one cell after the other.
    """
    total = int(sizes.sum())
    ahead = np.repeat(np.cumsum(sizes), sizes) - np.arange(total) - 1  # members still to come
    before, at = np.append(0, np.cumsum(ahead)), 0
    while at < total:
        until = max(at + 1, int(np.searchsorted(before, before[at] + at_once, "right")) - 1)
        i = np.repeat(np.arange(at, until), ahead[at:until])
        yield i, i + 1 + np.arange(len(i)) - (before[i] - before[at])
        at = until


def have_partner(signs: np.ndarray, part: np.ndarray, sizes: np.ndarray, most: int,
                 at_once: int = 1 << 22) -> np.ndarray:
    """Which members of cells have signs like those of another in their cell.

    Signs are alike if at most ``most`` of 64 differ. Members of the same ``part``
    are not held against each other, unless that is -1.
    """
    found = np.zeros(len(signs), bool)
    for i, j in pairs_in_cells(sizes, at_once):
        near = np.bitwise_count(signs[i] ^ signs[j]) <= most
        near &= (part[i] != part[j]) | (part[i] < 0)
        found[i[near]] = found[j[near]] = True
    return found


def linked_in_small_cells(cells: pa.RecordBatch, min_cosine: float, at_once: int = 1 << 16) -> pd.DataFrame:
    """The same as ``linked`` for many cells of few members at a time, with all their links."""
    members, crossed = cells.column("members"), cells.column("crossed").to_numpy(zero_copy_only=False)
    flat, sizes = members.flatten(), members.value_lengths().to_numpy()
    column = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
    stacked = lambda name: flat.field(name).flatten().to_numpy().reshape(len(flat), -1)
    ids, copies, table, keys = column("first_id"), column("copies"), column("table"), stacked("buckets")
    part = np.where(np.repeat(crossed, sizes), column("part"), -1)
    vectors = unit(stacked("vector").astype(np.float64))
    links, pairs = np.zeros(len(flat), np.int64), [np.zeros((0, 2), np.int64)]
    for i, j in pairs_in_cells(sizes, at_once):
        near = (np.einsum("ij,ij->i", vectors[i], vectors[j]) >= min_cosine) & ((part[i] != part[j]) | (part[i] < 0))
        i, j = i[near], j[near]
        first = (keys[i] == keys[j]).argmax(axis=1) == table[i]
        i, j = i[first], j[first]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        pairs.append(np.column_stack([ids[i], ids[j]]))
    some = np.flatnonzero(links)
    return link_rows(ids[some], links[some], np.concatenate(pairs))


def link_rows(ids: np.ndarray, links: np.ndarray, pairs: np.ndarray) -> pd.DataFrame:
    """Link counts (``a``, ``links``) and links that connect (``a``, ``b``) as rows of one table."""
    return pd.concat([
        pd.DataFrame({"a": ids, "b": pd.array([None] * len(ids), "Int64"), "links": links}),
        pd.DataFrame({"a": pairs[:, 0], "b": pd.array(pairs[:, 1], "Int64"), "links": 0})])


def linked(members: pa.StructArray, crossed: bool, min_cosine: float,
           block: int = 128) -> pd.DataFrame:
    """Link counts of a cell's members (``a``, ``links``) and links that connect them (``a``, ``b``).

    Vectors may share buckets of several tables. A link counts in the first of
    these only, so that counts add up over all cells.
    """
    ids = members.field("first_id").to_numpy(zero_copy_only=False)
    part = members.field("part").to_numpy(zero_copy_only=False)
    copies = members.field("copies").to_numpy(zero_copy_only=False)
    table = members.field("table")[0].as_py()
    keys = members.field("buckets").flatten().to_numpy().reshape(len(ids), -1)
    vectors = unit(members.field("vector").flatten().to_numpy().astype(np.float64)
                   .reshape(len(ids), -1))
    links = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), block):
        i, j = np.nonzero(vectors[at:at + block] @ vectors.T >= min_cosine)
        i += at
        own = (i < j) & ((part[i] != part[j]) | (not crossed))
        i, j = i[own], j[own]
        first = (keys[i] == keys[j]).argmax(axis=1) == table
        i, j = i[first], j[first]
        links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
        links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
    some = np.flatnonzero(links)
    near = lambda k, rest: vectors[some[rest]] @ vectors[some[k]] >= min_cosine
    pairs = np.array([(ids[some[a]], ids[some[b]]) for a, b in spanning_links(len(some), near)],
                     np.int64).reshape(-1, 2)
    return link_rows(ids[some], links[some], pairs)
