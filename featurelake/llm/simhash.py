"""Near-duplicate texts by SimHash fingerprints, found through anchor points.

A fingerprint has 64 bits; near copies differ in few. To meet without comparing
all, fingerprints gather at anchors: the code words of a covering code, which
lie so that every word is within one bit of an anchor. Fingerprints within
``2 * t`` or fewer bits agree up to ``t`` bits in one of their halves, and then
some word lies within ``t / 2`` bits of both halves. The anchor that covers
that word is within one bit more of both, so a copy of each half at every
anchor that near is enough for all such pairs to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.components import connected_components
from featurelake.llm.groups import comparison_cells, spanning_links

SEED = 42
MAX_DISTANCE = 4


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a whole text, as a signed 64-bit integer.

    Words are what stands between ASCII white space, A to Z in lower case.
    Shingles are runs of ``shingle_words`` words, repeats included; a shorter
    text is one shingle, and one without words (or NULL) has fingerprint 0. A
    bit is set when more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    set_in, n = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, n, 65_536):  # long texts in parts, so that their bits need little memory
        until = min(at + 65_536, n)
        spans = zip(starts[at:until].tolist(), ends[at + k - 1:until + k - 1].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(set_in * 2 > n, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprint(text_col: str, shingle_words: int = 4) -> Column:
    """The SimHash fingerprint of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text_col))


def anchors(word: Column) -> Column:
    """The anchors within two bits of a 32-bit word.

    Anchors are the words whose set bit positions (0 to 31) have an XOR of 0: a
    Hamming code over positions 1 to 31, with position 0 free. The XOR of a
    word's positions says which bits lead to an anchor: with XOR ``s``, flipping
    ``s`` does, and so does flipping ``j`` and ``j XOR s`` for any ``j``.
    """
    odd = lambda k: F.bit_count(word.bitwiseAND(F.lit(sum(1 << p for p in range(32) if p >> k & 1)))) % 2
    xor = sum((odd(k) * (1 << k) for k in range(1, 5)), odd(0)).cast("int")
    flip = lambda p: F.call_function("shiftleft", F.lit(1).cast("long"), p)
    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda j: j < j.bitwiseXOR(xor))
    near = F.transform(pairs, lambda j: word.bitwiseXOR(flip(j)).bitwiseXOR(flip(j.bitwiseXOR(xor))))
    return F.concat(F.when(xor == 0, F.array(word, word.bitwiseXOR(F.lit(1))))
                    .otherwise(F.array(word.bitwiseXOR(flip(xor)))), near)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few differing bits.

    Returns one row per document: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links of at
    most ``max_distance`` bits (up to 4), its own included. Texts without words
    share fingerprint 0. Ids are integers; a NULL id starts no group but joins
    that of its fingerprint. Other columns are not returned.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"near_duplicates: max_distance must be 0 to {MAX_DISTANCE}")
    marked = docs.select(F.col(id_col), fingerprint(text_col, shingle_words).alias("bits")).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first_id")).where("first_id IS NOT NULL")
    halves = F.array(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)),
                     F.shiftrightunsigned("bits", 32))
    placed = (distinct.select("bits", "first_id", F.posexplode(halves).alias("half", "word"))
              .select("bits", "first_id", "half", F.explode(anchors(F.col("word"))).alias("anchor")))
    cells = comparison_cells(placed, ["half", "anchor"], ["bits"], "first_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat = members.flatten()
            bits = flat.field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = flat.field("first_id").to_numpy(zero_copy_only=False)
            bounds = np.append(0, np.cumsum(members.value_lengths().to_numpy()))
            twos = bounds[:-1][np.diff(bounds) == 2]
            twos = twos[np.bitwise_count(bits[twos] ^ bits[twos + 1]) <= max_distance]
            links = list(zip(ids[twos], ids[twos + 1]))
            for low, high in zip(bounds, bounds[1:]):
                if high - low > 2:
                    own = bits[low:high]
                    near = lambda k, rest: np.bitwise_count(own[rest] ^ own[k]) <= max_distance
                    links += [(ids[low + i], ids[low + j]) for i, j in spanning_links(high - low, near)]
            yield pa.RecordBatch.from_arrays(
                list(np.unique(np.array(links, np.int64).reshape(-1, 2), axis=0).T.copy()), ["a", "b"])

    links = cells.select("members").mapInArrow(compare, "a long, b long")
    grouped = connected_components(links)
    found = (distinct.join(grouped, F.col("first_id") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "first_id").alias("component_id")))
    return (marked.join(found, "bits", "left")
            .select(id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))
