"""Packing documents into as few token sequences of fixed length as possible.

Documents are dealt into groups that one task each can hold as a list of
lengths. A first packing puts every document where it fits best. A local search
then takes the underfull sequences from the fullest on and trades with emptier
ones: it moves a document over, or swaps one or two of theirs for one of its
own. Every trade makes a full sequence fuller and an empty one emptier, so the
sum of squared lengths only rises, until no trade is left or a sequence is empty
and goes.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.bpe import Vocabulary


# ------------------------------------------------------------------- tokens

def token_pieces(docs: DataFrame, vocabulary: Vocabulary, text_col: str, max_tokens: int,
                 end_id: int) -> DataFrame:
    """Add ``measured``: a document's length in ``tokens`` and ``checksums``, one per piece of it.

    A document is the ids of its text (none for NULL) and ``end_id``. One over
    ``max_tokens`` is cut so that all pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("tokens int, checksums array<long>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, end = shared.value.encoding, np.array([end_id], "<u4").tobytes()
        for texts in batches:
            lengths, checksums, ends = [], [], [0]
            for text in texts:
                # Strings of special tokens are ordinary text.
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                ids = ids.astype("<u4").tobytes() + end
                lengths.append(len(ids) // 4)
                cuts = range(first_length(lengths[-1], max_tokens) * 4, len(ids) + 1, max_tokens * 4)
                checksums += [zlib.crc32(ids[max(0, to - max_tokens * 4):to]) for to in cuts]
                ends.append(len(checksums))
            yield pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(checksums, pa.int64()))],
                ["tokens", "checksums"])

    return docs.withColumn("measured", measure(F.col(text_col)))


def first_length(tokens, max_tokens: int):
    """The length of a document's first piece; all others are full."""
    return (tokens - 1) % max_tokens + 1


# ------------------------------------------------------------------- packing

def best_fit(lengths: Counter, capacity: int) -> list[list[int]]:
    """Put lengths, longest first, each where the least room is left that holds it."""
    bins, with_room, rooms = [], defaultdict(list), 0  # bit r of rooms: a bin has room r
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = rooms >> length
            if fitting:
                room = (fitting & -fitting).bit_length() - 1 + length
                held = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, held = capacity, len(bins)
                bins.append([])
            bins[held].append(length)
            with_room[room - length].append(held)
            rooms |= 1 << room - length
    return bins


class Offers:
    """What bins can give away: single lengths and sums of two, with the bins that hold them."""

    def __init__(self):
        self.holders = {1: defaultdict(dict), 2: defaultdict(dict)}  # dicts keep their order
        self.sums = {1: 0, 2: 0}  # bit s: some bin offers s

    @staticmethod
    def of(held: list[int]) -> dict[int, dict[int, tuple[int, ...]]]:
        twice = [x for x, n in Counter(held).items() for _ in range(min(n, 2))]
        return {1: {x: (x,) for x in held}, 2: {a + b: (a, b) for a, b in combinations(twice, 2)}}

    def add(self, key: int, held: list[int]) -> None:
        for count, offered in self.of(held).items():
            for total, items in offered.items():
                self.holders[count][total][key] = items
                self.sums[count] |= 1 << total

    def drop(self, key: int, held: list[int]) -> None:
        for count, offered in self.of(held).items():
            for total in offered:
                holders = self.holders[count][total]
                del holders[key]
                if not holders:
                    self.sums[count] ^= 1 << total

    def largest(self, count: int, most: int) -> int:
        """The largest offer of ``count`` lengths up to ``most``, or 0."""
        return max((self.sums[count] & (1 << most + 1) - 1).bit_length() - 1, 0)


def best_trade(held: list[int], room: int, offers: Offers) -> tuple[int, int, int, int]:
    """The trade that fills most of ``room``: gain, lengths taken, their sum and what is given.

    A move gives nothing (0); among equal gains the simplest trade comes first.
    """
    best = (0, 0, 0, 0)
    for given in [0, *sorted(set(held))]:
        for count in (1, 2) if given else (1,):
            total = offers.largest(count, given + room)
            if total - given > best[0]:
                best = (total - given, count, total, given)
                if best[0] == room:
                    return best
    return best


def trade(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Trade between underfull bins until no trade makes the fuller of two fuller; drop empty ones."""
    full = [held for held in bins if sum(held) == capacity]
    under = {k: held for k, held in enumerate(bins) if sum(held) < capacity}
    traded = True
    while traded:
        traded, offers, by_fill = False, Offers(), defaultdict(dict)
        for key, held in under.items():
            offers.add(key, held)
            by_fill[sum(held)][key] = True
        settled = {}
        for fill in range(capacity - 1, 0, -1):  # bins only get emptier while they wait
            while by_fill[fill]:
                key, _ = by_fill[fill].popitem()
                held = under.pop(key)
                offers.drop(key, held)
                room = capacity - fill
                while room:
                    gain, count, total, given = best_trade(held, room, offers)
                    if not gain:
                        break
                    other, items = next(reversed(offers.holders[count][total].items()))
                    theirs = under[other]
                    offers.drop(other, theirs)
                    del by_fill[sum(theirs)][other]
                    for item in items:
                        theirs.remove(item)
                        held.append(item)
                    if given:
                        held.remove(given)
                        theirs.append(given)
                    if theirs:
                        offers.add(other, theirs)
                        by_fill[sum(theirs)][other] = True
                    else:
                        del under[other]
                    room -= gain
                    traded = True
                if room:
                    settled[key] = held
                else:
                    full.append(held)
        under = settled
    return full + list(under.values())


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every length and its offset there."""
    bins = trade(best_fit(Counter(lengths.tolist()), capacity), capacity)
    laid = np.array([x for held in bins for x in held], np.int64)
    number = np.repeat(np.arange(len(bins)), [len(held) for held in bins])
    starts = np.cumsum(laid) - laid
    offsets = starts - starts[np.searchsorted(number, number)]
    # Places of a length go to those of that length in order.
    at, to = np.argsort(lengths, kind="stable"), np.argsort(laid, kind="stable")
    found, offset = np.empty(len(laid), np.int64), np.empty(len(laid), np.int64)
    found[at], offset[at] = number[to], offsets[to]
    return found, offset


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                   text_col: str = "text", max_tokens: int = 1_024, end_id: int = 2,
                   group_rows: int = 65_536) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    A document is the token ids of its text and ``end_id``; NULL and empty texts
    are ``end_id`` alone. Only documents over ``max_tokens`` are cut, into full
    pieces; their first one takes what is over. Returns one row per piece: the
    id, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence,
    which has no gaps. Each row counts as a document of its own, with a missing
    or repeated id too.
    """
    measured = token_pieces(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                            vocabulary, "text", max_tokens, end_id)
    measured = measured.select("id", "measured.*").checkpoint()  # texts are encoded once
    groups = max(1, -(-measured.count() // group_rows))
    dealt = measured.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                                F.lit(groups)).cast("int"))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("tokens", "ascending"), ("id", "ascending")])
        tokens = rows["tokens"].to_numpy().astype(np.int64)
        first = first_length(tokens, max_tokens)
        number, offset = pack_lengths(first, max_tokens)
        more = (tokens - first) // max_tokens  # pieces that fill a sequence each
        before = number.max() + 1 + np.cumsum(more) - more
        base = rows["group"][0].as_py() << 32
        return pa.table({"id": rows["id"], "tokens": rows["tokens"], "checksums": rows["checksums"],
                         "first": pa.array(first), "sequence": pa.array(base + number),
                         "offset": pa.array(offset), "next": pa.array(base + before)})

    kind = measured.schema["id"].dataType.simpleString()
    packed = dealt.groupBy("group").applyInArrow(
        pack, f"id {kind}, tokens int, checksums array<long>, first long, sequence long, offset long, next long")
    piece, is_first = F.col("piece"), F.col("piece") == 0
    return packed.select("*", F.posexplode("checksums").alias("piece", "ids_crc32")).select(
        F.col("id").alias(id_col), "piece",
        F.when(is_first, 0).otherwise(F.col("first") + (piece - 1) * max_tokens).cast("long").alias("start"),
        F.when(is_first, F.col("first")).otherwise(max_tokens).cast("long").alias("length"), "ids_crc32",
        F.when(is_first, F.col("sequence")).otherwise(F.col("next") + piece - 1).alias("sequence_id"),
        F.when(is_first, F.col("offset")).otherwise(0).cast("long").alias("offset"))
