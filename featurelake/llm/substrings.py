"""Removal of word passages that stand earlier in the corpus, by recompression.

A text is a string of words. Rounds of recompression shorten it: in every round
each symbol falls on a left or right side by its name, and a left symbol
followed by a right one becomes one new symbol, named by hashing the two names.
Names depend on nothing else, so all tasks give the same name without asking
each other. What is left of the borders between symbols after three rounds was
decided by the four words on either side alone. Equal passages therefore have
equal borders inside, and a border is named by those eight words.

Every window takes the border with the smallest name inside it as its anchor.
A window can only be a repeat if its anchor's name occurs again, which shared
names reveal at the cost of one short row per anchor. Windows of such anchors
are then compared as a whole. Both steps only ever count and take minima, so a
passage that a third of all texts share is added up before it is shuffled.

Equal neighbours fall on the same side and never merge: a run of one word stays
as it is, and is named alike however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.columns import packed, unpacked

ROUNDS = 3
#: Words on either side of a border that decide whether it outlasts the rounds.
REACH = 1 << (ROUNDS - 1)
LEAST_WINDOW = 2 * REACH + (1 << ROUNDS) - 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
NONE = np.uint64(2**64 - 1)
PLACE = np.uint64(2**24 - 1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that any of them can stand for the whole."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def named_words(texts: Iterable[str | None],
                at_once: int = 65_536) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Go through texts a stretch at a time, of ``at_once`` words or one longer text.

    Gives the number of the first text, the words in each and a 64-bit name for
    every word in order. Words are what stands between ASCII white space.
    """
    first, counts, digests = 0, [], []
    for k, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        counts.append(len(words))
        digests += map(xxhash.xxh3_64_digest, words)
        if len(digests) >= at_once:
            yield first, np.array(counts), np.frombuffer(b"".join(digests), np.uint64)
            first, counts, digests = k + 1, [], []
    if counts:
        yield first, np.array(counts), np.frombuffer(b"".join(digests), np.uint64)


def lasting_borders(names: np.ndarray) -> np.ndarray:
    """Where symbols start after the rounds, as word positions."""
    starts = np.arange(len(names))
    for k in range(ROUNDS):
        right = names >> np.uint64(k) & np.uint64(1) == 1
        merges = np.flatnonzero(~right[:-1] & right[1:])
        stays = np.ones(len(names), bool)
        stays[merges + 1] = False
        named = names.copy()
        named[merges] = mix(names[merges] * STEP + names[merges + 1])
        names, starts = named[stays], starts[stays]
    return starts


def spans(names: np.ndarray, words: int) -> np.ndarray:
    """A name for every run of ``words`` words, from their names in order.

    Runs of 1, 2, 4 and so on are joined to the length asked for.
    """
    total, done, power, size = None, 0, names, 1
    while True:
        if words & size:
            if total is None:
                total = power
            else:
                n = len(names) - done - size + 1
                total = power[:n] * pow_of(done) + total[size:size + n]
            done += size
        if 2 * size > words:
            return mix(total)
        power, size = power[:-size] * pow_of(size) + power[size:], 2 * size


def pow_of(exponent: int) -> np.uint64:
    return np.uint64(pow(int(STEP), exponent, 1 << 64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Windows:
    """All windows of a stretch of texts, each with its anchor.

    Borders inside a window depend on its own words only, so the texts can be
    treated as one string; windows that span two texts are then left out.
    """

    def __init__(self, counts: np.ndarray, names: np.ndarray, window: int):
        self.names, self.window = names, window
        self.offsets = np.append(0, np.cumsum(counts))
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.starts = self.anchors = np.zeros(0, np.int64)
        self.border_names = np.zeros(0, np.uint64)
        if len(names) < window:
            return
        at = np.full(len(names) - 2 * REACH + 1, NONE)
        borders = lasting_borders(names)
        borders = borders[(borders >= REACH) & (borders <= len(names) - REACH)] - REACH
        self.border_names = spans(names, 2 * REACH)
        # The upper bits of a name decide, then the place: the leftmost of equals is taken.
        at[borders] = self.border_names[borders] & ~PLACE | borders.astype(np.uint64) & PLACE
        least = smallest(at, window - 2 * REACH + 1) & PLACE
        self.starts = np.flatnonzero(self.text[:len(least)] == self.text[window - 1:])
        starts = self.starts.astype(np.uint64)
        self.anchors = (starts + (least[self.starts] - starts & PLACE)).astype(np.int64)

    def places(self) -> np.ndarray:
        """Where the anchors are, each once and in order."""
        return self.anchors[np.diff(self.anchors, prepend=-1) != 0]

    def may_repeat(self, alone: Iterable[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows whose anchor's name occurs elsewhere too.

        ``alone`` has for each text the names of anchors that don't. Such a name
        stands for one place in the corpus, so all texts can be held against all names.
        """
        names = np.concatenate([np.zeros(0, np.int64), *(own for own in alone if own is not None)])
        shared, places = np.ones(len(self.names), bool), self.places()
        shared[places] = ~np.isin(self.border_names[places].view(np.int64), names)
        starts = self.starts[shared[self.anchors]]
        if not len(starts):
            return starts, starts
        return starts, spans(self.names, self.window)[starts].view(np.int64)


def not_first(windows: np.ndarray, texts: np.ndarray, firsts: list[np.ndarray | None]) -> np.ndarray:
    """Which windows stand earlier, given the names that each text has the first of all of."""
    lists = [np.zeros(0, np.int64) if own is None else own for own in firsts]
    names = np.concatenate(lists)
    owners = np.repeat(np.arange(len(lists)), [len(own) for own in lists])
    again = np.ones(len(windows), bool)
    if len(names) and len(windows):
        order = np.argsort(names)
        found = order[np.minimum(np.searchsorted(names, windows, sorter=order), len(names) - 1)]
        here = np.flatnonzero((names[found] == windows) & (owners[found] == texts))
        again[here[np.unique(windows[here], return_index=True)[1]]] = False
    return again


def without(text: str, starts: np.ndarray, window: int) -> tuple[str, int]:
    """A text without the words that windows at ``starts`` cover, and how many those are.

    The rest keeps its own white space.
    """
    data = text.encode("utf-8", "surrogatepass")
    at = np.array([m.start() for m in WORD.finditer(data)] + [len(data)])
    change = np.zeros(len(at) + window, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    covered = np.cumsum(change)[:len(at) - 1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    kept, last = [], 0
    for low, high in edges.reshape(-1, 2):
        kept.append(data[last:at[low]])
        last = at[high]
    return b"".join([*kept, data[last:]]).decode("utf-8", "surrogatepass"), int(covered.sum())


def remove_repeated_passages(docs: DataFrame, window_words: int = 20, id_col: str = "doc_id",
                             text_col: str = "text", words_col: str = "n_words",
                             removed_col: str = "n_removed") -> DataFrame:
    """Take out every word covered by a run of ``window_words`` words seen earlier.

    Earlier means in a document of a smaller id, or at an earlier start in the
    same one. Runs are judged on the texts as given, not on what is left of
    them. Returns all columns, the text without those words, and two counts:
    words before and words removed (columns of these names are replaced). Texts
    without repeats stay as they are, to the letter; NULL stays NULL and counts
    0. Ids are integers. Between rows that share an id none is earlier: what they
    repeat of each other stays. A row without an id is left whole and not compared.
    """
    if window_words < LEAST_WINDOW:
        raise ValueError(f"remove_repeated_passages: windows need {LEAST_WINDOW} words or more")
    window = window_words
    # One projection serves every step below, so that texts are shuffled once. Rows
    # without an id are spread by their text; what they meet there changes nothing.
    others = [c for c in docs.columns if c.lower() != text_col.lower()]
    keyed = docs.select(packed(others).alias("_row"), F.col(id_col).isNotNull().alias("_known"),
                        F.col(text_col).alias("_text"),
                        F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("_id"))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, counts, names in named_words(batch["_text"]):
                found = Windows(counts, names, window)
                places = found.places()
                yield pd.DataFrame({"name": found.border_names[places].view(np.int64),
                                    "id": batch["_id"].to_numpy()[first + found.text[places]]})

    # With one row of a name, the XOR over its rows' ids is that row's.
    alone = (keyed.where("_known").select("_id", "_text")
             .mapInPandas(named, "name long, id long").groupBy("name")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("id").alias("_id"))
             .where("n = 1").groupBy("_id").agg(F.collect_list("name").alias("_alone")))
    marked = keyed.join(alone, "_id", "left")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select(["_known", "_id", "_text", "_alone"]).filter(batch.column("_known"))
            ids, alone = batch.column("_id").to_numpy(), batch.column("_alone").to_pandas()
            for first, counts, names in named_words(batch.column("_text").to_pylist()):
                found = Windows(counts, names, window)
                starts, windows = found.may_repeat(alone[first:first + len(counts)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows, pa.int64()), pa.array(ids[first + found.text[starts]])],
                    ["window", "id"])

    firsts = (marked.mapInArrow(compared, "window long, id long")
              .groupBy("window").agg(F.min("id").alias("_id"))
              .groupBy("_id").agg(F.collect_list("window").alias("_firsts")))

    @F.pandas_udf("text string, words long, removed long")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for known, texts, alone, own_firsts in batches:
            rows = []
            for first, counts, names in named_words(texts):
                of = slice(first, first + len(counts))
                found = Windows(counts, names, window)
                starts, windows = found.may_repeat(alone[of])
                text = found.text[starts]
                again = not_first(windows, text, list(own_firsts[of])) & known[of].to_numpy()[text]
                starts, text = starts[again], text[again]
                bounds = np.searchsorted(text, np.arange(len(counts) + 1))
                for k, whole in enumerate(texts[of]):
                    own = starts[bounds[k]:bounds[k + 1]] - found.offsets[k]
                    kept, removed = without(whole, own, window) if len(own) else (whole, 0)
                    rows.append((kept, counts[k], removed))
            yield pd.DataFrame(rows, columns=["text", "words", "removed"])

    found = marked.join(firsts, "_id", "left").withColumn(
        "_cut", cut("_known", "_text", "_alone", "_firsts"))
    return found.select(unpacked(docs.columns, "_row", {
        text_col: F.col("_cut.text"), words_col: F.col("_cut.words"), removed_col: F.col("_cut.removed")}))
