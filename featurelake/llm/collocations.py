"""Phrases whose words stand together more often than their parts would suggest.

Counting rests on the suffixes of the text: every word starts one, which runs on
for up to ``max_words`` words but never past punctuation. A suffix stops early
where two neighbouring words are too rare a pair to be in any phrase looked for.
Equal suffixes are added up; these are the leaves. Leaves are divided by their
first words into groups of bounded size: a prefix that heads too many leaves for
one group is divided by its next word instead. Every group builds its part of
the suffix tree by itself, and the count of a phrase is the total of the leaves
below its node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Punctuation and line ends part pieces; blanks and tabs part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ONE_END = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
STRETCH_BYTES = 1 << 20
#: The filter of frequent pairs has this many bits (8 MB) for every corpus.
FILTER_BITS = 1 << 26
SLICE_BITS = 1 << 16
MAX_LARGE_PREFIXES = 100_000
RANKED_SHARES = 64


# ------------------------------------------------------------------- reading text

def stretches(langs: list[str], texts: list[str | None]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to stretches, in lower case (A to Z) and with one mark for all piece ends."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for lang, text in zip(langs, texts):
        data = (text or "").encode().lower().translate(ONE_END)
        held.setdefault(lang, []).append(data)
        sizes[lang] += len(data) + 1
        if sizes[lang] >= STRETCH_BYTES:
            yield from ((lang, part) for part in cut(b"\n".join(held.pop(lang))))
            del sizes[lang]
    for lang, parts in held.items():
        yield lang, b"\n".join(parts)


def cut(data: bytes) -> Iterator[bytes]:
    """Parts of about ``STRETCH_BYTES`` that end with a piece; a longer piece stays whole."""
    at = 0
    while len(data) - at > 2 * STRETCH_BYTES:
        end = data.find(b"\n", at + STRETCH_BYTES)
        if end < 0:
            break
        yield data[at:end]
        at = end + 1
    yield data[at:]


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pair_names(lang: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every two neighbouring words, and whether one piece holds both.

    Names are hashes: different pairs may share one, which only lets a pair
    pass as frequent that is not.
    """
    chars = np.frombuffer(data, np.uint8)
    blank = np.ones(len(chars) + 2, bool)
    blank[1:-1] = (chars == 32) | (chars == 9) | (chars == 10)
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if len(starts) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * powers(BASE, len(chars)), out=sums[1:])
    words = spread((sums[ends] - sums[starts]) * powers(UNBASE, len(chars))[starts])
    of_lang = np.uint64(int.from_bytes(lang.encode()[:8].ljust(8, b" "), "little"))
    piece = np.cumsum(chars == 10)[starts]
    return spread(words[:-1] * np.uint64(BASE) + words[1:] + of_lang), piece[:-1] == piece[1:]


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers, so that the lower ones depend on all."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def leaf_counts(lang: str, data: bytes, frequent: np.ndarray, max_words: int) -> Counter:
    """How often every suffix of a stretch occurs, by its words joined with a space."""
    words = data.split()
    names, together = pair_names(lang, data)
    goes_on = together & (frequent[names % np.uint64(FILTER_BITS) >> np.uint64(3)]
                          >> (names & np.uint64(7)).astype(np.uint8) & 1 == 1)
    length, reach = np.ones(len(words), np.int64), np.append(goes_on, False)[:len(words)]
    for k in range(1, max_words):
        length[reach] += 1
        reach = reach & np.append(goes_on[k:], np.zeros(k + 1, bool))[:len(words)]
    longer = np.flatnonzero(length > 1)
    counts = Counter(b" ".join(words[i:i + n]) for i, n in zip(longer.tolist(), length[longer].tolist()))
    counts.update([words[i] for i in np.flatnonzero(length == 1).tolist()])
    return counts


# ------------------------------------------------------------------- counting

def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit filter of the pairs that occur at least ``min_count`` times, of ``FILTER_BITS`` bits.

    Its size does not depend on the corpus. It lets all frequent pairs pass and
    some others, whose phrases are then counted in vain.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in stretches(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
                names, together = pair_names(lang, data)
                names, counts = np.unique(names[together], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)],
                                                 ["name", "n"])

    def bits(rows: pa.Table) -> pa.Table:
        marks = np.zeros(SLICE_BITS, np.uint8)
        marks[rows["bit"].to_numpy() % SLICE_BITS] = 1
        return pa.table({"slice": rows["slice"][:1], "bits": [np.packbits(marks, bitorder="little").tobytes()]})

    bit = F.pmod("name", F.lit(FILTER_BITS))
    frequent = (texts.mapInArrow(pairs, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_count)
                .select(bit.alias("bit"), F.floor(bit / SLICE_BITS).alias("slice")).distinct())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    slices = frequent.groupBy("slice").applyInArrow(bits, "slice long, bits binary")
    for row in slices.collect():  # as large as the filter at most
        at = row["slice"] * SLICE_BITS // 8
        out[at:at + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def leaves(texts: DataFrame, frequent: np.ndarray, max_words: int) -> DataFrame:
    """All different suffixes and how often each occurs: ``lang``, ``phrase`` and ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in stretches(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
                counts = leaf_counts(lang, data, shared.value, max_words)
                phrases = pa.array(list(counts), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), phrases,
                     pa.array(list(counts.values()), pa.int64())], ["lang", "phrase", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def in_groups(found: DataFrame, max_words: int, group_leaves: int) -> DataFrame:
    """Add ``group`` and ``own_words`` to every leaf.

    Leaves whose first ``own_words`` words agree are in one group. That is the
    first word where it heads at most ``group_leaves`` leaves, else the first
    two, and so on. Groups hold about ``group_leaves`` leaves each; from
    ``MAX_LARGE_PREFIXES`` times as many leaves on they grow, so that no more
    prefixes than that can be too large for a group, which bounds the broadcasts.
    """
    total = found.count()
    most = max(group_leaves, -(-total // MAX_LARGE_PREFIXES))
    head = lambda k: F.substring_index("phrase", " ", k)
    own, grouped, below = F.lit(1), found, found
    for k in range(1, max_words):
        large = (below.groupBy("lang", head(k).alias("head")).agg(F.count(F.lit(1)).alias("leaves"))
                 .where(F.col("leaves") > most).select("lang", "head", F.lit(k).alias(f"large{k}")).checkpoint())
        of_large = lambda rows, how: rows.withColumn("head", head(k)).join(
            F.broadcast(large), ["lang", "head"], how).drop("head")
        below, grouped = of_large(below, "left_semi"), of_large(grouped, "left")
        own = own + F.when(F.col(f"large{k}").isNotNull(), 1).otherwise(0)
    prefix = F.expr("substring_index(phrase, ' ', own_words)")
    return (grouped.withColumn("own_words", own)
            .withColumn("group", F.pmod(F.xxhash64("lang", prefix), F.lit(max(1, -(-total // most)))))
            .select("group", "lang", "phrase", "n", "own_words"))


def subtree(rows: pa.Table, min_count: int) -> pa.Table:
    """The nodes of a group's part of the suffix tree with the totals of the leaves below them.

    Sorted leaves lie as a walk through the tree meets them, so only the path to
    the present leaf is held. The root of a language has the phrase ``""``. Nodes
    above the words that a group owns come with what is below them here, others
    only from ``min_count`` on.
    """
    found, path, totals, owned = [], [], [], 0

    def leave(depth: int) -> None:
        while len(path) > depth:
            total = totals.pop()
            if total >= min_count or len(path) <= owned:
                found.append((path[0], " ".join(path[1:]), total))
            path.pop()
            if totals:
                totals[-1] += total

    leaves = sorted(([lang, *phrase.split(" ")], n, own) for lang, phrase, n, own in zip(
        *(rows[c].to_pylist() for c in ("lang", "phrase", "n", "own_words"))))
    for words, n, own in leaves:
        depth = 0
        while depth < min(len(path), len(words)) and path[depth] == words[depth]:
            depth += 1
        leave(depth)
        path += words[depth:]
        totals += [0] * (len(words) - depth)
        totals[-1] += n
        owned = own
    leave(0)
    lang, phrase, n = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()),
                     "n": pa.array(n, pa.int64())})


def phrase_counts(texts: DataFrame, min_count: int, max_words: int, group_leaves: int) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times or more, per language.

    The phrase ``""`` stands for all words of a language.
    """
    found = leaves(texts, frequent_pairs(texts, min_count), max_words).checkpoint()
    nodes = (in_groups(found, max_words, group_leaves).groupBy("group")
             .applyInArrow(lambda rows: subtree(rows, min_count), "lang string, phrase string, n long"))
    return (nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("phrase") == "")))


# ------------------------------------------------------------------- scoring

def cohesion(a: Column, left: Column, right: Column) -> Column:
    """2,000,000 times the share of a phrase in its two parts, rounded down; 1,000,000 at most.

    Exact for all counts: products are decimals.
    """
    exact = a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    return F.call_function("div", exact, left.cast("decimal(20,0)") + right.cast("decimal(20,0)"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30,
                 max_words: int = 4, contained_percent: int = 80, top: int = 2_000,
                 group_leaves: int = 200_000) -> DataFrame:
    """The ``top`` phrases of every language by how closely their words belong together.

    Texts are split into pieces at ``.,;:!?`` and line ends, and these into words
    at blanks and tabs; A to Z count as lower case. Phrases have 2 to
    ``max_words`` words and occur ``min_count`` times or more inside pieces,
    overlaps included. Cut into two parts at its weakest place, a phrase that
    occurs ``a`` times has the score ``cohesion(a, l, r)`` of the parts' counts. A
    phrase is left out where a longer one that holds it occurs at least
    ``contained_percent`` percent as often.

    Returns ``lang`` (``und`` for NULL), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. Ties go to the more frequent
    phrase, then by its bytes. NULL and empty texts have no words; repeated rows
    count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    counts = phrase_counts(texts, min_count, max_words, group_leaves).checkpoint()
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), size.alias("words")).where("words > 1")

    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.substr("phrase", F.length("first") + 2))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r"))))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    # What holds a phrase also holds one with a single word more, which is as frequent at least.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                      F.substr("phrase", F.length(F.substring_index("phrase", " ", 1)) + 2))
    around = (phrases.where("words > 2").select("lang", "a", F.explode(shorter).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    loose = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * contained_percent))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda rows, *by: rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", *by).orderBy(*best))).where(F.col("rank") <= top)
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))  # no task ranks a whole language
    few = ranked(loose.withColumn("share", share), "share")
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked(few).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
