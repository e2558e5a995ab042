"""How document filters overlap: what every subset and every order of them removes.

With ``n`` filters (five at most) there are ``2**n`` subsets. Each document
becomes one word whose bit ``S`` says whether it survives the filters of subset
``S``; bit ``k`` of ``S`` stands for filter ``k``. Adding up the words bit by bit
gives the survivors of all subsets at once. Everything else follows from these
few counts: any order of the filters walks through some of the subsets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTERS = 5
SUBSETS = 1 << MAX_FILTERS
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def with_filter(k: int) -> int:
    """The word that has a bit for every subset with filter ``k`` in it."""
    return sum(1 << s for s in range(SUBSETS) if s >> k & 1)


def survival_word(failed: Sequence[Column]) -> Column:
    """The subsets that a document survives, given which filters it fails, as a 32-bit integer."""
    word = F.lit(-1)
    for k, fails in enumerate(failed):
        others = int(np.uint32(~with_filter(k) & 0xFFFFFFFF).view(np.int32))
        word = word.bitwiseAND(F.when(fails, F.lit(others)).otherwise(F.lit(-1)))
    return word


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words of equal weight are added in all bits at once: their sum bits
    make one word of that weight, their carries one of twice the weight. At most
    two words are left of each weight, whose bits are counted one by one.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        bits = words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & np.uint32(1)
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def subset_survivors(marked: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Survivors per part and subset, of all documents and of those with each label.

    ``marked`` has ``part``, ``word`` and a boolean column per label. Returns
    ``part``, ``subset``, ``total`` and one count per label. Every task adds up
    its own words first, so a part with a third of all documents sends no more
    rows than any other.
    """
    kinds = ["total", *labels]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = batch.column("word").to_numpy().view(np.uint32)[order]
            has = [np.ones(len(words), bool),
                   *(batch.column(c).to_numpy(zero_copy_only=False)[order] for c in labels)]
            bounds = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            counts = [np.array([positional_popcount(words[i:j][own[i:j]])
                                for i, j in zip(bounds, bounds[1:])], np.int64).ravel() for own in has]
            n = len(parts.dictionary)
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(np.repeat(np.arange(n), SUBSETS))),
                 pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), n)), *map(pa.array, counts)],
                ["part", "subset", *kinds])

    counted = marked.select("part", "word", *labels).mapInArrow(
        count, f"part string, subset int, {', '.join(f'{k} long' for k in kinds)}")
    return counted.groupBy("part", "subset").agg(*(F.sum(k).alias(k) for k in kinds))


def steps_of_all_orders(names: Sequence[str]) -> list[dict]:
    """Every step of every order of the filters, with the subsets before and after it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step,
                          "filter": k, "before": before, "after": before | 1 << k})
            before |= 1 << k
    return steps


def removed_over_all_orders(survivors: Column, k: int, n: int) -> Column:
    """What filter ``k`` removes, summed over all orders of ``n`` filters.

    Each subset of the others comes before it in as many orders as there are
    ways to arrange those before and those after.
    """
    others = [i for i in range(n) if i != k]
    terms = [(sum(1 << i for i in chosen), factorial(size) * factorial(n - 1 - size))
             for size in range(n) for chosen in combinations(others, size)]
    return sum(((survivors[s] - survivors[s | 1 << k]) * F.lit(ways) for s, ways in terms), F.lit(0))


def audit_filters(docs: DataFrame, failures: Mapping[str, Column], part: Column,
                  labels: Mapping[str, Column]) -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part.

    ``failures`` says by filter name (one letter, up to five) which documents
    fail it, ``labels`` which documents carry a label. NULL counts as false and
    a NULL part as empty text. Returns per ``part``, ``filter_order`` and
    ``step``: ``kept`` after the step, ``removed`` in it, ``redundant`` (failing
    its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``<label>_lost`` (removed in it with that label) and ``shapley`` (removed by
    its filter summed over all orders; divided by their number, its fair share
    of what all filters remove together). An empty table gives no rows.
    """
    names, n = list(failures), len(failures)
    if not 1 <= n <= MAX_FILTERS:
        raise ValueError(f"audit_filters: give 1 to {MAX_FILTERS} filters")
    sure = lambda c: F.coalesce(c, F.lit(False))
    marked = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                         survival_word([sure(c) for c in failures.values()]).alias("word"),
                         *(sure(c).alias(name) for name, c in labels.items()))
    kinds = ["total", *labels]
    in_order = F.sort_array(F.collect_list(F.struct("subset", *kinds)))  # one per subset
    parts = (subset_survivors(marked, list(labels)).groupBy("part").agg(in_order.alias("counts"))
             .select("part", *(F.col("counts")[k].alias(k) for k in kinds)))
    steps = F.from_json(F.lit(json.dumps(steps_of_all_orders(names))),
                        "array<struct<filter_order string, step int, filter int, before int, after int>>")
    total, everything = F.col("total"), (1 << n) - 1
    per_filter = lambda value: F.array(*(value(k) for k in range(n)))[F.col("filter")]
    removed = lambda kind: F.col(kind)[F.col("before")] - F.col(kind)[F.col("after")]
    return parts.select("part", *kinds, F.inline(steps)).select(
        "part", "filter_order", "step", total[F.col("after")].alias("kept"),
        removed("total").alias("removed"),
        (total[0] - per_filter(lambda k: total[1 << k]) - removed("total")).alias("redundant"),
        (per_filter(lambda k: total[everything ^ 1 << k]) - total[everything]).alias("unique_fails"),
        *(removed(label).alias(f"{label}_lost") for label in labels),
        per_filter(lambda k: removed_over_all_orders(total, k, n)).alias("shapley"))


def repeated_texts(docs: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``is_repeat``: whether a row of a smaller id has the same digest.

    Only the first id of every digest is looked up, by id, so the rows of a very
    common text stay spread. A row without an id neither repeats nor is repeated.
    """
    firsts = (docs.where(F.col(id_col).isNotNull()).groupBy(digest_col)
              .agg(F.min(id_col).alias(id_col)).withColumn("is_repeat", F.lit(False)))
    return (docs.join(firsts, [id_col, digest_col], "left")
            .withColumn("is_repeat", F.coalesce("is_repeat", F.col(id_col).isNotNull())))


def text_failures(text_col: str) -> Column:
    """Whether a text is short, repetitive, loud or full of symbols, as a struct of these.

    Short: under 50 words (what stands between ASCII white space). Repetitive:
    under 65% of its words differ. Loud: over 5% of its characters are A to Z.
    Symbols: it holds any of ``#$%&*|``. NULL counts as empty, which is short only.
    """
    names = ["short", "repetitive", "loud", "symbols"]

    @F.arrow_udf(", ".join(f"{name} boolean" for name in names))
    def failures(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), len(names)), bool)
        for k, text in enumerate(texts.to_pylist()):
            data = (text or "").encode()
            words = data.split()
            capitals = len(data) - len(data.translate(None, CAPITALS))
            rows[k] = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                       100 * capitals > 5 * len(text or ""), len(data.translate(None, SYMBOLS)) < len(data))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names)

    return failures(F.col(text_col))
