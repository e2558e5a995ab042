"""Phrases, filter audits and packed sequences against plain versions that go through every row."""

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurelake.llm import bpe, collocations, filter_audit, packing, queries

DOCS = "doc_id long, text string, lang string, source string, n string, word string, size string"


def table_of(spark, texts, langs=("en",), sources=("web",)):
    """Documents with made-up texts and extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "n", "w", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# ------------------------------------------------------------------- phrases

def plain_collocations(rows, min_count, top, percent):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for k in range(1, 5):
                found[lang].update(zip(*(own[i:] for i in range(k))))
    out = []
    for lang, f in found.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = {p[i:i + m] for p in phrases for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * f[p] >= percent * f[p[i:i + m]]}
        scored = []
        for p in set(phrases) - inside:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, words[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_leaves", [200_000, 20])
def test_collocations_match_counts_of_all_phrases(spark, group_leaves):
    random = np.random.default_rng(8)
    words = ["the", "The", "of", "a", "x.y", "é", "\x1f", "\x01b", "co-op", "|", "日本", *map(str, range(30))]
    texts = [None, "", " ", "...", "a " * 3_000, "the end,the end;the end"] + [
        "".join(w + random.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in
                random.choice(words, random.integers(1, 300), p=random.dirichlet(np.full(len(words), 0.4))))
        for _ in range(120)]
    docs = table_of(spark, texts + texts[-5:], langs=("en", None, "de"))
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], 5, 40, 80)
    found = collocations.collocations(docs, min_count=5, top=40, group_leaves=group_leaves)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100
    assert collocations.collocations(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH_BYTES", 10)
    text = "one two three.four five six seven eight nine ten eleven twelve.thirteen.end of it"
    parts = [part for _, part in collocations.stretches(["en", "de"], [text, "a"])]
    assert b"\n".join(parts[:-1]) == text.replace(".", "\n").encode() and len(parts) > 3


def test_scores_are_exact_for_counts_past_64_bits(spark):
    a, left, right = 4 * 10**17 + 1, 8 * 10**17 + 7, 10**18 + 3
    row = spark.range(1).select(collocations.cohesion(*(F.lit(n) for n in (a, left, right))).alias("s")).first()
    assert row.s == 2_000_000 * a // (left + right)


# ------------------------------------------------------------------- filters

def test_positional_popcount_counts_every_bit():
    for n in (0, 1, 2, 3, 4, 100, 9_999):
        words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [
            int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]


def plain_audit(rows):
    """Walks all rows through every order; ``rows`` has part, failed filters, good and toxic."""
    orders, out = list(map("".join, permutations("ABCDE"))), {}
    for part in {r[0] for r in rows}:
        own, shares = [r for r in rows if r[0] == part], Counter()
        for order in orders:
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shares[name] += len(gone)
                out[part, order, step] = (len(left), len(gone), sum(name in r[1] for r in own) - len(gone),
                                          sum(r[1] == {name} for r in own), sum(r[2] for r in gone),
                                          sum(r[3] for r in gone))
        for order in orders:
            for step, name in enumerate(order, 1):
                out[part, order, step] += (shares[name],)
    return out


def test_filter_interactions_match_a_walk_through_every_order(spark, tmp_path):
    random = np.random.default_rng(1)
    texts = [None, "", "", " ", "É" * 60, "A B C", "a|b", "w " * 60, "w " * 60] + [
        " ".join(random.choice(["Abc", "d", "e#", *map(str, range(90))], random.integers(1, 120)))
        for _ in range(60)] + ["w " * 60] * 5
    docs = table_of(spark, texts, sources=("web", None, "", "book"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = {i: (i % 3 == 0, i % 4 == 0) for i in range(0, len(texts), 2)}
    spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(9_999, 1, 1), (1, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows, seen = [], set()
    for r in docs.orderBy("doc_id").collect():
        text = r.text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        rows.append((r.source or "", {k for k, v in fails.items() if v}, *labels.get(r.doc_id, (False, False))))
    found = queries.filter_interactions(spark, str(tmp_path))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(rows)
    none = filter_audit.audit_filters(docs.where("false"), {"A": F.lit(True)}, F.col("source"), {})
    assert none.count() == 0


def test_rows_without_id_neither_repeat_nor_are_repeated(spark):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (1, "x"), (2, "x"), (2, "y"), (2, "y")],
                                 "id long, digest string")
    found = filter_audit.repeated_texts(rows, "id", "digest").collect()
    assert Counter((r.id, r.digest) for r in found if r.is_repeat) == {(2, "x"): 1}


# ------------------------------------------------------------------- sequences

@pytest.mark.parametrize("low, high", [(1, 65), (20, 24), (15, 40), (33, 60)])
def test_trades_keep_all_lengths_and_never_add_bins(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 700)
    first = packing.best_fit(Counter(lengths.tolist()), 64)
    squares = sum(sum(held)**2 for held in first)
    bins = packing.trade([list(held) for held in first], 64)
    assert Counter(x for held in bins for x in held) == Counter(lengths.tolist())
    assert max(map(sum, bins)) <= 64 and all(bins) and len(bins) <= len(first)
    assert sum(sum(held)**2 for held in bins) >= squares


def test_trades_empty_a_bin_that_best_fit_leaves():
    bins = packing.trade([[6, 3], [5, 3], [4], [2, 1]], 12)  # 24 in all
    assert sorted(map(sum, bins)) == [12, 12]


@pytest.mark.parametrize("group_rows", [65_536, 40])
def test_packed_documents_lie_gapless_and_whole(spark, group_rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    random = np.random.default_rng(6)
    texts = [None, "", " \n ", "it's 12  naïve 日本 🙂", "long " * 900, "a" * 2_000] + [
        " ".join(random.choice(["the", "Of", "x1", "...", "é"], random.integers(1, 150))) for _ in range(150)]
    docs = table_of(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 20")).unionByName(  # a repeated row and two without an id
        docs.where("doc_id IN (30, 31)").withColumn("doc_id", F.lit(None).cast("long")))
    vocabulary = bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    found = packing.pack_documents(docs, vocabulary, max_tokens=64, group_rows=group_rows).collect()
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update((r.doc_id, k, i, j - i, zlib.crc32(np.array(ids[i:j], "<u4").tobytes()))
                        for k, (i, j) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    least = -(-sum(r.length for r in found) // 64)
    assert len(sequences) <= least + (2 if group_rows > 1_000 else 12)
    assert packing.pack_documents(docs.where("false"), vocabulary).count() == 0
