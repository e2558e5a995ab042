"""Tokens, repeated passages, languages, quality and toxicity of small made-up texts."""

import os

import numpy as np
import pytest

from featurelake.llm import bpe, language, quality, substrings, toxicity

DOCS = "doc_id long, text string, score string"
ODD = [None, "", " ", "\n\t", "12 345 !?", "é", "日本語 テキスト", "a" * 5_000, " x\x1fy\x85z", "🙂🙂"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_chunks_give_the_ids_of_whole_texts(spark, vocabulary):
    random = np.random.default_rng(2)
    pieces = ["the", " cat's", " 123", "   ", "\n\n", " naïve", "!!!", " we're", "\t", "x", " ", "<|endoftext|>"]
    texts = ODD + ["".join(random.choice(pieces, 400)) for _ in range(30)] + ["b" * 900 + " end", "it's " * 300]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    rows = bpe.decode(bpe.encode(docs, vocabulary, chunk_chars=200, overlap_chars=24), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == vocabulary.encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.score == "s"
    assert bpe.encode(docs.where("false"), vocabulary).count() == 0


def plain_repeats(rows, window):
    """Words and words to remove per document, going through all windows in order."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for s in range(len(words) - window + 1):
            run = tuple(words[s:s + window])
            if run in seen:
                covered[s:s + window] = [True] * window
            seen.add(run)
        out[i] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c))
    return out


@pytest.mark.parametrize("window", [20, 33])
def test_repeated_passages_match_all_windows(spark, window):
    random = np.random.default_rng(4)
    rows = [(i, t) for i, t in enumerate(ODD)]
    for i in range(len(ODD), 150):
        words = [str(k) for k in random.integers(0, [1, 2, 5, 2_000][i % 4], random.integers(1, 160))]
        if i > 20:  # a passage of an earlier text
            other = (rows[random.integers(10, i)][1] or "").split()
            at = random.integers(len(words))
            words[at:at] = other[random.integers(0, 20):][:random.integers(10, 80)]
        rows.append((i, "  \n".join(words)))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)
    found = substrings.remove_repeated_passages(docs, window_words=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()))
            for r in found} == plain_repeats(rows, window)
    assert all(r.text == rows[r.doc_id][1] for r in found if not r.n_removed)
    assert substrings.remove_repeated_passages(docs.where("false")).count() == 0


def test_rows_without_id_stay_whole(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, ""), (None, text, ""), (1, text, ""), (2, text, "")], DOCS)
    found = substrings.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, 0), (2, 30)]


def test_shared_and_missing_ids_hide_no_repeats(spark):
    fresh = iter(range(10_000))
    words = lambda n: " ".join(f"w{next(fresh)}" for _ in range(n))
    passage = words(60)
    rows = [(0, words(400)), (None, words(3)), (None, words(25)), (1, passage), (2, words(300)), (2, passage),
            (3, f"{words(5)} {passage}"), (None, passage), (4, passage), (4, words(90))]
    docs = spark.createDataFrame([(i, t, str(k)) for k, (i, t) in enumerate(rows)], DOCS).coalesce(1)
    found = substrings.remove_repeated_passages(docs).collect()
    removed = {int(r.score): r.n_removed for r in found}
    assert removed == {k: 60 * (k in (5, 6, 8)) for k in range(len(rows))}
    assert all(r.text == rows[int(r.score)][1] for r in found if not r.n_removed)


def test_languages_are_told_apart(spark):
    random = np.random.default_rng(6)
    stems = {"aa": ["bado", "keni", "lumo"], "bb": ["schtr", "pfung", "kreit"]}
    rows = [(i, " ".join(random.choice(stems[lang], 12)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(999, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == ["aa", "bb"]
    found = language.predict_language(docs, model).collect()
    assert all(r.lang_pred == r.lang and 0.9 < r.score <= 1 for r in found if r.lang)
    odd = language.predict_language(spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], DOCS), model)
    assert [r.lang_pred == "und" for r in odd.orderBy("doc_id").collect()] == [True] * 5 + [False] * 4 + [True]
    nothing = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.predict_language(docs, nothing).collect()} == {"und"}


def test_toxic_words_are_learned(spark):
    random = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("ba", "ke", "lu", "mo") for b in ("ran", "tis", "vel", "dop")]
    rows = []
    for i in range(400):  # made-up insults stand in every fourth text
        text = list(random.choice(words, 30))
        if i % 4 == 0:
            text[random.integers(30)] = str(random.choice(["grumpfel", "zwackolt"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    odd = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], DOCS)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    nothing = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("false"))
    assert len({r.score for r in toxicity.score_toxicity(docs, nothing).collect()}) == 1


def test_quality_is_learned_from_measures(spark):
    random = np.random.default_rng(10)
    rows = []
    for i in range(300):
        words = [f"w{k}" for k in random.integers(0, 500, 60)]
        rows.append((i, " ".join(words if i % 3 else words[:1] * 60), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    found = quality.score_quality(docs.drop("quality"), model).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 3) for r in found)
    odd = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], DOCS)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    nothing = quality.fit_quality(docs, docs.select("doc_id", "quality").where("false"))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_interacting_measures_are_learned():
    random = np.random.default_rng(12)
    values = random.uniform(size=(4_000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)  # neither measure tells alone
    model = quality.fit_tables(values[:3_000], labels[:3_000])
    right = (quality.chance(values[3_000:], model) > 0.5) == labels[3_000:]
    assert right.mean() > 0.93
