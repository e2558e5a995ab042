"""The stages of the corpus pipeline over a small made-up table."""

from collections import Counter

import corpus_pipeline


def test_missing_and_repeated_ids_lose_and_multiply_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "TOXIC_FROM", 2.0)  # keeps every text
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    ids = [7, 7, 7, None, None, None, 3, 3, 9, None, 1]
    texts = [text(k) for k in (0, 0, 0, 1, 1, 2, 3, 4, 5, 5, 6)]
    passage = " ".join(text(6).split()[:30])
    ids, texts = [*ids, None], [*texts, f"{passage} {text(7)} {text(8)}"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        found[name] = Counter((r.doc_id, r.text.strip()) for r in docs.collect())
    once = [(7, text(0)), (None, text(1)), (None, text(2)), (3, text(3)), (3, text(4)), (9, text(5)), (1, text(6))]
    assert found["toxicity"] == Counter(zip(ids, texts))
    assert found["near_copies"] == Counter([*once, (None, texts[-1])])
    assert found["repeated_passages"] == Counter([*once, (None, f"{text(7)} {text(8)}")])
    assert set(found["mixing"]) == set(found["repeated_passages"]) and max(found["mixing"].values()) <= 2


DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "score string, row string, _removed string, draw string")


def run_all(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return corpus_pipeline.run(spark, str(tmp_path))


def test_tokens_give_back_the_texts_that_were_kept(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "TOXIC_FROM", 2.0)
    texts = [" ".join(f"{w}{k}" for w in ("naïve", "it's", "12", "word") for _ in range(3)) for k in range(12)]
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), "s", "r", "x", "d") for k, t in enumerate([*texts, None, ""])]
    found = run_all(spark, tmp_path, rows).collect()
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in found)
    encoding = corpus_pipeline.default_vocabulary().encoding
    whole = {k: encoding.encode_ordinary(t or "") for k, t, *_ in rows}
    assert all(r.token_ids == whole[r.doc_id] for r in found) and len({r.doc_id for r in found}) > 8


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert run_all(spark, tmp_path, []).count() == 0


def test_stages_keep_columns_whose_names_they_use(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "TOXIC_FROM", 2.0)
    docs = spark.createDataFrame([(k, f"some text {k}", "en", "web", 9, f"s{k}", f"r{k}", f"x{k}", f"d{k}")
                                  for k in range(6)], DOCS)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    extra = {(r.doc_id, r.score, r.row, r._removed, r.draw) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert {(r.doc_id, r.score, r.row, r._removed, r.draw) for r in docs.collect()} <= extra and docs.count()
