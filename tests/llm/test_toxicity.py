"""Toxicity scores on held-out labels and on made-up texts."""

from __future__ import annotations

import os

from tessera.llm.toxicity import (ToxicityModel, document_toxicity, fit_toxicity, folded_words, score_documents,
                                  without_toxic, word_readings)

# A lexicon made up for the test.
MODEL = ToxicityModel(tuple((f"{word} ", 5.0) for word in ("idiot", "loser", "stupid", "trash", "worthless")))


def test_folding_reads_disguised_words():
    text = "St0p, 1di0t! Yоu 5$5 ａb 2024 the$$$ idio7 covid19 $100 50$"
    assert folded_words(text) == ["stop", "idiot", "you", "sss", "ab", "the", "idio", "covid"]
    assert [longer for _, longer in word_readings(text)] == ["stop", "idiot", "you", "sss", "ab", "thesss", "idiot", "covid"]
    assert folded_words("pаthetic") == ["pathetic"]  # with a Cyrillic a


def test_disguised_endings_score_like_the_words():
    plain, disguised, signs = MODEL.scores(
        ["you worthless idiot, stupid", "you worthle$$ idio7, stupid$$", "you worth, stupid$$"])
    assert plain == disguised > signs > MODEL.scores(["you worth$$"])[0]


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_toxicity(spark, base).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.toxic for r in rows)
    assert hits >= 0.95 * sum(r.predicted for r in rows)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "you stupid loser"), (4, "put it in the trash can please"), (5, "a fine day " * 9000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id bigint, text string, score int")
    out = {(r.doc_id, round(r.score, 1) >= 0.7) for r in score_documents(docs, MODEL).collect()}
    assert out == {(1, False), (None, True), (4, False), (5, False)}
    assert without_toxic(docs, MODEL).columns == docs.columns
    assert without_toxic(docs, MODEL).count() == 4
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    assert fit_toxicity(docs, labels) == ToxicityModel()
    assert score_documents(docs.limit(0), MODEL).count() == 0
