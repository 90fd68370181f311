"""Base counts against a plain count, and both models on labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.quality_grades import document_grades, fit_grades, grade_documents
from tessera.llm.quality_rules import apply_quality_rules, document_quality, fit_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_base_counts(spark):
    texts = [None, "", "a", "a b c a b c", "x x x x", "\n\r\n", "a\nb\na\n \na", "é\x1c|<b>\xa0é " * 60, "w " * 20000]
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = [r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("text").collect()]
    texts += stored
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    for r in apply_quality_rules(docs, None).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(
            texts[r.doc_id]), r.doc_id


def test_models_follow_the_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rules = document_quality(spark, base).where("not base_failed").select("doc_id", F.col("kept").alias("by_rules"))
    rows = document_grades(spark, base).join(labels, "doc_id").join(rules, "doc_id").collect()
    for column in ("kept", "by_rules"):
        assert sum(r[column] == (r.quality == 1) for r in rows) >= 0.97 * len(rows)
    toxic, fine = ([r.expected_grade for r in rows if (r.quality, r.toxic) == (1, t)] for t in (1, 0))
    assert sum(toxic) / len(toxic) + 0.3 < sum(fine) / len(fine)


def test_held_out_documents_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    model = fit_grades(docs, labels.where("doc_id % 2 = 0"), F.col("quality"), grades=2)
    rows = grade_documents(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    assert fit_quality(docs, labels) is None
    model = fit_grades(docs, labels, F.col("quality"))
    assert [round(r.expected_grade, 6) for r in grade_documents(docs, model).collect()] == [1.0, 1.0]
    assert grade_documents(docs.limit(0), model).count() == 0


def test_grades_of_rated_texts_that_were_not_fitted(spark):
    rated = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/graded_texts.parquet").distinct()
    model = fit_grades(rated, rated.where("text_id % 2 = 0"), F.col("grade"), grades=5, id_col="text_id")
    rows = (grade_documents(rated.where("text_id % 2 = 1"), model, wanted=2, id_col="text_id")
            .join(rated.where("grade is not null").select("text_id", "grade"), "text_id").collect())
    mean = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(5)]
    assert mean == sorted(mean) and mean[4] - mean[0] > 1
    good = np.array([r.grade >= 2 for r in rows])
    assert np.mean(good == [r.kept for r in rows]) > good.mean() + 0.1  # keeping everything is right for the good ones
