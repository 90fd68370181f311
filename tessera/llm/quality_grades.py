"""Quality grades by ordinal regression on graded ratings.

One set of weights on hashed text features is shared by all grades, and ordered thresholds
part them (a cumulative-link model). It gives each document an expected grade and the
probability of reaching the grade wanted, by which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_ordinal, labelled_sample, sigmoid
from tessera.llm.rows import map_texts
from tessera.llm.text_features import WORD, hashed_grams, linear_score, sample_matrix, word_hashes
from tessera.sources.tables import read_table

GRADES = 3
RATED_GRADES = 5
WANTED_GRADE = 1
LEAST_PROBABILITY = 0.5
SAMPLE_PER_GRADE = 1000


@dataclass(frozen=True)
class GradeModel:
    """P(grade > k) = sigmoid(features @ weights - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeding(self, text: str) -> np.ndarray:
        """The probabilities of a grade over 0, over 1, and so on."""
        grams = hashed_grams(text, word_hashes(WORD.findall(text)))
        return sigmoid(linear_score(self.weights, grams) - self.thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, grade: Column, grades: int = GRADES, id_col: str = "doc_id",
               text_col: str = "text", per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on at most ``per_grade`` documents of each grade from 0 to ``grades`` - 1.

    Without ratings every grade is as likely as any other.
    """
    x, y = sample_matrix(labelled_sample(docs, ratings, grade, grades, per_grade, id_col, text_col))
    if not len(y):
        return GradeModel(np.zeros(x.shape[1]), -np.log(np.arange(grades - 1, 0, -1) / np.arange(1, grades)))
    return GradeModel(*fit_ordinal(x, y, grades, penalty=1e-3))


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int = WANTED_GRADE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, ``expected_grade``, ``probability`` of at least the grade ``wanted``, ``kept``.

    Rows with a probability of at least 0.5 are kept. Null texts are graded like empty ones,
    each row by itself whatever its id; other columns are ignored.
    """
    def make():
        def describe(text: str) -> tuple:
            exceeding = model.exceeding(text)
            probability = float(exceeding[wanted - 1])
            return float(exceeding.sum()), probability, probability >= LEAST_PROBABILITY

        return describe

    return map_texts(docs, id_col, text_col, "expected_grade double, probability double, kept boolean", make)


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every document: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return grade_documents(docs, fit_grades(docs, read_table(spark, base_dir, "labels"), grade))


def documents_by_rated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every document from 0 to 4, as people graded other texts; ungraded texts are not used.

    A document is kept if it likely deserves a 2 or more.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    rated = read_table(spark, base_dir, "graded_texts", ["text_id", "text", "grade"]).distinct()
    model = fit_grades(rated, rated.select("text_id", "grade"), F.col("grade"), RATED_GRADES, id_col="text_id")
    return grade_documents(docs, model, wanted=2)
