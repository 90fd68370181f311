r"""Quality rules: fixed limits on a text's shape, then a calibrated linear model.

The model is a logistic regression on hashed word and character n-grams, fitted on labelled
documents. A part of them that it never saw turns its output into probabilities. Words are
runs of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_ordinal, labelled_sample, sigmoid
from tessera.llm.rows import map_texts
from tessera.llm.text_features import ODD, WORD, hashed_grams, linear_score, sample_matrix, word_hashes
from tessera.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5
SAMPLE_PER_LABEL = 1500
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed n-grams, and the slope and threshold that make a probability."""

    weights: np.ndarray
    slope: float
    threshold: float

    def probability(self, grams: tuple[np.ndarray, np.ndarray]) -> float:
        return float(sigmoid(self.slope * linear_score(self.weights, grams) - self.threshold))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel | None:
    """Fit on at most ``per_label`` documents with each label; every fifth one calibrates.

    Without documents of both labels there is no model.
    """
    x, y = sample_matrix(labelled_sample(docs, labels, F.col(label_col), 2, per_label, id_col, text_col))
    if len(np.unique(y)) < 2:
        return None
    order = np.lexsort((x[:, 0], y))  # labels alternate between the parts evenly
    x, y = x[order], y[order]
    apart = np.arange(len(y)) % 5 == 0
    weights, _ = fit_ordinal(x[~apart], y[~apart], 2, penalty=1e-2)
    slope, threshold = fit_ordinal((x[apart] @ weights)[:, None], y[apart], 2)
    return QualityModel(weights, float(slope[0]), float(threshold[0]))


def count_repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * ODD + hashes[1:-1]) * ODD + hashes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.zeros(len(windows), bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    marked = np.zeros(len(hashes), bool)
    for shift in range(3):
        marked[shift:shift + len(starts)] |= starts
    return int(marked.sum())


def count_repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def apply_quality_rules(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Per row: id, word and line counts, ``base_failed``, ``kept`` and ``probability`` of good quality.

    A text with fewer than 50 words, or with over half of them in repeated windows of three,
    fails; the model decides about the rest, and without one they are kept. A null text has no
    words. Rows are judged one by one whatever their id; other columns are ignored.
    """
    def make():
        def describe(text: str) -> tuple:
            words = WORD.findall(text)
            hashes = word_hashes(words)
            repeated = count_repeated_words(hashes)
            failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
            probability = model.probability(hashed_grams(text, hashes)) if model else 1.0
            return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), count_repeated_lines(text),
                    repeated, failed, not failed and probability >= LEAST_PROBABILITY, probability)

        return describe

    return map_texts(docs, id_col, text_col,
                     "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                     "base_failed boolean, kept boolean, probability double", make)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the labelled documents and judge all."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return apply_quality_rules(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
