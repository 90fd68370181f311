"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, and digits and signs used
as letters, become the letters they stand for. At the end of a word they can also be just
signs, so both readings are looked up. The lexicon holds words and beginnings of
words that are far more frequent in documents labelled toxic; an Aho-Corasick automaton finds
them all in one pass, the longest first, so a harmless phrase can cover a term in it. The sum
of the weights found and its share of the text's words give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_ordinal, labelled_sample, sigmoid
from tessera.llm.rows import ROWS_AT_ONCE
from tessera.sources.tables import read_table

THRESHOLD = 0.7
SAMPLE_PER_LABEL = 4000
PREFIX_LENGTHS = range(4, 9)
LEAST_EVIDENCE = 14.0  # log-likelihood ratio a term needs

# Cyrillic and Greek letters and the Latin ones they look like.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁɡαβεικνορτυχω", "abekmhopctyxijsdgabeiknoptuxw")
# Digits and signs and the letters they stand for inside words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
LETTERS = str.maketrans(STAND_INS)
STAND_IN = re.compile(r"[013457@$](?=[013457@$]*[^\W\d_])")
# A word of stand-ins only has a sign inside, which prices and other numbers have not.
ALL_STAND_INS = re.compile(r"(?<![\w@$])(?=[013457@$]+[@$][013457@$])[013457@$]++(?!\w)")
# A word, and the digits and signs that end it.
WORD = re.compile(r"([^\W\d_]++)((?:[013457@$]++(?!\w))?)")

# Phrases in which a word that can insult does not.
HARMLESS = ("trash can", "trash bin", "clown fish", "idiot proof", "pathetic fallacy", "pond scum")


def word_readings(text: str) -> list[tuple[str, str]]:
    """The words of a text in lower case, written in the letters they are meant to be read as.

    Each comes without and with the digits and signs at its end; those become letters, too.
    """
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(LOOKALIKES)
    text = ALL_STAND_INS.sub(lambda m: m[0].translate(LETTERS), text)
    found = WORD.findall(STAND_IN.sub(lambda m: STAND_INS[m[0]], text))
    return [(word, word + end.translate(LETTERS) if end else word) for word, end in found]


def folded_words(text: str) -> list[str]:
    """The words of a text without digits and signs at their ends; see ``word_readings``."""
    return [word for word, _ in word_readings(text)]


def _terms(text: str) -> set[str]:
    """Words, closed by a space, and beginnings of words of a text."""
    words = set(folded_words(text))
    return {w + " " for w in words} | {w[:n] for w in words for n in PREFIX_LENGTHS if len(w) > n}


def _count_terms(sample: DataFrame, only: set[str] | None = None) -> DataFrame:
    """In how many texts of the sample each term occurs (term, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = _terms(text)
                counts.update(terms if only is None else terms & only)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                          pa.array(counts.values(), pa.int64())], ["term", "n"])

    return sample.select("text").mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=2)
def _automaton(lexicon: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon:
        automaton.add_word(" " + term, weight)
    for phrase in HARMLESS:
        automaton.add_word(" " + phrase.replace(" ", "  ") + " ", 0.0)
    automaton.make_automaton()
    return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, and how their sum and density make a score."""

    lexicon: tuple[tuple[str, float], ...] = ()
    weights: tuple[float, float] = (1.0, 1.0)
    threshold: float = 4.0

    def _weight(self, words: list[str]) -> float:
        """Summed weights of the terms in a row of words."""
        return sum(weight for _, weight in _automaton(self.lexicon).iter_long(" " + "  ".join(words) + " "))

    def features(self, text: str) -> tuple[float, float]:
        """Logarithms of the summed weights and of their sum per hundred words."""
        words = [word if word == longer or self._weight([word]) >= self._weight([longer]) else longer
                 for word, longer in word_readings(text)]
        total = self._weight(words)
        return float(np.log1p(total)), float(np.log1p(100 * total / max(1, len(words))))

    def scores(self, texts: list[str]) -> np.ndarray:
        found = np.array([self.features(text) for text in texts]).reshape(-1, 2)
        return sigmoid(found @ np.array(self.weights) - self.threshold)

    def score(self, text: Column) -> Column:
        """Score column from 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            parts = [model.scores(texts.iloc[i:i + ROWS_AT_ONCE].tolist()) for i in range(0, len(texts), ROWS_AT_ONCE)]
            return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

        return score(F.coalesce(text, F.lit("")))


def _evidence(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> np.ndarray:
    """Log-likelihood ratio of counts ``a`` of ``n_a`` against ``b`` of ``n_b`` texts."""
    rate = (a + b) / (n_a + n_b)
    return 2 * (a * np.log(np.maximum(a, 1e-9) / (n_a * rate)) + b * np.log(np.maximum(b, 1e-9) / (n_b * rate)))


def _shared(terms: pd.Index, counts: np.ndarray) -> np.ndarray:
    """True for words, and for beginnings that are more frequent than any one word with them."""
    most: dict[str, float] = {}
    for term, count in zip(terms, counts):
        if term.endswith(" "):
            for n in PREFIX_LENGTHS:
                most[term[:n]] = max(most.get(term[:n], 0), count)
    return np.array([t.endswith(" ") or c > most.get(t, 0) for t, c in zip(terms, counts)], bool)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn terms and score from at most ``per_label`` documents with each label (0 and 1).

    Without documents of both labels there are no terms, and no text is toxic.
    """
    sample = labelled_sample(docs, labels, F.col(label_col), 2, per_label, id_col, text_col)
    sizes = {row.grade: row.n for row in sample.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    toxic = (_count_terms(sample.where("grade = 1")).where(F.col("n") >= max(3, sizes[1] // 500))
             .toPandas().set_index("term")["n"])
    clean = _count_terms(sample.where("grade = 0"), set(toxic.index)).toPandas().set_index("term")["n"]
    a, b = toxic.to_numpy(float), clean.reindex(toxic.index, fill_value=0).to_numpy(float)
    weights = np.log((a + 0.5) / (sizes[1] + 1)) - np.log((b + 0.5) / (sizes[0] + 1))
    kept = (_evidence(a, b, sizes[1], sizes[0]) > LEAST_EVIDENCE) & (weights > 1.5) & _shared(toxic.index, a)
    model = ToxicityModel(tuple(zip(toxic.index[kept].tolist(), weights[kept].tolist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*model.features(text), grade) for text, grade in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_pylist([dict(zip("xyg", map(float, row))) for row in found],
                                             pa.schema([(c, pa.float64()) for c in "xyg"]))

    points = sample.mapInArrow(run, "x double, y double, g double").toPandas().to_numpy()
    slopes, thresholds = fit_ordinal(points[:, :2], points[:, 2], 2)
    return ToxicityModel(model.lexicon, tuple(slopes.tolist()), float(thresholds[0]))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, never used to learn; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labels that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out()))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7 on).

    Null texts are scored as empty ones. Rows that repeat an id are scored one by one, a null id is
    not held out, and other columns are ignored.
    """
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"), model.score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Drop the rows whose text is predicted toxic, whatever their ids; all columns stay as they are.

    Null texts are scored as empty ones.
    """
    return docs.where(model.score(F.col(text_col)) < THRESHOLD)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from two thirds of the labels and score every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return score_documents(docs, fit_on_tables(docs, read_table(spark, base_dir, "labels")))
