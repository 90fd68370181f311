"""Hashed word and character n-grams of a text, summed or scored without a vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BITS = 11  # for each of the two parts, so 4096 features in all
SIZE = 1 << BITS
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def hashed_grams(text: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and word pairs, and of its runs of three bytes.

    ``hashes`` are those of its words. A word repeated at once is the same pair for all words.
    """
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(0), hashes[:-1] * ODD + hashes[1:])
    words = (np.concatenate([hashes, pairs]) * ODD) >> np.uint64(64 - BITS)
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    runs = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:] if len(data) > 2 else data[:0]
    return words.astype(np.int64), ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)


def frequencies(text: str) -> np.ndarray:
    """Share of each bucket among the text's word grams, then among its character grams."""
    grams = hashed_grams(text, word_hashes(WORD.findall(text)))
    return np.concatenate([np.bincount(g, minlength=SIZE) / max(1, len(g)) for g in grams]).astype(np.float32)


def linear_score(weights: np.ndarray, grams: tuple[np.ndarray, np.ndarray]) -> float:
    """``frequencies @ weights`` without making the vector."""
    words, runs = grams
    return float((weights[words].sum() / max(1, len(words)) + weights[SIZE + runs].sum() / max(1, len(runs))))


def sample_matrix(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies and grades of a bounded sample (text, grade), gathered on the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [frequencies(text).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), batch.column(1)], ["x", "grade"])

    rows = sample.select("text", "grade").mapInArrow(run, "x binary, grade int").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, 2 * SIZE)
    return x, rows["grade"].to_numpy(int)
