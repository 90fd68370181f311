"""Packing documents into fixed-length training sequences by non-negative least squares.

Lengths are grouped into 32 classes. Every combination of up to four classes that fills a
sequence is a column of a small matrix; non-negative least squares finds how often to use
each so that together they use up the histogram of lengths. The counts are rounded down, and
the documents left over fill the gaps, cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.rows import output_schema, text_chunks
from tessera.llm.segments import segment_encoder, tokenizer_json
from tessera.sources.tables import read_table

SEQUENCE = 4096
CLASSES = 32
MAX_PARTS = 4
TOKENS_PER_BLOCK = 8_000_000

# A piece: (document, start in it, length)
Piece = tuple[int, int, int]


@lru_cache(maxsize=1)
def filling_combinations() -> np.ndarray:
    """A row per class, a column per combination of 1 to MAX_PARTS classes that add up to all."""
    chosen = [c for n in range(1, MAX_PARTS + 1)
              for c in combinations_with_replacement(range(1, CLASSES + 1), n) if sum(c) == CLASSES]
    matrix = np.zeros((CLASSES, len(chosen)))
    for column, classes in enumerate(chosen):
        for c in classes:
            matrix[c - 1, column] += 1
    return matrix


def solve_counts(histogram: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """How often to use each combination: least squares with counts of at least 0, rounded down.

    Coordinate descent: each count in turn takes its best value given the others.
    """
    matrix = filling_combinations()
    norms = (matrix ** 2).sum(axis=0)
    counts, rest = np.zeros(matrix.shape[1]), histogram.astype(float)
    for _ in range(sweeps):
        for j in range(matrix.shape[1]):
            step = max(-counts[j], matrix[:, j] @ rest / norms[j])
            if step:
                counts[j] += step
                rest -= step * matrix[:, j]
    return np.floor(counts + 1e-6).astype(int)


def pack(lengths: list[int]) -> list[list[Piece]]:
    """Pack documents of these lengths; returns the pieces of each sequence in order.

    Every token lies in one piece. All sequences are full but those of the last tokens,
    which are cut into powers of two, so nothing is padded.
    """
    by_class: list[list[Piece]] = [[] for _ in range(CLASSES)]
    width = SEQUENCE // CLASSES
    full = []
    for doc, length in enumerate(lengths):
        whole = length - length % SEQUENCE
        full += [[(doc, start, SEQUENCE)] for start in range(0, whole, SEQUENCE)]
        if length > whole:
            by_class[(length - whole - 1) // width].append((doc, whole, length - whole))
    planned = []
    matrix = filling_combinations()
    for column, count in enumerate(solve_counts(np.array([len(c) for c in by_class]))):
        classes = np.repeat(np.arange(CLASSES), matrix[:, column].astype(int)).tolist()
        for _ in range(count):
            if any(len(by_class[c]) < classes.count(c) for c in classes):
                break  # rounding asked for more than there is
            planned.append([by_class[c].pop() for c in classes])
    spare = [piece for pieces in by_class for piece in pieces]  # the longest are taken first
    while planned:
        sequence = planned.pop()
        gap = SEQUENCE - sum(length for _, _, length in sequence)
        while gap and (spare or planned):
            if not spare:
                spare = planned.pop()
            doc, start, length = spare.pop()
            used = min(gap, length)
            sequence.append((doc, start, used))
            if used < length:
                spare.append((doc, start + used, length - used))
            gap -= used
        if gap:
            spare = sequence
        else:
            full.append(sequence)
    return full + _in_powers_of_two(spare)


def _in_powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Join the pieces into full sequences, then the rest into ones of 2048, 1024, ... tokens."""
    left = sum(length for _, _, length in pieces)
    sequences, waiting = [], pieces[::-1]
    while left:
        gap = size = min(SEQUENCE, 1 << (left.bit_length() - 1))
        sequence = []
        while gap:
            doc, start, length = waiting.pop()
            used = min(gap, length)
            sequence.append((doc, start, used))
            if used < length:
                waiting.append((doc, start + used, length - used))
            gap -= used
        sequences.append(sequence)
        left -= size
    return sequences


def pack_documents(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", tokens_per_block: int = TOKENS_PER_BLOCK) -> DataFrame:
    """Encode all texts and pack them into sequences of at most 4096 tokens; a row per piece.

    Columns: the id, ``start`` and ``length`` of the piece in its document, its token ``ids``,
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` in that sequence. A sequence is
    the ids of its pieces, joined by offset. ``end_id`` closes each document, so a null or
    empty text has one token. Null and repeated ids are packed like others.

    Each task packs its own documents in blocks of about ``tokens_per_block`` tokens, by the
    histogram of the whole block, so nothing is shuffled and memory is bounded.
    """
    schema = output_schema(docs, id_col, "start bigint, length bigint, ids array<int>, "
                                         "doc_tokens bigint, sequence_id bigint, offset bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = segment_encoder(definition)
        end = end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 36
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            rows, pieces = [], []
            for sequence in pack([len(x) // 4 for x in ids]):
                offset = 0
                for doc, start, length in sequence:
                    pieces.append(memoryview(ids[doc])[4 * start:4 * (start + length)])
                    rows.append((doc, start, length, len(ids[doc]) // 4, next_id, offset))
                    offset += length
                next_id += 1
            doc, start, length, *columns = map(pa.array, zip(*rows))
            ends = np.cumsum([0, *length.to_pylist()], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<i4"))
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys).take(doc), start, length, tokens, *columns],
                                              schema.names)

        for doc_ids, texts in text_chunks(batches):
            encoded = [encoder.encode(text) + end for text in texts]
            keys.append(doc_ids)
            ids += encoded
            held += sum(map(len, encoded)) // 4
            if held >= tokens_per_block:
                yield flush()
                keys, ids, held = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids, taken as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    tokens = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
    return pa.array([zlib.crc32(tokens[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents, encoded with the lower-case word tokenizer and closed by id 2.

    Each piece has ``ids_crc32`` in place of its ids.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    packed = pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return packed.select(*(ids_crc32("ids").alias("ids_crc32") if c == "ids" else c for c in packed.columns))
