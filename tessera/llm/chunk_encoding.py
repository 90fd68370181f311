"""Encoding and decoding texts with a BPE tokenizer, encoding passages that repeat once.

A text is cut where a rolling hash of its last characters hits a fixed value, so equal
passages in different documents are cut into equal chunks. The ids of a chunk's whole words
are remembered; the words cut in two at a join are encoded anew across it. Each document's
ids are exactly those that the tokenizer gives for its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import map_texts, output_schema, row_slices
from tessera.llm.segments import WHITE, SegmentEncoder, segment_encoder, tokenizer_json
from tessera.sources.tables import read_table

WINDOW = 16  # characters that decide on a cut
MEAN_CHUNK = 512  # a power of two; characters
MAX_CHUNKS = 40_000  # remembered per worker, about 60 MB; changes speed, never results
MULTIPLIER = 0x9E3779B97F4A7C15
WORD_START = re.compile(f" (?=[^{WHITE}])")


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base & (1 << 64) - 1, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(MULTIPLIER, n), _powers(pow(MULTIPLIER, -1, 1 << 64), n)


def cut_points(text: str) -> list[int]:
    """Positions after which ``text`` is cut, which depend only on the characters before each.

    The hash of each window is a difference of two prefix sums of characters times powers.
    """
    if len(text) <= WINDOW:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    up, down = _power_tables(1 << (len(text) - 1).bit_length())
    sums = np.cumsum(codes * down[:len(codes)], dtype=np.uint64)
    windows = (sums[WINDOW:] - sums[:-WINDOW]) * up[WINDOW:len(codes)]
    hit = (windows * np.uint64(MULTIPLIER)) >> np.uint64(64 - MEAN_CHUNK.bit_length() + 1) == 0
    return (np.flatnonzero(hit) + WINDOW + 1).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; see the module's description."""

    def __init__(self, words: SegmentEncoder):
        self.words = words
        self.chunks: dict[str, tuple[str, bytes | None, str]] = {}

    def _chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """The text before a chunk's first word start, the ids of its whole words, the rest.

        The ids are None if no word starts in the chunk.
        """
        known = self.chunks.get(chunk)
        if known is None:
            starts = WORD_START.search(chunk)
            if starts is None:
                known = chunk, None, ""
            else:
                first, last = starts.start(), len(chunk)
                while True:  # the first start was found, so this ends there at the latest
                    last = chunk.rfind(" ", first, last)
                    if WORD_START.match(chunk, last):
                        break
                known = chunk[:first], self.words.encode(chunk[first:last]), chunk[last:]
            if len(self.chunks) >= MAX_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = known
        return known

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        cuts = cut_points(text)
        if not cuts:
            return self.words.encode(text)
        parts, open_text = [], []
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            head, ids, tail = self._chunk(text[start:end])
            open_text.append(head)
            if ids is not None:
                parts += [self.words.encode("".join(open_text)), ids]
                open_text = [tail]
        parts.append(self.words.encode("".join(open_text)))
        return b"".join(parts)


@lru_cache(maxsize=2)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return ChunkEncoder(segment_encoder(definition))


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token ids of every text: (id, ids array<int>), one row per row of ``docs``.

    ``definition`` is the tokenizer's JSON. No special tokens are added; the strings of
    special tokens inside a text get their own ids. A null or empty text has no ids. Null
    and repeated ids are kept as they are, other columns are ignored.
    """
    def make():
        encoder = chunk_encoder(definition)
        return lambda text: (np.frombuffer(encoder.encode(text), "<u4").astype(np.int32),)

    return map_texts(docs, id_col, text_col, "ids array<int>", make)


def decode_texts(encoded: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that each list of ids stands for: (id, ids, text), special tokens included.

    Word tokenizers give lower-case texts with single spaces. Null ids have the empty text.
    """
    schema = output_schema(encoded, id_col, "ids array<int>, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = chunk_encoder(definition).words.tokenizer.decode
        for batch in batches:
            sizes = 4 * pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, length in row_slices(sizes):
                part = batch.slice(start, length)
                texts = [decode(ids or [], skip_special_tokens=False) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 schema.names)

    return encoded.select(F.col(id_col), F.col(ids_col).alias("ids")).mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, definition: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded text in UTF-8. Rows as in ``encode_texts``.
    """
    decoded = decode_texts(encode_texts(docs, definition, id_col, text_col), definition, id_col)
    return decoded.select(id_col, F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with the lower-case word tokenizer."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return encoding_digests(docs, tokenizer_json("word_bpe_49k.json"))
