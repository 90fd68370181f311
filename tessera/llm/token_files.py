"""Token files with random access: directly addressable codes.

A token id is cut into bytes, lowest first. Level k holds byte k of every id that has one, a
bitmap that says which ids go on in the next level, and a rank directory with the number of
set bits before every 512th bit. The place of an id's next byte is the rank of its bit, so
any token is found with one short read per level, and frequent (small) ids take one byte.

Layout, all integers little-endian: MAGIC; sizes of the sections as 64-bit integers (their
count first); the sections: document ids (an Arrow stream), the end of each document in
tokens (64-bit), then codes, bitmap and rank directory (64-bit) of each level.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import output_schema, text_chunks
from tessera.llm.segments import segment_encoder, tokenizer_json
from tessera.llm.shared_files import open_shared, write_shared
from tessera.session import run_dir
from tessera.sources.tables import read_table

MAGIC = b"TOKDAC01"
RANK_BITS = 512
TOKENS_PER_FILE = 16_000_000
TOKENS_PER_READ = 1_000_000


def encode_levels(ids: np.ndarray) -> list[bytes]:
    """Codes, bitmap and rank directory of each level, for unsigned 32-bit ``ids``."""
    sections = []
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) \
            if len(more) else np.zeros(0, np.int64)
        ranks = np.cumsum(blocks) - blocks
        sections += [ids.astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.astype("<i8").tobytes()]
        if not more.any():
            return sections
        ids = ids[more] >> np.uint32(8)


class TokenFile:
    """Reads documents and tokens of one file without decoding what lies before them."""

    def __init__(self, uri: str):
        self.file = open_shared(uri)
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        count = int.from_bytes(self.file.read_at(8, len(MAGIC)), "little")
        sizes = np.frombuffer(self.file.read_at(8 * count, len(MAGIC) + 8), "<i8")
        first = len(MAGIC) + 8 + 8 * count
        self.sections = [(first + int(end - size), int(size)) for size, end in zip(sizes, np.cumsum(sizes))]
        offset, size = self.sections[0]
        with pa.ipc.open_stream(self.file.read_at(size, offset)) as stream:
            self.doc_ids = stream.read_all().column(0).combine_chunks()
        offset, size = self.sections[1]
        self.ends = np.frombuffer(self.file.read_at(size, offset), "<i8")

    def _read(self, section: int, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(end - start, self.sections[section][0] + start), np.uint8)

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids at positions ``start`` to ``end`` (exclusive) of the file."""
        if start >= end:
            return np.zeros(0, np.uint32)
        codes, bitmap, ranks = (2 + 3 * level + k for k in range(3))
        ids = self._read(codes, start, end).astype(np.uint32)
        block = start // RANK_BITS
        bits = np.unpackbits(self._read(bitmap, block * RANK_BITS // 8, (end + 7) // 8), bitorder="little")
        skipped = start - block * RANK_BITS
        more = bits[skipped:skipped + end - start].astype(bool)
        if more.any():
            rank = int(self._read(ranks, 8 * block, 8 * block + 8).view("<i8")[0]) + int(bits[:skipped].sum())
            ids[more] |= self.tokens(rank, rank + int(more.sum()), level + 1) << np.uint32(8)
        return ids


def _write_file(folder: str, doc_ids: list[pa.Array], lengths: list[int], ids: list[bytes]) -> str:
    column = pa.concat_arrays(doc_ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("id", column.type)])) as stream:
        stream.write_batch(pa.RecordBatch.from_arrays([column], ["id"]))
    sections = [sink.getvalue().to_pybytes(), np.cumsum(lengths, dtype="<i8").tobytes(),
                *encode_levels(np.frombuffer(b"".join(ids), "<u4"))]
    sizes = np.array([len(sections), *map(len, sections)], "<i8").tobytes()
    return write_shared(folder, ".tokens", [MAGIC, sizes, *sections])


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Encode all texts and write them in ascending id order; returns the table of files.

    The table (uri, n_tokens, start) is stored in ``folder`` too; ``start`` counts the
    tokens of all files before. ``end_id`` closes each document, so a null or empty text
    has one token. Rows without an id come first; rows that share an id stay next to each
    other. Documents are sorted by key ranges, and no task holds more than one file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = segment_encoder(definition)
        end = end_id.to_bytes(4, "little")
        part, number, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, ids = [], [], []

        def flush() -> pa.RecordBatch:
            uri = _write_file(folder, doc_ids, lengths, ids)
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "uri": [uri], "n_tokens": [held]})

        for keys, texts in text_chunks(batches):
            encoded = [encoder.encode(text) + end for text in texts]
            doc_ids.append(keys)
            ids += encoded
            lengths += [len(x) // 4 for x in encoded]
            held += sum(len(x) for x in encoded) // 4
            if held >= tokens_per_file:
                yield flush()
                number, held, doc_ids, lengths, ids = number + 1, 0, [], [], []
        if doc_ids:
            yield flush()

    (docs.select(F.col(id_col), F.col(text_col))
     .repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
     .mapInArrow(write, "part bigint, number bigint, uri string, n_tokens bigint")
     .write.parquet(f"{folder}/files"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.sparkSession.read.parquet(f"{folder}/files")
            .select("uri", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")))


def read_token_files(files: DataFrame, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the ``files``: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``docs`` only gives the type of the id. The checksum is an unsigned crc32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    schema = output_schema(docs, id_col, "start bigint, n_tokens bigint, ids_crc32 bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, first = TokenFile(row["uri"]), 0
                starts = np.concatenate([[0], source.ends[:-1]])
                while first < len(starts):
                    # whole documents of about TOKENS_PER_READ tokens
                    last = max(first + 1, int(np.searchsorted(source.ends, starts[first] + TOKENS_PER_READ)))
                    ends = source.ends[first:last]
                    ids = source.tokens(int(starts[first]), int(ends[-1])).astype("<u4")
                    pieces = np.split(ids, ends[:-1] - starts[first])
                    yield pa.RecordBatch.from_arrays(
                        [source.doc_ids[first:last], pa.array(starts[first:last] + row["start"]),
                         pa.array(ends - starts[first:last]),
                         pa.array([zlib.crc32(piece.data) for piece in pieces], pa.int64())],
                        schema.names)
                    first = last

    # one task for each file or so
    spread = files.repartition(max(1, files.count())).select("uri", "start")
    return spread.mapInArrow(read, schema)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as byte-level BPE ids and list them as read from the files."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    files = write_token_files(docs, run_dir(spark, "token-files"),
                              tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files, docs)
