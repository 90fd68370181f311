"""Aligning the tokens that two tokenizers give for the same text.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text at different places. Two
tokens are linked where their bytes overlap, and the text can be cut into groups where tokens of
both end. The tokens of all texts of a batch are merged in lockstep: one vector holds the place
in A and B of every text, each step moves all of them on, and finished texts leave the vector.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.rows import output_schema, row_slices, text_chunks
from tessera.llm.segments import SegmentEncoder, tokenizer_json
from tessera.session import arrow_batch_bytes, run_dir
from tessera.sources.tables import read_table

# Long texts are merged in stretches of this many A tokens, so no text holds up the others.
STRETCH = 512
# What moves on in a step: bits of a link's entry in ``steps``. A cut is a link where both end.
NEXT_A, NEXT_B = 1, 2
CUT = NEXT_A | NEXT_B
# Memory that a link takes while its batch is measured, in comparison with a byte of text.
LINK_SIZE = 4
# Words that the encoder of A remembers per worker; changes speed, never results.
REMEMBERED = 120_000
# Characters after which a text may be cut for the encoder of B, whose time per character grows with the text.
CUT_AFTER = 400
# Bytes of texts or tokens that Spark hands a worker at a time; they come on top of both tokenizers.
BATCH_BYTES = 4 << 20
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model (0.5 MB), read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts with a SentencePiece model, in stretches of some hundred characters.

    A text may be cut before spaces if no piece has a space after another character.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        bytewise = map(BYTE_PIECE.fullmatch, pieces)
        self.bytes = [bytes.fromhex(m[1]) if m else piece.replace("▁", " ").encode()
                      for m, piece in zip(bytewise, pieces)]
        self.space = self.model.piece_to_id("▁")
        apart = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self.stretches = re.compile(f"(?s: .{{0,{CUT_AFTER}}}[^ ]+)| +[^ ]*" if apart else "(?s:.+)")

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, before which the model adds a space."""
        # The model adds the first space of each stretch, but none to an empty text, which is what a
        # single last space leaves.
        stretches = [stretch[1:] for stretch in self.stretches.findall(" " + text)]
        return b"".join(array("I", ids or [self.space]).tobytes() for ids in self.model.encode(stretches, num_threads=1))


@lru_cache(maxsize=1)
def _encoders(definition: str, model: bytes):
    """Both encoders of a worker process, and the bytes of each token of A and of B."""
    a = SegmentEncoder(definition, plain=True, remembered=REMEMBERED)
    letters = {letter: byte for byte, letter in a.letters.items()}
    vocabulary = a.tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        token_bytes[number] = bytes(letters[c] for c in token if c in letters)
    b = PieceEncoder(model)
    return a, b, pa.array(token_bytes, pa.binary()), pa.array(b.bytes, pa.binary())


def merge_steps(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How to walk through the links of two lists of tokens that cover the same bytes.

    ``ends_a`` and ``ends_b`` are the byte positions where the tokens end, those of several texts
    one after the other; ``starts`` are the A tokens that texts start with. The first link is that
    of both first tokens, and each step says which of the two to move on from a link to the next.
    """
    last = np.append(starts[1:], len(ends_a))
    sizes = last - starts
    parts = -(-sizes // STRETCH)
    i = np.repeat(starts, parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.append(i[1:], len(ends_a))
    j = np.searchsorted(ends_b, np.where(i > 0, ends_a[i - 1], 0), "right")
    # i + j grows with every step, so it gives each link a place of its own.
    steps = np.zeros(len(ends_a) + len(ends_b), np.uint8)
    while len(i):
        a, b = ends_a[i], ends_b[j]
        next_a, next_b = a <= b, b <= a
        steps[i + j] = next_a * np.uint8(NEXT_A) + next_b * np.uint8(NEXT_B)
        i, j = i + next_a, j + next_b
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return steps[steps > 0]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))


def _joined(token_bytes: pa.Array, ids: list[np.ndarray]) -> pa.Array:
    """The bytes of all tokens of each text."""
    lists = _lists(ids, pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, token_bytes.take(lists.values)), b"")


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The tokens of every text by both tokenizers and the links between them; a row per row.

    Columns: the id, ``a_ids`` and ``b_ids`` (arrays) and ``steps`` (binary, a byte per link, in
    order): the first tokens are linked, bit 1 of a step moves on to the next A token and bit 2
    to the next B token. Both bits close a group. A encodes the text after a space, as B does;
    special tokens inside texts are plain text. Null and empty texts, and texts that a tokenizer
    does not keep byte by byte, have no tokens. Null and repeated ids stay; other columns are ignored.
    """
    schema = output_schema(docs, id_col, "a_ids array<int>, b_ids array<int>, steps binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, *token_bytes = _encoders(definition, model)
        sizes_a, sizes_b = (pc.binary_length(table).to_numpy() for table in token_bytes)
        none = np.zeros(0, np.int32)
        for keys, texts in text_chunks(batches):
            spaced = [" " + text for text in texts]
            found = [[np.frombuffer(encode(text), "<u4").astype(np.int32) for text in given]
                     for encode, given in ((a.encode, spaced), (b.encode, texts))]
            whole = pa.array([text.encode() for text in spaced], pa.binary())
            kept_a, kept_b = (pc.equal(_joined(table, ids), whole).to_pylist() for table, ids in zip(token_bytes, found))
            kept = [bool(text) and in_a and in_b for text, in_a, in_b in zip(texts, kept_a, kept_b)]
            a_ids, b_ids = ([row if keep else none for row, keep in zip(ids, kept)] for ids in found)
            counts = np.array([len(ids) for ids in a_ids])
            starts = (np.cumsum(counts) - counts)[counts > 0]
            steps = merge_steps(*(np.cumsum(sizes[np.concatenate(ids)]) for sizes, ids in
                                  ((sizes_a, a_ids), (sizes_b, b_ids))), starts)
            # The last link of a text is the first that moves on from its last A token.
            moved, total = np.cumsum((steps & NEXT_A) > 0), np.cumsum(counts)
            ends = np.where(total > 0, np.searchsorted(moved, total) + 1, 0)
            walks = [steps[start:end].tobytes() for start, end in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([keys, _lists(a_ids, pa.int32()), _lists(b_ids, pa.int32()),
                                              pa.array(walks, pa.binary())], schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


class Links:
    """The links of a batch of aligned texts, as arrays over all its tokens."""

    def __init__(self, batch: pa.RecordBatch):
        a_ids, b_ids, walks = (batch.column(name) for name in ("a_ids", "b_ids", "steps"))
        self.a, self.b = (x.flatten().to_numpy().astype(np.int64) for x in (a_ids, b_ids))
        self.ends_a, self.ends_b = (np.cumsum(x.value_lengths().to_numpy()) for x in (a_ids, b_ids))
        walks = walks.to_pylist()
        self.ends = np.cumsum([len(walk) for walk in walks], dtype=np.int64)
        steps = np.frombuffer(b"".join(walks), np.uint8)
        # The tokens of each link: how often the steps before it moved on.
        self.i, self.j = (np.cumsum(moved) - moved for moved in ((steps & NEXT_A) > 0, (steps & NEXT_B) > 0))
        self.cut = steps == CUT

    def pairs(self) -> np.ndarray:
        """Both ids of each link as one number, B first."""
        return self.b[self.j] << 32 | self.a[self.i]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned texts, a bounded number of links at a time."""
    _encoders.cache_clear()  # a worker that has encoded texts before needs the memory now
    pa.default_memory_pool().release_unused()
    for batch in batches:
        sizes = LINK_SIZE * pc.binary_length(batch.column("steps")).to_numpy()
        for start, length in row_slices(sizes):
            yield batch.slice(start, length)


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links of all texts join an A id and a B id: (pair, n), ``pair`` as in ``Links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            pair, n = np.unique(Links(batch).pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return (aligned.select("a_ids", "b_ids", "steps").mapInArrow(run, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")))


@lru_cache(maxsize=1)
def _stored_counts(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in ascending order, their counts, and whether a count is the highest of its B id."""
    store, path = fs.FileSystem.from_uri(uri)
    table = pq.read_table(path, filesystem=store)
    pair, n = (table[name].to_numpy() for name in ("pair", "n"))
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    if not len(pair):
        return pair, n, n > 0
    _, first, index = np.unique(pair >> 32, return_index=True, return_inverse=True)
    return pair, n, n == np.maximum.reduceat(n, first)[index]


@lru_cache(maxsize=1)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of at most ``bits`` bits in decimal, followed by each of the marks in a list of groups."""
    numbers = np.array([str(i) for i in range(1 << bits)], object)
    return numbers + ",", numbers + "|", numbers + ";"


def _group_lists(links: Links) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""
    inside, after_a, after_b = _decimals(int(max(links.a.max(initial=0), links.b.max(initial=0))).bit_length())
    closed = np.flatnonzero(links.cut)
    groups = []
    for ids, at in ((links.a, links.i), (links.b, links.j)):
        last = np.zeros(len(ids), bool)
        last[at[closed]] = True
        groups.append((last, np.cumsum(last) - last))
    (last_a, group_a), (last_b, group_b) = groups
    # A token comes after all tokens of its kind before it and those of the other kind in earlier groups.
    written = np.empty(len(links.a) + len(links.b), object)
    before = np.concatenate([[0], links.j[closed] + 1])
    written[np.arange(len(links.a)) + before[group_a]] = np.where(last_a, after_a[links.a], inside[links.a])
    written[np.arange(len(links.b)) + links.i[closed][group_b] + 1] = np.where(
        last_b, after_b[links.b], inside[links.b])
    ends = links.ends_a + links.ends_b
    for start, end in zip([0, *ends[:-1]], ends):
        yield "".join(written[start:end].tolist())[:-1]


def alignment_measures(aligned: DataFrame, counts_uri: str, id_col: str = "doc_id") -> DataFrame:
    """How the tokenizers agree on each text, and how usual its links are; a row per row.

    Columns: the id; numbers of A and B tokens, groups and links; ``n_best``, the links whose pair
    of ids is linked most often of all pairs with the same B id (ties included); ``count_sum``, the
    sum of that number over the links; and ``groups_sha256`` of the list of groups, '' without tokens.

    ``counts_uri`` is the stored table of ``count_links``. Each worker reads it whole. Its size does
    not grow with the texts: only tokens that share bytes can be linked, which for vocabularies of
    50,000 and 32,000 tokens are less than 32 million pairs, and mostly a few million are in use.
    """
    schema = output_schema(aligned, id_col, "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                            "count_sum bigint, groups_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = _stored_counts(counts_uri)
        for batch in _batches(batches):
            links = Links(batch)
            used, index = np.unique(links.pairs(), return_inverse=True)
            at = np.searchsorted(pairs, used)[index]

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.append(0, links.ends)])

            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in _group_lists(links)]
            columns = [np.diff(links.ends_a, prepend=0), np.diff(links.ends_b, prepend=0), per_text(links.cut),
                       np.diff(links.ends, prepend=0), per_text(best[at]), per_text(counts[at])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns),
                                              pa.array(digests)], schema.names)

    return aligned.select(id_col, "a_ids", "b_ids", "steps").mapInArrow(run, schema)


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the byte-level tokens of every document with its SentencePiece tokens."""
    folder = run_dir(spark, "token-alignment")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    with arrow_batch_bytes(spark, BATCH_BYTES):
        align_texts(docs, tokenizer_json("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")).write.option(
            "compression", "zstd").parquet(f"{folder}/aligned")
        aligned = spark.read.parquet(f"{folder}/aligned")
        count_links(aligned).write.parquet(f"{folder}/counts")
        alignment_measures(aligned, f"{folder}/counts").write.parquet(f"{folder}/measures")
    return spark.read.parquet(f"{folder}/measures")
