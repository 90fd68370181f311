"""Packing keeps every token once, fills sequences and leaves no padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import SEQUENCE, ids_crc32, pack, pack_documents
from tessera.llm.segments import tokenizer_json


def test_every_token_lies_in_one_piece():
    rng = np.random.default_rng(7)
    for lengths in ([1], [4096], [4097, 1, 1], [1] * 9000, rng.integers(1, 9000, 700).tolist()):
        sequences = pack(lengths)
        covered = [np.zeros(n, int) for n in lengths]
        for sequence in sequences:
            size = sum(length for _, _, length in sequence)
            assert size <= SEQUENCE and size & (size - 1) == 0
            for doc, start, length in sequence:
                covered[doc][start:start + length] += 1
        assert all((c == 1).all() for c in covered)


def test_a_sequence_cuts_at_most_one_document():
    lengths = np.random.default_rng(3).integers(1, 4096, 3000).tolist()
    sequences = pack(lengths)
    assert sum(map(len, sequences)) <= len(lengths) + len(sequences)


def test_pieces_hold_the_ids_of_whole_texts(spark):
    long_text = "the cat sat on the mat, " * 3000  # made up for the test
    rows = [(1, "a b", "x"), (2, None, "y"), (2, "", "y"), (None, long_text, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, offset string").repartition(2)
    out = pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=2).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = sorted((str(i), plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    for row in out:
        assert any(
            key == str(row.doc_id) and len(ids) == row.doc_tokens and ids[row.start:row.start + row.length] == row.ids
            for key, ids in wanted)
        assert len(row.ids) == row.length
    assert sum(r.length for r in out) == sum(len(ids) for _, ids in wanted)
    by_sequence = {}
    for row in out:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]


def test_digests_of_ids(spark):
    lists = [[1, 2, 3], [], [49_000], list(range(5000))]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i int, ids array<int>").coalesce(1)
    assert {r.i: r.crc for r in rows.select("i", ids_crc32("ids").alias("crc")).collect()} == {
        i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(lists)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=2).count() == 0
