"""Encoding, decoding and token files against the plain tokenizers applied to whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tests.conftest import data_dir
from tokenizers import Tokenizer

from tessera.llm.chunk_encoding import decode_texts, document_encoding_digests, encode_texts, encoding_digests
from tessera.llm.segments import tokenizer_json
from tessera.llm.token_files import TokenFile, document_token_files, read_token_files, write_token_files

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def tokenizer(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_padding()
    found.no_truncation()
    return found


def made_up_texts():
    """Odd texts, and long ones that share passages, so that chunks repeat and are cut in new places."""
    draw = random.Random(5)
    words = ["the", "Tokenizer's", "naïve", "don't", "3.14", "日本語", "🙂🙂", "x" * 60, "\n\n", "", "<|endoftext|>", "a,b;c", "É"]
    passages = [" ".join(draw.choices(words, k=400)) for _ in range(4)]
    mixed = ["".join(draw.choices(passages, k=5))[draw.randrange(50):] for _ in range(12)]
    return [None, "", " ", "\n", "a", "  two  spaces ", "\x00", "word " * 30_000, "y" * 20_000, *mixed, mixed[0]]


@pytest.mark.parametrize("name", NAMES)
def test_ids_and_texts_equal_the_tokenizers(spark, name):
    texts, plain = made_up_texts(), tokenizer(name)
    rows = [*enumerate(texts), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(*row, "z", [0]) for row in rows], "doc_id bigint, text string, n_tokens string, ids array<int>")
    wanted = sorted(((i, plain.encode(t or "", add_special_tokens=False).ids) for i, t in rows), key=str)
    encoded = encode_texts(docs.repartition(2), tokenizer_json(name))
    assert sorted(map(tuple, encoded.collect()), key=str) == wanted
    decoded = decode_texts(encoded, tokenizer_json(name)).collect()
    assert all(r.text == plain.decode(r.ids, skip_special_tokens=False) for r in decoded)
    if name.startswith("byte"):  # keeps texts as they are
        assert sorted(((r.doc_id, r.text) for r in decoded), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert encoding_digests(docs.limit(0), tokenizer_json(name)).collect() == []


def test_digests_of_stored_documents(spark):
    plain, base = tokenizer(NAMES[0]), data_dir("odd")
    wanted = []
    for doc_id, text in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        wanted.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                       hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, document_encoding_digests(spark, base).collect())) == sorted(wanted)


def expected_files(rows):
    """Positions and checksums of documents in ascending id order, each closed by id 0."""
    plain, at, wanted = tokenizer(NAMES[1]), 0, []
    for doc_id, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return wanted


def test_token_files(spark, tmp_path):
    rows = [*enumerate(made_up_texts() + ["short text"] * 1200)]
    docs = spark.createDataFrame([(*row, "z") for row in rows], "doc_id bigint, text string, start string")
    files = write_token_files(docs.repartition(3), str(tmp_path / "out"), tokenizer_json(NAMES[1]), 0, tokens_per_file=5000)
    assert sorted(map(tuple, read_token_files(files, docs).collect())) == expected_files(rows)
    assert files.count() > 1
    for row in files.collect():  # single tokens, found without reading what lies before
        source = TokenFile(row.uri)
        whole = source.tokens(0, row.n_tokens)
        for place in range(0, row.n_tokens, 997):
            assert source.tokens(place, place + 1).tolist() == [whole[place]]


def test_token_files_of_rows_without_ids_and_of_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (2, None), (2, None), (None, "a")], "doc_id bigint, text string")
    got = read_token_files(write_token_files(docs, str(tmp_path / "a"), tokenizer_json(NAMES[1]), 0), docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected_files([(None, "a"), (None, "a"), (2, ""), (2, "")]), key=str)
    none = docs.limit(0)
    assert read_token_files(write_token_files(none, str(tmp_path / "b"), tokenizer_json(NAMES[1]), 0), none).collect() == []


def test_files_of_stored_documents(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert sorted(map(tuple, document_token_files(spark, base).collect())) == expected_files(rows)
