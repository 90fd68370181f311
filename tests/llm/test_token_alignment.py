"""Alignment against a walk over byte ranges, with both tokenizers applied to whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tests.conftest import data_dir
from tokenizers import Tokenizer

from tessera.llm import token_alignment
from tessera.llm.segments import tokenizer_json
from tessera.llm.token_alignment import (align_texts, alignment_measures, count_links, document_alignment, merge_steps,
                                         piece_model)
from tessera.session import BATCH_BYTES_CONF
from tessera.sources.tables import read_table

# Made up for the test.
ODD = ["", None, "a", "  two  spaces \n\n", "<|endoftext|> <s> </s>", "ﬁ é é 日本語 🙂🙂", "a▁b", "\x00\t", "tokenizer " * 900,
       "x" * 3000, "same", "same"]


def brute_force(rows):
    """Measures of each (id, text) from plain byte ranges and all pairs that overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    aligned, counts = [], Counter()
    for doc_id, text in rows:
        if not text or "▁" in text:
            aligned.append((doc_id, None))
            continue
        whole = " " + text
        found = a.encode(whole, add_special_tokens=False)
        # Characters of several tokens have the same offsets, so bytes are counted by the tokens' letters.
        size_a = [len(token) for token in found.tokens]
        ids_b = b.encode(text)
        size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        ends_a, ends_b = np.cumsum(size_a).tolist(), np.cumsum(size_b).tolist()
        assert ends_a[-1] == ends_b[-1] == len(whole.encode())
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, links, start = [], [], 0
        i = j = 0
        for cut in cuts:
            end_i, end_j = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            groups.append(f"{','.join(map(str, found.ids[i:end_i]))}|{','.join(map(str, ids_b[j:end_j]))}")
            links += [(found.ids[x], ids_b[y]) for x in range(i, end_i) for y in range(j, end_j)
                      if max(ends_a[x] - size_a[x], ends_b[y] - size_b[y]) < min(ends_a[x], ends_b[y])]
            i, j, start = end_i, end_j, cut
        counts.update(links)
        aligned.append((doc_id, (len(found.ids), len(ids_b), groups, links)))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [(doc_id, 0, 0, 0, 0, 0, 0, "") if found is None else
            (doc_id, *found[:2], len(found[2]), len(found[3]), sum(counts[link] == best[link[1]] for link in found[3]),
             sum(counts[link] for link in found[3]), hashlib.sha256(";".join(found[2]).encode()).hexdigest())
            for doc_id, found in aligned]


def in_order(rows):
    return sorted((tuple(row) for row in rows), key=str)


@pytest.fixture
def tokenizers():
    return tokenizer_json("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")


def test_unusual_texts(spark, tokenizers, tmp_path):
    rows = [*enumerate(ODD), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id bigint, text string, steps string, a_ids int")
    aligned = align_texts(docs.repartition(3), *tokenizers)
    count_links(aligned).write.parquet(f"{tmp_path}/counts")
    assert in_order(alignment_measures(aligned, f"{tmp_path}/counts").collect()) == in_order(brute_force(rows))


def test_no_texts(spark, tokenizers, tmp_path):
    aligned = align_texts(spark.createDataFrame([], "doc_id string, text string"), *tokenizers)
    count_links(aligned).write.parquet(f"{tmp_path}/counts")
    assert alignment_measures(aligned, f"{tmp_path}/counts").collect() == []


def test_stored_documents(spark):
    rows = read_table(spark, data_dir("sf0.001"), "documents", ["doc_id", "text"]).collect()
    got = document_alignment(spark, data_dir("sf0.001")).collect()
    assert in_order(got) == in_order(brute_force(rows))


def test_pieces_of_many_words_are_found_at_once(tokenizers):
    class Counted:
        calls = 0

        def encode(self, texts, **options):
            self.calls += 1
            return whole.encode(texts, **options)

    encoder, counted = token_alignment.PieceEncoder(tokenizers[1]), Counted()
    whole, encoder.model = encoder.model, counted
    words = " ".join(f"w{i}é\nx{i}" for i in range(2000))
    texts = [words, " " * 1000 + words, words + " " * 1000, "a" * 399 + "  b " + "c" * 900 + " ", "a" * 400 + " ", " ", "x"]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text)
    assert counted.calls == len(texts)


def test_steps_of_a_small_example():
    # A ends at 1, 3, 4 | 6; B ends at 2, 4 | 5, 6
    steps = merge_steps(np.array([1, 3, 4, 6]), np.array([2, 4, 5, 6]), np.array([0, 3]))
    assert steps.tolist() == [1, 2, 1, 3, 2, 3]


def test_long_texts_come_in_small_batches(spark, monkeypatch):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    def measured(docs, *tokenizers):
        largest.append(docs.mapInArrow(size, "size bigint").agg(F.max("size")).first()[0])
        return align_texts(docs, *tokenizers)

    before, largest = spark.conf.get(BATCH_BYTES_CONF), []
    monkeypatch.setattr(token_alignment, "align_texts", measured)
    monkeypatch.setattr(token_alignment, "read_table", lambda *_: spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('many words ', 400) AS text"))
    assert document_alignment(spark, "").count() == 2000
    assert 0 < largest[0] <= 5 << 20
    assert spark.conf.get(BATCH_BYTES_CONF) == before
