"""Exact copies against a plain Python grouping."""

from __future__ import annotations

import hashlib
import re

from tessera.llm import exact_copies as module
from tessera.llm.exact_copies import exact_copies, without_exact_copies


def plain(rows):
    groups = {}
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id))
    return {(doc_id, min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, doc_id in g}


def test_copies_of_short_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 8)
    monkeypatch.setattr(module, "REMEMBERED_BYTES", 100)
    # made-up texts; blocks repeat inside and across them
    long_a, long_b = "abcdefgh" * 9 + "tail", "abcdefgh" * 9 + "tale"
    texts = ["", None, " \n", "a b", "ab", "a  b", "é x", "éx", long_a, long_b, " ".join(long_a),
             long_a[:64], long_a[:64], "abcdefgh", "abcd efgh"] + ["same text here"] * 20
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows],
                                 "doc_id bigint, text string, name string, row bigint").repartition(4)
    assert {tuple(r) for r in exact_copies(docs).collect()} == plain(rows)
    left = {r.doc_id for r in without_exact_copies(docs).collect()}
    assert left == {r[0] for r in plain(rows) if r[3]}


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (6, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = exact_copies(docs).collect()
    assert len(out) == 5 and sum(r.kept for r in out) == 3
    assert {r.keep_id for r in out} == {5, 6, None}
    left = [tuple(r) for r in without_exact_copies(docs).collect()]
    assert sorted(left, key=str) == [(5, "a"), (6, "b"), (None, "c")]
    assert exact_copies(docs.limit(0)).count() == 0
