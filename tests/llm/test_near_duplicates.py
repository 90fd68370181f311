"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from tessera.llm.bag_minhash import shingle_bag, signatures, similarity
from tessera.llm.components import components
from tessera.llm.near_duplicates import document_near_duplicates, near_duplicates, without_near_duplicates


def plain_bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def plain_groups(texts):
    bags, group = {i: plain_bag(t) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(bags)
    where = {}
    for i in ids:
        for shingle in bags[i]:
            where.setdefault(shingle, []).append(i)
    for i, j in {(i, j) for some in where.values() for i in some for j in some if i < j}:
        shared = (bags[i] & bags[j]).total()
        if group[i] != group[j] and shared / (bags[i].total() + bags[j].total() - shared) >= 0.8:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_agreement_estimates_the_similarity():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(40):
        words = rng.integers(0, 30, 200)
        other = np.where(rng.random(200) < 0.02, 99, words)
        a, b = (shingle_bag("x " * rng.integers(5, 90) + " ".join(map(str, w))) for w in (words, other))
        one, two = signatures([a, b])
        errors.append((one == two).mean() - similarity(a, b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    out = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")
                          .selectExpr("a", "b")).collect())
    assert out == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_stored_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {r.doc_id: r.keep_id for r in document_near_duplicates(spark, base).collect()} == plain_groups(texts)


def test_large_buckets_in_blocks(spark):
    """Blocks of a few rows give the same groups; many texts are made up to lie close to the limit."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    texts = {i: " ".join(w if rng.random() > 0.03 * rng.random() else f"v{i}" for w in base) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    expected = plain_groups(texts)
    assert 1 < len(set(expected.values())) < 100
    for block_rows in (8, 512):
        assert {r.doc_id: r.keep_id for r in near_duplicates(docs, block_rows=block_rows).collect()} == expected


def test_odd_rows(spark):
    long = " ".join(f"w{i % 700}" for i in range(3000))  # made up, as are the others
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A  B"), (None, "a b c"), (6, long), (7, long + " end"),
            (8, long.replace("w5 ", "v5 "))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, row string")
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in near_duplicates(docs).collect()}
    assert groups == {(1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 3, 3), (None, None, 1), (6, 6, 3), (7, 6, 3), (8, 6, 3)}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "a b c"), (1, None), (3, "a b"), (6, long)]
    assert near_duplicates(docs.limit(0)).count() == 0
