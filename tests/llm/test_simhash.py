"""Fingerprints against plain counting, and groups against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from tests.conftest import data_dir
from xxhash import xxh64_intdigest

from tessera.llm.simhash import (document_simhashes, fingerprint, fingerprint_links, linked_in_buckets,
                                 simhash_components)
from tessera.sources.tables import read_table

# Made up for the test.
ODD = ["", None, " \n", "one", "One", "two words", "a b a b a b a b", "É x É x", "word " * 70_000, "x" * 100_000,
       "the quick brown fox jumps over the lazy dog", "The  quick brown fox\njumps over the lazy DOG"]


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values):
    """The least value reachable from each, comparing every pair."""
    values = sorted(set(values))
    root = {value: value for value in values}

    def top(value):
        while root[value] != value:
            value = root[value]
        return value

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {value: top(value) for value in values}


def plain_components(rows):
    marked = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    roots, least = plain_roots([mark for _, mark in marked]), {}
    for doc_id, mark in marked:
        known = least.get(roots[mark])
        least[roots[mark]] = doc_id if known is None else known if doc_id is None else min(known, doc_id)
    return sorted(((doc_id, f"{mark:016x}", least[roots[mark]]) for doc_id, mark in marked), key=str)


def close_values(n, seed=1):
    """Chains and clusters of values that differ in few bits, and values on their own."""
    draw = random.Random(seed)
    values = {0, (1 << 64) - 1}
    while len(values) < n:
        value = draw.choice(sorted(values)) if draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.randint(1, 4)):
            value ^= 1 << draw.choice([0, 1, 15, 16, 17, 31, 32, 47, 48, 63, draw.randrange(64)])
        values.add(value)
    return sorted(values)


@pytest.mark.parametrize("text", ODD)
def test_fingerprint(text):
    assert fingerprint(text or "") == plain_fingerprint(text)


def test_buckets_of_any_size():
    buckets = [close_values(n, n) for n in (2, 63, 64, 65, 300)]
    linked, root = linked_in_buckets(np.array(sum(buckets, []), np.uint64), np.array([len(b) for b in buckets]))
    wanted = [(a, b) for bucket in buckets for a, b in plain_roots(bucket).items() if a != b]
    assert sorted(zip(linked.tolist(), root.tolist())) == sorted(wanted)


@pytest.mark.parametrize("large", [4096, 3])
def test_links_join_what_all_pairs_join(spark, large):
    values = close_values(600)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), large).collect()
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert all((a ^ b).bit_count() for a, b in links)
    groups = {value: {value} for value in values}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for value in groups[b]:
                groups[value] = groups[a]
    assert {value: min(group) for value, group in groups.items()} == plain_roots(values)


def test_unusual_rows(spark):
    rows = [*enumerate(ODD), (None, "one"), (3, "one"), (None, "no id at all here"), (99, "one two")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id bigint, text string, root string, least int")
    got = sorted(map(tuple, simhash_components(docs.repartition(3)).collect()), key=str)
    assert got == plain_components(rows)
    assert simhash_components(docs.limit(0)).collect() == []


def test_stored_documents(spark):
    rows = read_table(spark, data_dir("sf0.001"), "documents", ["doc_id", "text"]).collect()
    got = sorted(map(tuple, document_simhashes(spark, data_dir("sf0.001")).collect()), key=str)
    assert got == plain_components(map(tuple, rows))
