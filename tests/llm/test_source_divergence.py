"""Divergences against a plain computation with whole numbers of any size."""

import re
from collections import Counter, defaultdict

from tests.conftest import data_dir

import tessera.llm.source_divergence as module
from tessera.llm.source_divergence import document_source_divergence, source_divergence
from tessera.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        groups[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    result = []
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= 10]

        def shares(n):
            total = sum(n[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10 ** 9 * (n[term] + 2) // total for term in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        of = {source: shares(counts[lang, source]) for source in sources}
        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        for source in sources:
            pairs = [(-sum(differ(of[source][t], of[other][t]) for t in kept), other.encode(), other)
                     for other in sources if other != source]
            terms = [(-differ(of[source][t], whole[t]), t.encode(), t) for t in kept
                     if counts[lang, source][t] and of[source][t] > whole[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:10]):
                result += [(lang, source, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(found)]
    return sorted(result)


# Made up for the test.
ROWS = ([("en", f"s{i % 7}", f"The {w} of ÉTÉ-été {'hot ' * i} 🙂x") for i in range(30) for w in ("cat", "Dog_dog")]
        + [("en", None, None), ("en", "empty", "12 34 !"), (None, "a", "same"), (None, "b", ""), ("fr", "only", "un deux"),
           ("en", "s1", "cat " * 50_000)] + [("de", "x", "gleich"), ("de", "x", "gleich"), ("de", "y", "gleich")] * 5)


def test_unusual_rows(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in ROWS],
                                 "lang string, source string, text string, term string, number int")
    assert sorted(map(tuple, source_divergence(docs.repartition(3)).collect())) == plain_divergence(ROWS)


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "TERMS_PER_BLOCK", 3)
    rows = [("en", f"s{i % 70:02}", f"{chr(97 + i % 11)} {'b ' * (i % 13)} c") for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_stored_documents(spark):
    rows = read_table(spark, data_dir("sf0.001"), "documents", ["lang", "source", "text"]).collect()
    got = document_source_divergence(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, got)) == plain_divergence(map(tuple, rows))
