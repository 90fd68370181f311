"""Personal data against plain regular expressions, and redaction. All data is made up."""

from __future__ import annotations

import hashlib
import os
import re

from tessera.llm.personal_data import document_personal_data, find_personal_data, redact_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text: str) -> list[str]:
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), order, m.end(), kind))
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(spans)]


TEXTS = [
    None, "", "a@b.c_d@e.fg x@y z@w.", "é𝄞 joe.x+1@mail-1.example.com.", "1.2.3.4.5.6.7.8 300.1.1.1 0255.0.0.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111", "+1 (017) 555-7713... +12 +1 2 3 4 5 6 7 8 9 ()",
    "9" * 30000, "1 " * 30000, "a" * 50000 + "@", "a@" + "b." * 20000, "@@..@a.b", "+" + "1." * 9000,
]


def test_base_kinds_match_plain_expressions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, found string")
    for row in find_personal_data(docs).collect():
        wanted = plain(TEXTS[row.doc_id] or "")
        assert row.spans.split(",") == (wanted or [""]), row.doc_id
        assert row.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert row.n_ip == sum(w.startswith("ip") for w in wanted)


def test_stored_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    for row in document_personal_data(spark, base).collect():
        assert row.base_sha256 == hashlib.sha256(",".join(plain(texts[row.doc_id] or "")).encode()).hexdigest()


def test_bank_accounts_and_context(spark):
    texts = ["pay to IBAN GB82 WEST 1234 5698 7654 32 now", "pay to IBAN GB82 WEST 1234 5698 7654 33 now",
             "my social security number is 123-45-6789", "part 123-45-6789", None, "mail a@b.cd or +1 555 123 4567!"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, state int")
    assert {r.doc_id: r.text for r in redact_documents(docs).collect()} == {
        0: "pay to IBAN [IBAN] now", 1: texts[1], 2: "my social security number is [SSN]", 3: texts[3], 4: None,
        5: "mail [EMAIL] or [PHONE]!"}


def test_bank_accounts_before_capitals_and_numbers(spark):
    account = "GB82 WEST 1234 5698 7654 32"
    after = [" Now", " BIC ABCDGB2L", " 100 pounds", " DE89370400440532013000", ".", " A", "X", " NO93 8601 1117 947 NOK 5"]
    docs = spark.createDataFrame([(i, f"Pay {account}{end}") for i, end in enumerate(after)], "doc_id int, text string")
    assert [r.text for r in redact_documents(docs).orderBy("doc_id").collect()] == [
        "Pay [IBAN] Now", "Pay [IBAN] BIC ABCDGB2L", "Pay [IBAN] 100 pounds", "Pay [IBAN] [IBAN]", "Pay [IBAN].",
        "Pay [IBAN] A", f"Pay {account}X", "Pay [IBAN] [IBAN] NOK 5"]


def test_context_reaches_all_of_a_list(spark):
    numbers = [f"{n}-45-6789" for n in range(123, 163)]
    texts = [f"SSN: {numbers[0]}, {numbers[1]}", "SSN:\n" + "\n".join(numbers), f"ssn {numbers[0]} and {numbers[1]}",
             f"SSN {numbers[0]}. The parts in the next delivery are numbered {numbers[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in redact_documents(docs).orderBy("doc_id").collect()] == [
        "SSN: [SSN], [SSN]", "SSN:" + "\n[SSN]" * 40, "ssn [SSN] and [SSN]",
        f"SSN [SSN]. The parts in the next delivery are numbered {numbers[1]}"]


def test_many_matches(spark):
    parts = [f"user{i}@mail.example é {i % 300}.1.2.3, +1 555 {i:07}\n" for i in range(3000)]
    docs = spark.createDataFrame([(1, "".join(parts)), (2, "".join(parts[:700]))], "doc_id int, text string")
    for row in find_personal_data(docs).collect():
        assert row.spans.split(",") == plain("".join(parts) if row.doc_id == 1 else "".join(parts[:700]))
    marked = ["[EMAIL] é " + ("[IP]" if i % 300 < 256 else f"{i % 300}.1.2.3") + ", [PHONE]\n" for i in range(3000)]
    redacted = {r.doc_id: r.text for r in redact_documents(docs).collect()}
    assert redacted == {1: "".join(marked), 2: "".join(marked[:700])}
