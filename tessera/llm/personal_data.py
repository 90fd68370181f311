r"""Personal data found and redacted with column expressions only.

Regular expressions propose spans and checks confirm them: number ranges for IP addresses,
the Luhn sum for payment cards, digit counts for telephones, the remainder modulo 97 for bank
accounts (IBAN). Each span gets a score, which words shortly before it raise or lower; in a
list, the words before it count for every item.
Addresses, cards and telephones that pass their check are always kept; bank accounts and
social security numbers are kept from a score of ``MIN_SCORE`` on.

Repetitions in the patterns are possessive (``++``), so no text makes them backtrack or
recurse; what they match is the same, as no repetition takes what its pattern needs later.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
UNLIKELY = "example|sample|test|version|invoice|order|reference"


# Matches and spans are handled in blocks of this size, so time grows with their number, not its square.
BLOCK = 512


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the score of a checked match, words that raise it."""

    name: str
    pattern: str
    score: float
    context: str
    always: bool = True


# Countries by the length of their bank account numbers, among them those that are not in the
# official registry but in use.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI AX FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# The length fixes where a number ends, whatever words or numbers follow it.
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+(?![A-Za-z0-9])"
                for length, codes in sorted(IBAN_COUNTRIES.items(), reverse=True))
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# In the order in which spans with the same start are listed.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", 0.6, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11,}+", 0.8, "card|visa|mastercard|amex|credit|debit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", f"(?<![A-Za-z0-9])(?:{IBAN})",
         0.8, "iban|account|bank|transfer", always=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         0.4, "ssn|social|security|insured", always=False),
]
BASE_KINDS = [kind.name for kind in KINDS if kind.always]


def _passes(kind: str, found: Column) -> Column:
    """Whether the text of a match passes the check of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        compact = F.replace(found, F.lit(" "), F.lit(""))
        turned = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))
        # Letters count as 10 to 35, so they shift the number by two digits.
        remainder = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
            c == "", rest).otherwise((rest * F.when(c.between("0", "9"), 10).otherwise(100)
                                      + F.conv(c, 36, 10).cast("int")) % 97))
        return remainder == 1
    if kind == "ssn":
        return ~found.rlike("^(?:000|666|9..)-|-00-|-0000$")
    return F.lit(True)


def _blocks(items: Column, size: int) -> Column:
    """The elements of a non-empty array in arrays of at most ``size``."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(size)), lambda start: F.slice(items, start, size))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Checked and scored matches of one kind, with start and end in characters.

    The text between matches gives their positions: splitting and extracting by the same
    pattern find the same matches.
    """
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))

    def add(state: Column, part: Column) -> Column:
        gap, found = part["gap"], part["found"]
        start = state["at"] + F.length(gap)
        end = start + F.coalesce(F.length(found), F.lit(0))
        # Earlier matches, and what merely separates them, take no room.
        before = F.when(gap.rlike(r"[\p{L}\p{N}]"), F.lower(F.right(F.concat(state["before"], F.lit(" "), gap),
                                                                    F.lit(CONTEXT_CHARS)))).otherwise(state["before"])
        score = (F.lit(kind.score) + F.when(before.rlike(rf"\b(?:{kind.context})"), 0.2).otherwise(0.0)
                 - F.when(before.rlike(rf"\b(?:{UNLIKELY})"), 0.2).otherwise(0.0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(F.lit(1.0), score).alias("score"))
        kept = found.isNotNull() & _passes(kind.name, found)
        if not kind.always:
            kept &= score >= MIN_SCORE
        return F.struct(end.alias("at"), before.alias("before"), F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["before"].alias("before"), empty.alias("spans"))
        return _once(F.aggregate(block, start, add), lambda found: F.struct(
            found["at"].alias("at"), found["before"].alias("before"),
            F.array_append(state["blocks"], found["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array(empty).alias("blocks"))
    found = _once(parts, lambda parts: F.aggregate(_blocks(parts, BLOCK), start, add_block,
                                                   lambda state: F.flatten(state["blocks"])))
    return F.when(text.rlike(kind.pattern), found).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All personal data in ``text``: array of (start, order, end, kind, score), by start.

    Positions count characters from 0, the end is exclusive; a null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, i, kind) for i, kind in enumerate(KINDS))))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    def replace_block(state: Column, block: Column) -> Column:
        first = state["at"]
        end = F.greatest(first, F.array_max(F.transform(block, lambda span: span["end"])))

        def replaced(part: Column) -> Column:
            def replace(inner: Column, span: Column) -> Column:
                apart = span["start"] >= inner["at"]
                gap = F.substring(part, inner["at"] - first + 1, span["start"] - inner["at"])
                mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.struct(F.when(apart, F.concat(inner["done"], gap, mark)).otherwise(inner["done"]).alias("done"),
                                F.greatest(inner["at"], span["end"]).alias("at"))

            return F.aggregate(block, F.struct(F.lit("").alias("done"), first.alias("at")), replace, lambda i: i["done"])

        done = _once(F.substring(text, first + 1, end - first), replaced)
        return F.struct(F.array_append(state["done"], done).alias("done"), end.alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("at"))
    return _once(spans, lambda spans: F.when(F.size(spans) > 0, F.aggregate(
        _blocks(spans, BLOCK), start, replace_block, lambda state: F.concat(
            F.array_join(state["done"], ""), F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text))


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in every text; null texts and all other columns stay as they are."""
    text = F.col(text_col)
    return docs.withColumn(text_col, redacted(text, personal_spans(text)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``found`` (see ``personal_spans``), and the counts and lists of spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the kinds that are always kept and
    ``base_sha256`` is the digest of their list; ``spans`` lists all, as kind:start:end joined
    by commas. Rows are kept one by one whatever their id; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), personal_spans(F.col(text_col)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return rows.select(id_col, *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"), "found")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, base_dir, "documents", ["doc_id", "text"])).drop("found")
