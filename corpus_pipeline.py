"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes the documents that the stage before it kept. All but the last return
documents with the columns they came with; the last returns the pieces of the sequences
with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_copies import without_exact_copies
from tessera.llm.near_duplicates import without_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import redact_documents
from tessera.llm.segments import tokenizer_json
from tessera.llm.toxicity import fit_on_tables, without_toxic
from tessera.session import run_dir
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score as toxic by a lexicon learned from the stored labels."""
    return without_toxic(docs, fit_on_tables(docs, read_table(spark, base_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing and rereading each result."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
