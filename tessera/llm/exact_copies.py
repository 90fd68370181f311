"""Exact copies found by naming blocks of text with integers, without relying on hashes.

White space is deleted and each text cut into blocks of fixed size. Equal blocks get the same
integer name; then adjacent pairs of names are named in the same way, and so on, until each
document has one name. Two documents have the same name and number of blocks exactly when
their texts are equal, since every step compares the things themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import output_schema, text_chunks
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.tables import read_table

IGNORED = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 16_384
# Blocks a task remembers to send each of them on once; when full it starts afresh.
REMEMBERED_BYTES = 64_000_000


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: digests, ``names`` of its blocks, and the blocks that its task sees first.

    Every block of every row has a number of its own; a block is named by the number of its
    first occurrence that the task remembers.
    """
    schema = output_schema(docs, id_col, "row bigint, n_chars bigint, text_sha256 string, "
                                         "names array<bigint>, fresh array<struct<name:bigint,block:binary>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, known = TaskContext.get().partitionId() << 36, 0, {}
        for ids, texts in text_chunks(batches):
            rows = []
            for text in texts:
                packed = text.encode().translate(None, IGNORED)
                names, fresh, row = [], [], number
                for start in range(0, max(1, len(packed)), BLOCK_BYTES):
                    block = packed[start:start + BLOCK_BYTES]
                    name = known.get(block)
                    if name is None:
                        if held > REMEMBERED_BYTES:
                            held, known = 0, {}
                        held += len(block)
                        name = known[block] = number
                        fresh.append({"name": name, "block": block})
                    names.append(name)
                    number += 1
                rows.append((row, len(text), hashlib.sha256(packed).hexdigest(), names, fresh))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [
                pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()),
                pa.list_(pa.struct([("name", pa.int64()), ("block", pa.binary())]))])]
            yield pa.RecordBatch.from_arrays([ids, *columns], schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def _renamed(names: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each ``name`` that ``changes`` (name, new_name) lists."""
    return (names.join(changes, "name", "left")
            .withColumn("name", F.coalesce("new_name", "name")).drop("new_name"))


def _merge_pairs(blocks: DataFrame) -> DataFrame:
    """Name adjacent pairs of (row, position, place, name), until each row has one name.

    A pair is named by the smallest place where it occurs. Pairs are counted before they are
    shuffled and joined back, so a pair that many rows share is no burden for one task.
    """
    longest = blocks.agg(F.max("position")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        half = F.col("position") % 2
        pairs = (blocks.groupBy("row", F.shiftright("position", 1).alias("position"))
                 .agg(F.min("place").alias("place"),
                      F.max(F.when(half == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right")))
        pairs = pairs.checkpoint()
        named = pairs.groupBy("left", "right").agg(F.min("place").alias("name"))
        blocks = pairs.join(named, ["left", "right"]).select("row", "position", "place", "name").checkpoint()
    return blocks.select("row", "name")


def mark_kept(rows: DataFrame, keys: list[str], best: Column) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows (id, row, ...) that ``keys`` group.

    Of each group the row with the smallest struct ``best`` stays, which ends in id and row.
    """
    groups = (rows.groupBy(*keys).agg(F.min(best).alias("best"), F.count("*").alias("size")).where("size > 1")
              .select(*keys, "size", F.col("best.id").alias("best_id"), F.col("best.row").alias("best_row")))
    # Joined as a table of its own, so that Spark can split the rows of a large group.
    found = rows.join(groups.checkpoint(), keys, "left")
    alone = F.col("best_row").isNull()
    return (found.withColumn("keep_id", F.when(alone, F.col("id")).otherwise(F.col("best_id")))
            .withColumn("group_size", F.coalesce("size", F.lit(1)).cast("bigint"))
            .withColumn("kept", alone | (F.col("row") == F.col("best_row"))).drop("size", "best_id", "best_row"))


def drop_unkept(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], id_col: str, text_col: str) -> DataFrame:
    """Drop the rows that ``mark`` does not keep, whatever their ids; columns stay as they are.

    ``mark`` takes rows (id, text) and returns each id with ``kept``. Its ids end in a number of
    the row, which is stored with the rows so that it stays the same when they are read again.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = f"{run_dir(spark, 'numbered')}/rows"
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number"))
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.parquet(folder)
    doc_id = F.col("doc")[id_col]
    marked = mark(rows.select(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "number").alias("id"),
                              F.col("doc")[text_col].alias("text")))
    return rows.join(marked.where("not kept").select("id.number"), "number", "left_anti").select("doc.*")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for white space; a row per row of ``docs``.

    Columns: the id, ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. The row with the most characters stays,
    then the one with the smallest id; a row without an id stays only if no other can. Null
    texts are empty, and all empty texts are equal. Rows that repeat an id count one by one,
    and one of them stays. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = f"{run_dir(spark, 'exact-copies')}/blocks"
    _blocks(docs, id_col, text_col).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)

    same_block = Window.partitionBy("block")  # at most a few rows from each task
    changes = (rows.select(F.inline("fresh"))
               .select("name", F.min("name").over(same_block).alias("new_name"))
               .where("name != new_name").checkpoint())
    keyed = rows.select(F.col(id_col).alias("id"), "row", "n_chars", "text_sha256",
                        F.size("names").alias("n_blocks"), "names")
    single = _renamed(keyed.where("n_blocks = 1").withColumn("name", F.col("names")[0]).drop("names"), changes)
    longer = keyed.where("n_blocks > 1")
    pieces = longer.select("row", F.posexplode("names").alias("position", "name"))
    pieces = pieces.withColumn("place", F.col("row") + F.col("position"))
    longer = longer.drop("names").join(_merge_pairs(_renamed(pieces, changes)), "row")
    named = single.unionByName(longer)

    best = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "row")
    return mark_kept(named, ["n_blocks", "name"], best).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop all but one row of equal texts, also where rows repeat an id or have none."""
    return drop_unkept(docs, lambda rows: exact_copies(rows, "id", "text"), id_col, text_col)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
