"""Near-duplicate documents by weighted shingle overlap.

Documents whose signatures agree in a whole band share a bucket. Each bucket goes to one task,
a large one in blocks of bounded size to many. A task compares signatures first, confirms links
on the whole texts, and skips pairs that other links have joined already, so it returns at most
one link per document. The rows of a large bucket that are still outside its largest group
then meet the blocks they have not been in. So every pair that shares a bucket is compared or
in one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bag_minhash import (BANDS, WORD, band_keys, bands_before, shingle_bag, short_signature, signatures,
                                     similarity)
from tessera.llm.components import components
from tessera.llm.exact_copies import drop_unkept, mark_kept
from tessera.llm.rows import output_schema, text_chunks
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.tables import read_table

LEAST_SIMILARITY = 0.8
# Pairs whose signatures agree less are not compared in full: four standard errors below 0.8.
LEAST_AGREEMENT = 0.65
# Size of a block, on average; one task holds one or two of them.
BLOCK_ROWS, BLOCK_CHARS = 512, 16 << 20
# What a row is compared with in its task.
ANY, BLOCK, APART = 0, 1, 2


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: a number, a digest of its words, its signature, band keys and text."""
    schema = output_schema(docs, id_col, "row bigint, words string, signature binary, bands array<bigint>, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for ids, texts in text_chunks(batches):
            words = [blake2b(" ".join(WORD.findall(t.lower())).encode(), digest_size=16).hexdigest() for t in texts]
            short = short_signature(signatures([shingle_bag(text) for text in texts]))
            bands = pa.array(list(band_keys(short)), pa.list_(pa.int64()))
            rows = pa.array(range(number, number + len(texts)), pa.int64())
            number += len(texts)
            yield pa.RecordBatch.from_arrays([ids, rows, pa.array(words), pa.array([s.tobytes() for s in short]), bands,
                                              pa.array(texts)], schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def _likely_pairs(signature: np.ndarray, root: np.ndarray, role: np.ndarray, before: int) -> list[tuple[int, int]]:
    """Pairs of different roots to compare in full, the most alike first.

    Leaves out pairs that agree in one of the ``before`` bands before: they meet in its bucket.
    """
    pairs, agreement = [], []
    for i in range(len(root) - 1):
        equal = signature[i + 1:] == signature[i]
        share = equal.reshape(len(equal), -1).mean(axis=1)
        wanted = (share >= LEAST_AGREEMENT) & (root[i + 1:] != root[i]) & ~equal[:, :before].all(axis=2).any(axis=1)
        if role[i] != ANY:
            wanted &= role[i + 1:] != role[i]
        found = np.flatnonzero(wanted)
        pairs.append(np.stack([np.full(len(found), i), found + i + 1], axis=1))
        agreement.append(share[found])
    if not pairs:
        return []
    return np.concatenate(pairs)[np.argsort(-np.concatenate(agreement), kind="stable")].tolist()


def _joined(least: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """For the rows (root, role, signature, text) of a task's share of a bucket: links (a, b) between roots."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        roots, role = rows["root"].to_numpy(), rows["role"].to_numpy()
        signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(roots), BANDS, -1)
        bag = cache(lambda i: shingle_bag(rows["text"][i].as_py()))
        group = roots.copy()
        for i, j in _likely_pairs(signature, roots, role, bands_before(key[0].as_py())):
            if group[i] != group[j] and similarity(bag(i), bag(j)) >= least:
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
        links = np.unique(np.stack([roots, group], axis=1)[roots != group], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _buckets(unique: DataFrame, block_rows: int) -> DataFrame:
    """The rows of all buckets that several share, each in one of the bucket's ``blocks``.

    Of buckets with the same rows the first is enough. Those of several blocks all stay, as
    their blocks differ, which joins most of a large group at once.
    """
    members = unique.select("row", F.length("text").alias("chars"), F.explode("bands").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("n") / block_rows, F.col("chars") / BLOCK_CHARS, F.lit(1)))
    shared = (members.groupBy("bucket")
              .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.bit_xor(F.xxhash64("row")).alias("x"),
                   F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y"))
              .where("n > 1").withColumn("blocks", blocks)
              .groupBy("n", "x", "y", "blocks", F.when(F.col("blocks") > 1, F.col("bucket")).alias("large"))
              .agg(F.min("bucket").alias("bucket")).select("bucket", "blocks"))
    return members.join(shared, "bucket").select(
        "bucket", "blocks", F.pmod(F.xxhash64("row", "bucket"), "blocks").alias("block"), "row")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows outside the largest group of their bucket, with the rows of every block but their own."""
    members = (members.where("blocks > 1").join(roots, "row", "left")
               .withColumn("root", F.coalesce("root", "row")))
    mixed = (members.groupBy("bucket", "blocks", "root").agg(F.count("*").alias("n")).groupBy("bucket", "blocks")
             .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("n_main"))
             .where("n > n_main")
             .select("bucket", "main", F.ceil((1 - F.col("n_main") / F.col("n")) * F.col("blocks")).alias("parts")))
    members = members.join(mixed, "bucket")
    apart = members.where("root != main").select(
        "bucket", F.pmod(F.xxhash64("row"), "parts").alias("part"), "row", "root", F.lit(APART).alias("role"),
        F.col("block").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = members.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "row", "root",
                            F.lit(BLOCK).alias("role"), "block")
    return apart.where("own != block").drop("own").unionByName(others)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least: float = LEAST_SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents that are linked by similarities of at least ``least``; a row per row of ``docs``.

    Columns: the id, ``keep_id`` (the smallest id of the group, which names it), ``group_size``
    and ``kept``. The similarity is the weighted Jaccard overlap of runs of five words; case and
    white space are ignored. Texts with the same words are always together, so all null, empty
    and blank texts form one group; a shorter text than five words is like another only if it
    has the same words. Rows that repeat an id count one by one; rows without an id name a
    group only if no other can. Other columns are ignored. ``block_rows`` changes how the work is
    dealt out, not the groups. ``least`` can't be below 0.8: the signatures find less alike texts
    too rarely.
    """
    if least < LEAST_SIMILARITY:
        raise ValueError(f"near-duplicates are found from a similarity of {LEAST_SIMILARITY} on, not {least}")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(_signed(docs, id_col, text_col), "signed")
    # One row stands for all with the same words.
    same = rows.groupBy("words").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    repeated = same.where("n > 1").select("words", "first").checkpoint()
    named = (rows.select(F.col(id_col).alias("id"), "row", "words").join(repeated, "words", "left")
             .select("id", "row", F.coalesce("first", "row").alias("first")))
    unique = rows.join(named.where("row != first").select("row"), "row", "left_anti")

    members = stored(_buckets(unique, block_rows), "members")
    # Most documents share no bucket; only the others' texts are moved in what follows.
    texts = stored(rows.select("row", "signature", "text")
                   .join(members.select("row").distinct(), "row", "left_semi"), "texts")

    def linked(shares: DataFrame) -> DataFrame:
        return (shares.join(texts, "row").select("bucket", "part", "block", "root", "role", "signature", "text")
                .groupBy("bucket", "part", "block").applyInArrow(_joined(least), "a bigint, b bigint"))

    links = stored(linked(members.select("bucket", F.lit(0).alias("part"), "block", "row", F.col("row").alias("root"),
                                         F.lit(ANY).alias("role"))), "links")
    roots = components(links)
    if not members.where("blocks > 1").isEmpty():
        more = stored(linked(_apart(members, roots)), "more-links")
        if not more.isEmpty():
            roots = components(more.unionAll(roots.toDF("a", "b")))
    named = (named.join(roots.withColumnRenamed("row", "first"), "first", "left")
             .select("id", "row", F.coalesce("root", "first").alias("first")))
    return mark_kept(named, ["first"], F.struct(F.col("id").isNull(), "id", "row")).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop all but one row of each group, also where rows repeat an id or have none."""
    return drop_unkept(docs, lambda rows: near_duplicates(rows, "id", "text"), id_col, text_col)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
