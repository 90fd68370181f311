"""How far the vocabulary of every source of documents is from the others of its language.

Pairs of sources and terms span a cube. A cell of it holds two blocks of sources and one block of
terms: it gets the term shares of its sources, replicated to each cell that needs them, and sums
the divergence of every pair over its terms. Adding up the cells along the terms gives the whole
divergence. No task holds more than its cell, whatever the number of sources or terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import text_chunks
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.tables import read_table

LEAST_DOCUMENTS = 10  # of its language that a term must occur in
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole numbers out of this many
SMOOTHING = 2  # occurrences added to each term
# Size of a cell.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 16_384
# Different terms that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 500_000

# Terms are runs of letters A to Z and of all characters beyond ASCII; the former are lower-cased.
FOLDED = bytes(c | 0x20 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 0x20 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Of documents (lang, source, text): (lang, source, term, n, docs), occurrences and documents of each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, found) in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)),
                     pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                     pa.array(map(found.__getitem__, n), pa.int64())], ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for groups, texts in text_chunks(batches):
            for group, text in zip(groups.to_pylist(), texts):
                terms = text.encode().translate(FOLDED).split()
                if terms:
                    n, found = counts[group["lang"], group["source"]]
                    n.update(terms)
                    found.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > COUNTED_AT_ONCE:
                yield from counted()
        yield from counted()

    return (docs.select(F.struct("lang", "source"), "text")
            .mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, out of SCALE, exactly."""
    whole = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def _cell(key: tuple, rows: pa.Table) -> pa.Table:
    """Divergence of all pairs of sources of a cell, summed over its terms.

    ``rows`` are the sources (number, source, share of a term that they lack, number of terms in the
    block) and the shares of the terms that they have (number, term_id, share).
    """
    low, high = key[1].as_py(), key[2].as_py()
    heads = rows.filter(pc.is_valid(rows["source"])).sort_by("number")
    shares = rows.filter(pc.is_valid(rows["term_id"]))
    number, lacking = heads["number"].to_numpy(), heads["share"].to_numpy()
    terms, column = np.unique(shares["term_id"].to_numpy(), return_inverse=True)
    # The last column stands for every term that none of these sources has.
    table = np.repeat(lacking[:, None], len(terms) + 1, axis=1)
    table[np.searchsorted(number, shares["number"].to_numpy()), column] = shares["share"].to_numpy()
    times = np.ones(len(terms) + 1, np.int64)
    times[-1] = heads["n_terms"][0].as_py() - len(terms)
    block = number // SOURCES_PER_BLOCK
    names = heads["source"].to_pylist()
    pairs = []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero((block == high) & (number > number[i]))
        values = (table[others] - table[i]) ** 2 // (table[others] + table[i]) @ times
        pairs += [(names[i], names[j], value) for j, value in zip(others, values.tolist())]
    a, b, value = zip(*pairs) if pairs else ((), (), ())
    return pa.table({"lang": pa.repeat(key[0], len(a)), "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()),
                     "value": pa.array(value, pa.int64())})


def _pair_divergence(groups: DataFrame, shares: DataFrame, blocks: DataFrame) -> DataFrame:
    """(lang, a, b, value) for each two sources of a language, by cells of the cube."""
    none = F.lit(None)
    heads = groups.join(blocks, "lang", "left").select(
        "lang", "n_blocks", "number", "source", none.cast("bigint").alias("term_id"), F.col("lacking").alias("share"),
        F.coalesce("term_block", F.lit(0)).alias("term_block"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    slices = heads.unionByName(shares.select(
        "lang", "n_blocks", "number", none.cast("string").alias("source"), "term_id", "share", "term_block",
        none.cast("bigint").alias("n_terms")))
    own = F.floor(F.col("number") / SOURCES_PER_BLOCK)
    cells = (slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
             .withColumn("low", F.least(own, "other")).withColumn("high", F.greatest(own, "other")))
    return (cells.select("lang", "low", "high", "term_block", "number", "source", "term_id", "share", "n_terms")
            .groupBy("lang", "low", "high", "term_block")
            .applyInArrow(_cell, "lang string, a string, b string, value bigint")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Columns: lang, source, part, item, value, rank. Rows of part ``pair`` give the divergence from
    each other source of the language, those of part ``term`` the ten terms that the source uses
    more than its language does and that set it apart most. Only terms in ten or more documents of
    the language count. A term's share p is smoothed and out of a thousand million; two shares
    differ by (p - q)**2 / (p + q), rounded down. Ties go to the smaller item. Null languages,
    sources and texts are empty, repeated rows count each time, and other columns are ignored. A
    source without terms is compared like others; without any terms in a language all values are 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "source-divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    terms = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= LEAST_DOCUMENTS).withColumn("term_id", F.monotonically_increasing_id()).checkpoint())
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_kept"), F.sum("lang_n").alias("lang_total"))
    used = counts.drop("docs").join(terms.drop("docs"), ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero, per_lang = F.lit(0).cast("bigint"), Window.partitionBy("lang")
    n_kept, total = (F.coalesce(c, zero) for c in ("n_kept", "total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", n_kept.alias("n_kept"), total.alias("total"), "lang_total",
                      (F.row_number().over(per_lang.orderBy("source")) - 1).cast("bigint").alias("number"),
                      F.ceil(F.count("*").over(per_lang) / SOURCES_PER_BLOCK).alias("n_blocks"))
              .withColumn("lacking", F.when(F.col("n_kept") > 0, _share(zero, F.col("total"), F.col("n_kept"))).otherwise(zero))
              .checkpoint())
    term_block = F.pmod(F.xxhash64("term_id"), F.ceil(F.col("n_kept") / TERMS_PER_BLOCK)).alias("term_block")
    blocks = terms.join(langs, "lang").groupBy("lang", term_block).agg(F.count("*").alias("n_terms"))
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "n_blocks", "term", "term_id", term_block,
        _share(F.col("n"), F.col("total"), F.col("n_kept")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_kept")).alias("lang_share"))

    found = _pair_divergence(groups, shares, blocks)
    pairs = found.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")
    apart = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    result = "lang", "source", "part", "item", "value", "rank"
    return (pairs.select("*", F.lit("pair").alias("part"), rank).select(*result)
            .unionByName(apart.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= TOP_TERMS)
                         .select(*result)))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return source_divergence(read_table(spark, base_dir, "documents", ["lang", "source", "text"]))
