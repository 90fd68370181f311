"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Each bit of a fingerprint is the majority of that bit over the hashes of the text's runs of three
words. Fingerprints within two bits of each other are equal in at least two of four parts of 16
bits, so they meet in one of six buckets. In a bucket the fingerprints are stored vertically, one
word per bit and 64 of them, and compared 64 at a time with counters that add bitwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import components
from tessera.llm.rows import map_texts, row_slices
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.tables import read_table

BITS, LANES = 64, 64
RADIUS = 2  # bits that two linked fingerprints may differ in
SHINGLE_WORDS, SEED = 3, 42
# Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 1 << 16
PARTS = 4  # by the pigeonhole principle, PARTS - RADIUS of them are equal within the radius
# Buckets of more fingerprints are divided by further bits, after which 16 bits are free to differ.
# So no bucket holds more than 2**16 fingerprints, whatever the data.
LARGE_BUCKET = 4096
# Comparisons (of one fingerprint with 64) made at a time.
COMPARED_AT_ONCE = 1 << 18
TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str) -> int:
    """The fingerprint of a text as an unsigned number; 0 without words.

    Only A to Z are lower-cased. Repeated shingles count each time; a text of fewer than three
    words has one shingle with all of them.
    """
    words = text.encode().translate(TO_LOWER).split()
    if not words:
        return 0
    shingles = max(1, len(words) - SHINGLE_WORDS + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, shingles, SHINGLES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS]), SEED)
                           for i in range(start, min(shingles, start + SHINGLES_AT_ONCE))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every text, as a signed number: (id, fingerprint), a row per row."""
    def make() -> Callable[[str], tuple]:
        return lambda text: (int(np.uint64(fingerprint(text)).view(np.int64)),)

    return map_texts(docs, id_col, text_col, "fingerprint bigint", make)


def bit_planes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of 64 fingerprints in each word.

    Buckets of ``sizes`` follow each other in ``values``, and each starts with a word of its own.
    """
    words = -(-sizes // LANES)
    first = np.cumsum(sizes) - sizes
    at = np.arange(len(values)) + np.repeat((np.cumsum(words) - words) * LANES - first, sizes)
    padded = np.zeros(int(words.sum()) * LANES, np.uint64)
    padded[at] = values
    planes = np.empty((BITS, int(words.sum())), np.uint64)
    for bit in range(BITS):
        planes[bit] = np.packbits((padded >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8")
    return planes


def within_radius(planes: np.ndarray, word: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which of the 64 fingerprints in each ``word`` are within the radius of ``value``, as bits.

    The number of different bits is counted for all 64 at once: ``ones`` and ``twos`` hold the
    binary digits of 64 counters, and ``far`` those that have reached 3. Words in which all have
    are left out from then on.
    """
    result = np.zeros(len(word), np.uint64)
    at = np.arange(len(word))
    ones, twos, far = (np.zeros(len(word), np.uint64) for _ in range(3))
    for bit in range(BITS):
        differs = planes[bit][word] ^ (np.uint64(0) - (value >> np.uint64(bit) & np.uint64(1)))
        carry = ones & differs
        ones ^= differs
        twos ^= carry
        far |= ones & twos
        if bit % 8 == 7:
            near = np.flatnonzero(~far)
            if len(near) < len(at):
                at, word, value, ones, twos, far = (x[near] for x in (at, word, value, ones, twos, far))
    result[at] = ~far
    return result


def linked_in_buckets(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For buckets of distinct fingerprints: those linked to a smaller one of their bucket, and the
    least fingerprint that links lead to from there.
    """
    words = -(-sizes // LANES)
    planes = bit_planes(values, sizes)
    first, first_word = np.cumsum(sizes) - sizes, np.cumsum(words) - words
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - first[bucket]
    # Each fingerprint meets the words from its own on, so every pair meets.
    meets = words[bucket] - place // LANES
    ends = np.cumsum(meets)
    pairs = []
    for start in range(0, int(ends[-1]) if len(ends) else 0, COMPARED_AT_ONCE):
        number = np.arange(start, min(int(ends[-1]), start + COMPARED_AT_ONCE))
        row = np.searchsorted(ends, number, "right")
        word = number - (ends - meets)[row] + place[row] // LANES
        found = within_radius(planes, first_word[bucket[row]] + word, values[row])
        hit = np.flatnonzero(found)
        at, lane = np.nonzero(np.unpackbits(found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, other = row[hit[at]], word[hit[at]] * LANES + lane
        real = (other > place[a]) & (other < sizes[bucket[a]])
        pairs.append(np.stack([a[real], first[bucket[a[real]]] + other[real]]))
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    root = np.arange(len(values))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def _parts(value: Column, bits: int) -> Column:
    """For each two of the four parts of ``bits`` bits in ``value``: a key of both, and the other two as one number."""
    mask = F.lit((1 << bits) - 1)
    parts = [F.shiftrightunsigned(value, bits * k).bitwiseAND(mask) for k in range(PARTS)]

    def joined(i: int, j: int, number: int = 0) -> Column:
        return F.lit(number << 2 * bits) + F.shiftleft(parts[i], bits) + parts[j]

    return F.array(*(F.struct(joined(*pair, number).alias("key"),
                              joined(*sorted(set(range(PARTS)) - set(pair))).alias("rest"))
                     for number, pair in enumerate(combinations(range(PARTS), PARTS - RADIUS))))


def fingerprint_links(values: DataFrame, large: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within the radius, not each pair.

    Buckets of more than ``large`` values are divided, which changes how work is dealt out only.
    """
    members = values.select("fingerprint", F.inline(_parts(F.col("fingerprint"), BITS // PARTS)))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    divided = F.when(F.col("n") > large, F.transform(_parts(F.col("rest"), BITS // PARTS // 2), lambda part: part["key"]))
    buckets = (members.join(shared, "key")
               .select("key", "fingerprint", F.explode(divided.otherwise(F.array(F.lit(-1).cast("bigint")))).alias("part"))
               .groupBy("key", "part").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            for start, length in row_slices(8 * lists.value_lengths().to_numpy()):
                part = lists.slice(start, length)
                found = linked_in_buckets(part.flatten().to_numpy().view(np.uint64), part.value_lengths().to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return buckets.select("members").mapInArrow(run, "a bigint, b bigint")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints and groups of documents that links lead to from each other; a row per row.

    Columns: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    of the group. Fingerprints are linked if they differ in at most two bits. Null, empty and blank
    texts have fingerprint zero and are linked like others. Rows that repeat an id stay one by one;
    a group in which no row has an id is named null. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "simhash")
    fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id").write.parquet(folder)
    rows = spark.read.parquet(folder)
    values = rows.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    roots = components(fingerprint_links(values)).withColumnRenamed("row", "fingerprint")
    values = (values.join(roots, "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    names = values.groupBy("root").agg(F.min("least").alias("component_id"))
    # Stored first, so that Spark can split the rows of a frequent fingerprint in the last join.
    named = values.join(names, "root").select("fingerprint", "component_id").checkpoint()
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id")


def document_simhashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and group of every document."""
    return simhash_components(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
