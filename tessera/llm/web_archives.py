"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own. A skippable frame maps
each record id to its frame and its offset there, and a seek table in the standard seekable
format ends the file, so one record costs one short read. Any tool that reads .warc.zst files
can read them from start to end. A page whose payload is stored already becomes a revisit
record that refers to the stored one.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared_files import open_shared, write_shared
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.tables import read_table

FRAME_BYTES = 1_000_000  # records are added to a frame until it holds this much
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_MARKS = "%/:?#[]@!$&'()*+,;=~"


def _record_id(page_id: str | None, mark: str | None = None) -> str:
    """The id of a page's record; ``mark`` tells pages apart that share an id or have none."""
    name = "" if page_id is None else f"id:{quote(page_id, safe='')}"
    return f"<urn:page:{name}{'' if mark is None else '#' + mark}>"


def _page_id(record_id: str) -> str | None:
    kind, _, page_id = record_id.removeprefix("<urn:page:").removesuffix(">").partition("#")[0].partition(":")
    return unquote(page_id) if kind == "id" else None


def _record(record_id: str, url: str | None, payload: bytes, revisit: bool, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=URI_MARKS)}",
            f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if revisit:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def bundle(records: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """The bytes of a seekable file that holds (record id, record) pairs, frame by frame."""
    compressor = zstandard.ZstdCompressor(level=3)
    sizes, places, frame = [], [], bytearray()

    def closed() -> bytes:
        data = compressor.compress(bytes(frame))
        sizes.append((len(data), len(frame)))
        frame.clear()
        return data

    for record_id, record in records:
        places.append(f"{len(sizes)} {len(frame)} {record_id}\n")
        frame += record
        if len(frame) >= FRAME_BYTES:
            yield closed()
    if frame:
        yield closed()
    index = compressor.compress("".join(places).encode())
    sizes.append((8 + len(index), 0))
    yield struct.pack("<II", INDEX_MAGIC, len(index)) + index
    table = b"".join(struct.pack("<II", *size) for size in sizes)
    yield (struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table
           + struct.pack("<IBI", len(sizes), 0, SEEKABLE_MAGIC))


class Bundle:
    """Reads single records or all frames of a seekable file."""

    def __init__(self, uri: str):
        self.file = open_shared(uri)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, start = [], 0
        for size, _ in table:
            self.frames.append((start, size))
            start += size

    def frame(self, number: int) -> bytes:
        start, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, start))

    def records(self) -> Iterator[dict[str, str | bytes]]:
        """Headers and block of every record, in order."""
        for number in range(len(self.frames) - 1):
            frame, at = self.frame(number), 0
            while at < len(frame):
                record, at = read_record(frame, at)
                yield record

    def places(self) -> dict[str, tuple[int, int]]:
        """Frame and offset of each record id."""
        start, size = self.frames[-1]
        lines = zstandard.ZstdDecompressor().decompress(self.file.read_at(size - 8, start + 8)).decode()
        fields = (line.split(" ", 2) for line in lines.split("\n")[:-1])
        return {record_id: (int(frame), int(offset)) for frame, offset, record_id in fields}


def read_record(frame: bytes, at: int) -> tuple[dict[str, str | bytes], int]:
    """The record that starts at ``at``, and where the next one starts."""
    body = frame.index(b"\r\n\r\n", at) + 4
    lines = frame[at:body - 4].decode().split("\r\n")[1:]
    record: dict[str, str | bytes] = dict(line.split(": ", 1) for line in lines)
    end = body + int(record["Content-Length"])
    record["block"] = frame[body:end]
    return record, end + 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives below ``folder``; returns the table of files (uri).

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is
    stored and the others refer to it. A null page is empty; a null address is about:blank.
    Rows without an id refer to others but are not referred to; rows that repeat the id of a
    stored page are stored again. Every record has an id of its own; a reference to an id that
    several pages share names that id only.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = source.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    stored = (digests.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
              .where("n > 1 and stored_id is not null").drop("n"))
    shared = (digests.where("id is not null").groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
              .select("id", F.lit(True).alias("shared")).checkpoint())
    source = source.withColumn("shared", F.lit(None).cast("boolean")) if shared.isEmpty() else source.join(
        shared, "id", "left")
    mark = F.when(F.col("id").isNull() | F.col("shared"), F.expr("uuid()"))
    # Stored first, so that Spark can split the pages of a frequent payload in the join.
    records = (source.withColumn("digest", F.sha2("payload", 256)).join(stored.checkpoint(), "digest", "left")
               .select(F.col("id").cast("string"), mark.alias("mark"), "url", "payload",
                       (F.col("stored_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored_id"))).alias("revisit"),
                       F.col("stored_id").cast("string")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(first: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    record_id = _record_id(*row[:2])
                    yield record_id, _record(record_id, *row[2:], date)
                batch = next(batches, None)

        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"uri": [write_shared(folder, ".warc.zst", bundle(pairs(batch)))]})

    records.mapInArrow(write, "uri string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """A row per archived record of ``files``: page_id, payload size and digest, type, reference.

    The payload of each response is checked against its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = []
                for record in Bundle(uri).records():
                    headers, _, payload = record["block"].partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", headers)[1])
                    digest, kind = record["WARC-Payload-Digest"].removeprefix("sha1:"), record["WARC-Type"]
                    if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{uri}: damaged record {record['WARC-Record-ID']}")
                    refers_to = _page_id(record["WARC-Refers-To"]) if kind == "revisit" else None
                    rows.append((_page_id(record["WARC-Record-ID"]), size, digest, kind, refers_to))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), *[pa.string()] * 3])],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    rows = files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return (rows.withColumn("page_id", F.col("page_id").cast(id_type))
            .withColumn("refers_to", F.col("refers_to").cast(id_type)))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records as read from the archives."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url", "html"])
    return read_archives(write_archives(pages, run_dir(spark, "web-archives")))
