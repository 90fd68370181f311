"""Archives give back every page, and single records by their id."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import zstandard

from tessera.llm import web_archives as module
from tessera.llm.web_archives import Bundle, read_archives, read_record, write_archives


def test_round_trip_and_single_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "FRAME_BYTES", 300)
    pages = [(1, "http://a/é b\n", "<p>é\r\n\r\n</p>"), (2, None, None), (3, "u", ""), (4, "u", "same"),
             (9, "u", "same"), (7, "u", "same"), (None, "u", "same"), (None, "u", "alone"), (11, "u", "x" * 5000)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, digest int")
    files = write_archives(df.repartition(3), str(tmp_path / "out"))
    got = {tuple(r) for r in read_archives(files).collect()}
    newest = {"same": 9, "": 3}
    wanted = set()
    for page_id, _, html in pages:
        payload, first = (html or "").encode(), newest.get(html or "", page_id)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        wanted.add((page_id, len(payload), digest, *(("response", None) if page_id == first else ("revisit", first))))
    assert got == wanted
    for row in files.collect():
        archive = Bundle(row.uri)
        for record_id, (frame, offset) in archive.places().items():
            record, _ = read_record(archive.frame(frame), offset)
            assert record["WARC-Record-ID"] == record_id
        with open(row.uri, "rb") as f:  # plain decompression reads the whole file
            whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        assert whole.count(b"WARC/1.1\r\n") == len(archive.places())


def test_small_payloads_are_all_stored(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id bigint, url string, html string")
    out = read_archives(write_archives(df, str(tmp_path / "a"), min_bytes=3)).collect()
    assert [r.record_type for r in out] == ["response", "response"]
    assert read_archives(write_archives(df.limit(0), str(tmp_path / "b"))).count() == 0
