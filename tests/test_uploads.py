"""Upload parsing and profiling against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from tessera.functions.numeric import NUMBER_PATTERN
from tessera.operators import csv_text
from tessera.plans import uploads

_NUM = re.compile(NUMBER_PATTERN)


def _py_number(text):
    if text is None or not _NUM.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def _py_parse(rows):
    """Records per upload by the stated rules, with the standard library's csv reader."""
    lines = {}
    for uid, no, line in rows:
        lines[(uid, no)] = line
    by_upload = defaultdict(dict)
    for (uid, no), line in lines.items():
        if line.endswith("\r"):
            line = line[:-1]
        by_upload[uid][no] = line
    headers, records = {}, {}
    for uid, ls in by_upload.items():
        if 0 not in ls:
            continue
        head = ls[0][1:] if ls[0].startswith("\ufeff") else ls[0]
        names = next(csv.reader([head])) if head else [""]
        headers[uid] = names
        for no in sorted(n for n in ls if n > 0):
            raw = next(csv.reader([ls[no]])) if ls[no] else [""]
            if not any(raw):
                continue
            cells = [c.strip() or None for c in raw]
            cells = (cells + [None] * len(names))[:len(names)]
            records[(uid, no)] = cells
    return headers, records


@pytest.fixture(scope="module")
def odd_lines():
    import duckdb

    base = data_dir("odd")
    return duckdb.sql(f"SELECT upload_id, line_no, line FROM read_parquet('{base}/upload_lines.parquet')").fetchall()


@pytest.fixture(scope="module")
def expected(odd_lines):
    return _py_parse(odd_lines)


def test_split_cells_edge_cases(spark):
    # Lines made up for the test: empty cells, quotes, doubled quotes, long quoted text.
    cases = ["a,,b", "", ",", '"a, b",c', 'x,"said ""ok"", then left"', "1,2,", '"",x',
             '"p,q"r,s', '"p""q" ,"",', '"a"b"c,d"', '"' + "y" * 20000 + '",z']
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [r[0] for r in df.select(csv_text.split_cells(df["line"])).collect()]
    want = [next(csv.reader([c])) if c else [""] for c in cases]
    assert got == want


def test_cells_match_plain_reading(spark, expected):
    headers, records = expected
    cells = uploads.upload_cells(spark, data_dir("odd")).collect()
    got = {(r.upload_id, r.line_no, r.col_index): (r.col_name, r.cell) for r in cells}
    want = {}
    for (uid, no), cs in records.items():
        for i, c in enumerate(cs):
            want[(uid, no, i)] = (headers[uid][i], c)
    assert got == want


def test_kinds_profile_and_top_values(spark, expected):
    headers, records = expected
    base = data_dir("odd")
    cols = defaultdict(list)
    for (uid, no), cs in records.items():
        for i, c in enumerate(cs):
            cols[(uid, i)].append(c)
    kinds = {(r.upload_id, r.col_index): r for r in uploads.upload_column_kinds(spark, base).collect()}
    assert set(kinds) == set(cols)
    for key, vals in cols.items():
        nums = [x for x in (_py_number(v) for v in vals) if x is not None]
        r = kinds[key]
        assert (r.n_cells, r.n_numeric) == (len(vals), len(nums))
        assert r.kind == ("numeric" if 10 * len(nums) > 7 * len(vals) else "categorical")
    prof = {(r.upload_id, r.col_index): r for r in uploads.upload_numeric_profile(spark, base).collect()}
    for key, vals in cols.items():
        nums = sorted(x for x in (_py_number(v) for v in vals) if x is not None)
        if not nums:
            assert key not in prof
            continue
        n = len(nums)
        r = prof[key]
        assert r.n == n and r.min == nums[0] and r.max == nums[-1]
        assert r.q1 == nums[n // 4] and r.q3 == nums[3 * n // 4]
        assert r.median == pytest.approx((nums[(n - 1) // 2] + nums[n // 2]) / 2)
        assert r.mean == pytest.approx(sum(nums) / n, rel=1e-9, abs=1e-9)
    top = defaultdict(list)
    for r in uploads.upload_top_categories(spark, base).collect():
        top[(r.upload_id, r.col_index)].append((r.rank, r.value, r.n))
    for key, vals in cols.items():
        if kinds[key].kind != "categorical":
            assert key not in top
            continue
        counts = Counter("" if v is None else v for v in vals)
        want = sorted(counts.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:10]
        assert [(v, n) for _, v, n in sorted(top[key])] == want


def test_correlations_match_plain_sums(spark, expected):
    headers, records = expected
    got = {(r.upload_id, r.col_a, r.col_b): (r.n_pairs, r.r)
           for r in uploads.upload_correlations(spark, data_dir("odd")).collect()}
    per = defaultdict(list)
    for (uid, no), cs in records.items():
        per[uid].append([_py_number(c) for c in cs])
    want = {}
    for uid, rows in per.items():
        width = len(headers[uid])
        count = [sum(1 for r in rows if r[i] is not None) for i in range(width)]
        for a in range(width):
            for b in range(width):
                if count[a] < 2 or count[b] < 2:
                    continue
                pairs = [(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None]
                n = len(pairs)
                r_ = 0.0
                if n >= 2:
                    ma = sum(p[0] for p in pairs) / n
                    mb = sum(p[1] for p in pairs) / n
                    sxx = sum((p[0] - ma) ** 2 for p in pairs)
                    syy = sum((p[1] - mb) ** 2 for p in pairs)
                    sxy = sum((p[0] - ma) * (p[1] - mb) for p in pairs)
                    if sxx > 0 and syy > 0:
                        r_ = 1.0 if a == b else sxy / math.sqrt(sxx * syy)
                want[(uid, a, b)] = (n, r_)
    assert set(got) == set(want)
    for k, (n, r_) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(r_, abs=1e-7)


def test_preview_and_dataset(spark, expected):
    headers, records = expected
    base = data_dir("odd")
    per = defaultdict(list)
    for (uid, no), cs in records.items():
        per[uid].append((no, cs))
    got = defaultdict(list)
    for r in uploads.preview_rows(spark, base).collect():
        got[r.upload_id].append((r.line_no, list(r.cells), r.n_records))
    for uid, recs in per.items():
        recs.sort()
        assert sorted(got[uid]) == [(no, cs, len(recs)) for no, cs in recs[:5]]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = {r.upload_id: r for r in uploads.upload_dataset(spark, base, out).collect()}
    for uid, r in summary.items():
        n = len(per.get(uid, []))
        assert r.n_records == n and r.status == ("ok" if n else "no_data")
        assert r.n_columns == len(headers.get(uid, []))
    assert os.path.isdir(f"{out}/cells") and os.path.isdir(f"{out}/kinds") and os.path.isdir(f"{out}/preview")


def test_catalog_merge_batches_and_rerun(spark):
    base = data_dir("odd")
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{base}/uploads.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = uploads.merge_catalog(spark, rows, None, f"{out}/all")
    cut = rows.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    uploads.merge_catalog(spark, rows.where(F.col("uploaded_at") < F.lit(cut)), None, f"{out}/b1")
    uploads.merge_catalog(spark, rows, f"{out}/b1", f"{out}/b2")
    again = uploads.merge_catalog(spark, rows, f"{out}/b2", f"{out}/b3")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))
    best = {}
    for r in rows.dropDuplicates(["upload_id"]).collect():
        cur = best.get(r.file_name)
        n = (cur[1] if cur else 0) + 1
        if cur is None or (r.uploaded_at, r.upload_id) > (cur[0].uploaded_at, cur[0].upload_id):
            cur = (r, n)
        best[r.file_name] = (cur[0], n)
    got = {r.file_name: (r.upload_id, r.n_versions) for r in whole.collect()}
    assert got == {k: (v[0].upload_id, v[1]) for k, v in best.items()}


def test_rejected_uploads(spark, odd_lines, expected):
    headers, records = expected
    base = data_dir("odd")
    kept = {uid for uid, _ in records}
    lines = {}
    for uid, no, _ in odd_lines:
        lines.setdefault(uid, set()).add(no)
    ids = [r.upload_id for r in spark.read.parquet(f"{base}/uploads.parquet").select("upload_id").collect()]
    want = {}
    for uid in set(ids) - kept:
        nos = lines.get(uid, set())
        reason = ("no_lines" if not nos else "no_header" if 0 not in nos
                  else "header_only" if len(nos) == 1 else "empty_records")
        want[uid] = (len(nos), len(headers.get(uid, [])), reason)
    got = {r.upload_id: (r.n_lines, r.n_columns, r.reason) for r in uploads.upload_rejects(spark, base).collect()}
    assert got == want


def test_rejected_uploads_reasons(spark):
    # Uploads and lines made up for the test: one per reason, and one good upload.
    ups = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.csv"), (4, "d.csv"), (5, "e.csv")],
                                "upload_id long, file_name string")
    lines = spark.createDataFrame([(2, 0, "x,y"), (3, 0, "x,y"), (3, 1, ""), (3, 2, ","),
                                   (4, 1, "1,2"), (5, 0, "x"), (5, 1, "7")],
                                  "upload_id long, line_no long, line string")
    got = {r.upload_id: (r.n_lines, r.n_columns, r.reason) for r in uploads.rejected_uploads(ups, lines).collect()}
    assert got == {1: (0, 0, "no_lines"), 2: (1, 2, "header_only"), 3: (3, 2, "empty_records"),
                   4: (1, 0, "no_header")}
