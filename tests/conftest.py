"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the stored tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session("local[*]", 8, extra={"spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(sql: str, base_dir: str, tables: list[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def assert_same_rows(actual: list, expected: list, key_len: int, digits: int = 6, rel: float = 1e-9):
    """Compare two row lists as keyed sets, floats within a tolerance."""
    a = sorted((tuple(r) for r in actual), key=lambda r: tuple(str(x) for x in r[:key_len]))
    e = sorted((tuple(r) for r in expected), key=lambda r: tuple(str(x) for x in r[:key_len]))
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                    continue
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (ra, re_)
            else:
                assert x == y, (ra, re_)
