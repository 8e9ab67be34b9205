"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from halyard.session import build_session
from halyard.sources.tables import SCHEMAS, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "halyard-tests", 4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halyard-test-ckpt-"))
    yield s
    s.stop()


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        scale = 10 ** (digits - 1 - int(math.floor(math.log10(abs(v)))))
        return round(v * scale) / scale
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
          "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
          "VARCHAR[]": "array<string>", "BIGINT[]": "array<bigint>", "DOUBLE[]": "array<double>"}


def _spark_type(t: str) -> str:
    """DuckDB type text → Spark simpleString, through lists and structs."""
    t = t.strip()
    if t.endswith("[]"):
        return f"array<{_spark_type(t[:-2])}>"
    if t.startswith("STRUCT(") and t.endswith(")"):
        body, fields, depth, cur = t[7:-1], [], 0, ""
        for ch in body:
            if ch == "," and depth == 0:
                fields.append(cur)
                cur = ""
                continue
            depth += ch == "("
            depth -= ch == ")"
            cur += ch
        fields.append(cur)
        parts = []
        for f in fields:
            name, typ = f.strip().split(" ", 1)
            parts.append(f"{name.strip(chr(34))}:{_spark_type(typ)}")
        return "struct<" + ",".join(parts) + ">"
    return _TYPES.get(t, t)


def rows_equal(spark_df, con, sql: str, digits: int = 6) -> None:
    """Assert the Spark result equals the DuckDB result (names, types and
    rows), ignoring row order."""
    got = spark_df.collect()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [_spark_type(str(d[1])) for d in cur.description]
    want = cur.fetchall()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert got_types == types, (got_types, types)
    g = sorted((tuple(_norm(x, 15) for x in r) for r in got), key=lambda r: repr(_norm(r, 4)))
    w = sorted((tuple(_norm(x, 15) for x in r) for r in want), key=lambda r: repr(_norm(r, 4)))
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(a, b, 10.0 ** -digits), (a, b)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="session")
def compare():
    return rows_equal


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def get(data_dir: str):
        if data_dir not in cache:
            cache[data_dir] = duck_for(data_dir)
        return cache[data_dir]
    return get
