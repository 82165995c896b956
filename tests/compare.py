"""Helpers that compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import math

import duckdb

TABLES = ["packets", "recording_files", "header_packets", "footer_packets", "sample_overrides"]


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, cols):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def spark_rows(df, cols):
    return [tuple(row[c] for c in cols) for row in df.select(*cols).collect()]


def assert_same(spark_df, base: str, sql: str):
    cols, drows = duck_rows(base, sql)
    srows = spark_rows(spark_df, cols)
    a = normalise(srows, cols)
    b = normalise(drows, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y} (columns {cols})"
