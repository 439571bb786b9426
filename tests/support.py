"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(sql: str, location: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every Parquet table of ``location`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        target = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, sql: str, location: str) -> None:
    """Assert the DataFrame and the SQL return the same multiset of rows."""
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duck_rows(sql, location))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
