"""Test table folders, DuckDB views over them, and comparison of results.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import duckdb

from clearbook.sources.schemas import TABLE_SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(DATA_DIR, scale)


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _split(row):
    exact, approx = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), approx


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Multiset equality; float columns compare within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)} expected"
    groups = defaultdict(list)
    for row in expected:
        key, floats = _split(tuple(row))
        groups[key].append(floats)
    for row in actual:
        key, floats = _split(tuple(row))
        candidates = groups.get(key)
        assert candidates, f"unexpected row {tuple(row)}"
        for i, other in enumerate(candidates):
            if all(_close(a, b, rel, abs_tol) for a, b in zip(floats, other)):
                candidates.pop(i)
                break
        else:
            raise AssertionError(f"row {tuple(row)} differs in float columns from {candidates[:3]}")


def assert_matches_sql(df, con, sql, rel=1e-9, abs_tol=1e-6):
    expected = con.execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel, abs_tol)
    return actual
