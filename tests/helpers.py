"""Shared test helpers: locating the test tables and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def tables(scale: str) -> str:
    return str(data_root() / scale)


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare_rows(actual: list[tuple], expected: list[tuple], tol=1e-7) -> str | None:
    """None when both are the same multiset of rows (floats within ``tol``), else a message."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re) or not all(same_value(x, y, tol) for x, y in zip(ra, re)):
            return f"row {i} differs:\n  spark  {ra}\n  duckdb {re}"
    return None


def run_reference(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_on(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, res.fetchall()


def check_against_sql(df, folder: str, sql: str, tol=1e-7) -> str | None:
    names, expected = run_reference(folder, sql)
    if list(df.columns) != names:
        return f"columns {df.columns} != {names}"
    return compare_rows([tuple(r) for r in df.collect()], expected, tol)
