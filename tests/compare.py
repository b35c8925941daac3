"""Helpers for tests: run reference SQL in DuckDB over the same tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from marketlens.sources.schemas import TABLE_NAMES


def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "zip_prefixes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} != {len(right)}"]
    a = left if ordered else sorted(left, key=_key)
    b = right if ordered else sorted(right, key=_key)
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(u, v) for u, v in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
