"""Order-insensitive comparison of a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["reviews", "review_lines", "score_requests", "stop_words"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(actual: list[tuple], expected: list[tuple], digits: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (int, float)) and not isinstance(w, bool):
                if abs(u - w) > 1e-6 * max(1.0, abs(w)):
                    return False, f"{x} != {y}"
            elif isinstance(w, float) and isinstance(u, int) and not isinstance(u, bool):
                if abs(u - w) > 1e-6 * max(1.0, abs(w)):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()
