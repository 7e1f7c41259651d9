"""Order-free row comparison with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tests.conftest import RAW_TABLES

LOAD_TIME_COLUMNS = {"loaded_at", "loaded_at_utc"}


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df, drop=LOAD_TIME_COLUMNS):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, location: str, columns: list[str]):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(r) for r in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_) and all(_same(x, y) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
