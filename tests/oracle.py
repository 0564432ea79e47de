"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["sales_data", "sales_feed", "manual_entries", "product_catalog", "city_regions", "region_targets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def assert_same(result: DataFrame, sql: str, data_dir: str, ordered: bool = True, rel: float = 1e-9) -> None:
    con = duck(data_dir)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = [tuple(_norm(v) for v in r) for r in expected.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    assert list(result.columns) == names, (result.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for name, x, y in zip(names, g, w):
            assert _close(x, y, rel), f"row {i} column {name}: spark {x!r} != duckdb {y!r}"
