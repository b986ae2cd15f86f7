"""Compare a Spark result with rows computed another way (DuckDB SQL or a
brute-force Python model), ignoring row order and tiny float differences."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def normalise(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return [normalise(v) for v in value]
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.9g}")
    return value


def _sort_key(row):
    return repr([(v is None, repr(v)) for v in row])


def canonical(rows):
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=_sort_key)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-6):
    got, want = canonical(actual), canonical(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-6):
    expected = duck_rows(sql, data_dir)
    assert_same_rows(df.collect(), expected, rel)
