"""Compare Spark results with definition SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["txns", "txn_scores", "txn_lines", "risk_periods"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """The Spark frame and the SQL give the same multiset of rows (doubles to 1e-9)."""
    cols, expected = duck_rows(data_dir, sql)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b), f"column {c}: spark {a!r} != sql {b!r}\nspark row {g}\nsql row   {e}"
    return len(got)


def assert_frames_close(a, b) -> int:
    """Two Spark frames hold the same multiset of rows, doubles compared to 1e-9 relative."""
    cols = a.columns
    got = sorted((tuple(r) for r in a.collect()), key=_key)
    other = sorted((tuple(r[c] for c in cols) for r in b.select(*cols).collect()), key=_key)
    assert len(got) == len(other), f"row count {len(got)} != {len(other)}"
    for g, e in zip(got, other):
        for c, x, y in zip(cols, g, e):
            assert _close(x, y), f"column {c}: {x!r} != {y!r}\n{g}\n{e}"
    return len(got)
