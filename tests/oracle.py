"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3) if isinstance(v, float) else v))
                 for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The Spark frame and the DuckDB statement hold the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"


def assert_rows_equal(got, want) -> None:
    """Two Spark frames hold the same multiset of rows (columns matched by name)."""
    want = want.select(*got.columns)
    a = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.collect()), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, {len(b)} expected"
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), f"\n got:  {x}\n want: {y}"
