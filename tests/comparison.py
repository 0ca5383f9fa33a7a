"""Comparing a Spark result with an equivalent DuckDB query as multisets."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["invoice_lines", "sheet_rows", "column_requirements"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(f"{float(v):.{digits}g}")
    return v


def multiset(rows, digits: int = 9, skip: set[int] = frozenset()) -> Counter:
    return Counter(tuple(_norm(v, digits) for i, v in enumerate(r) if i not in skip) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, ignore: tuple[str, ...] = ("created_date",),
                     rel: float = 1e-9):
    """Spark rows equal the SQL rows as multisets, doubles within ``rel``."""
    names, ref = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert_rows_match([tuple(r) for r in spark_df.collect()], ref, names, ignore, rel)


def _split(row):
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def assert_rows_match(got_rows, want_rows, names, ignore=("created_date",), rel: float = 1e-9):
    """Multiset equality: floats within ``rel``, everything else exactly."""
    skip = {i for i, n in enumerate(names) if n in ignore}
    got = [_split(r) for r in multiset(got_rows, 17, skip).elements()]
    want = [_split(r) for r in multiset(want_rows, 17, skip).elements()]
    if len(got) != len(want):
        raise AssertionError(f"{len(got)} rows, expected {len(want)}")
    by_key: dict = {}
    for exact, floats in want:
        by_key.setdefault(exact, []).append(floats)
    mine: dict = {}
    for exact, floats in got:
        mine.setdefault(exact, []).append(floats)
    extra = [k for k in mine if k not in by_key or len(mine[k]) != len(by_key[k])]
    if extra:
        missing = [k for k in by_key if k not in mine or len(mine[k]) != len(by_key[k])]
        raise AssertionError(f"rows differ\nextra: {extra[:5]}\nmissing: {missing[:5]}")
    for k, floats in mine.items():
        order = lambda t: tuple((math.isnan(x), x if not math.isnan(x) else 0) for x in t)
        for g, w in zip(sorted(floats, key=order), sorted(by_key[k], key=order)):
            if not _close(g, w, rel):
                raise AssertionError(f"values differ for {k}: {g} != {w}")
