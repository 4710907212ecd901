"""Comparison helpers: run SQL on DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     tol: float = 1e-9, max_mismatch: int = 0):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    bad = [(a, e) for a, e in zip(actual, expected)
           if len(a) != len(e) or not all(_close(x, y, tol) for x, y in zip(a, e))]
    assert len(bad) <= max_mismatch, f"{len(bad)} rows differ, e.g. {bad[:5]}"


def exact_rates(sql: str) -> str:
    """The same SQL with every rate taken as an exact decimal, so sums carry no rounding noise."""
    return re.sub(r"(\w+)\.exchange2_rub", r"CAST(\1.exchange2_rub AS DECIMAL(38,10))", sql)


def assert_rows_match_either(actual: list[tuple], expected_a: list[tuple], expected_b: list[tuple],
                             tol: float = 1e-9):
    """Each row must equal the first oracle's row or the second's (same row position after sorting)."""
    assert len(actual) == len(expected_a) == len(expected_b), (
        f"row counts differ: {len(actual)} vs {len(expected_a)} / {len(expected_b)}")
    actual = sorted(actual, key=_key)
    expected_a = sorted(expected_a, key=_key)
    expected_b = sorted(expected_b, key=_key)

    def same(x, y):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))

    bad = [(a, e, f) for a, e, f in zip(actual, expected_a, expected_b) if not (same(a, e) or same(a, f))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:5]}"
