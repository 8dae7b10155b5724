"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("statement_lines", "insurers", "insurer_status", "capital_returns", "account_chart")


def data_dir(name: str) -> str:
    """Folder of a test data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    """A comparable plain value: NaN as None, dates and midnight timestamps as
    dates, other timestamps as naive UTC, arrays as tuples."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str],
                rel: float = 1e-9) -> list[str]:
    """Differences between two results with the same columns, matched on ``key``."""
    problems = []
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
    kidx = [cols.index(k) for k in key]
    left = {tuple(r[i] for i in kidx): r for r in _rows(spark_pdf, cols)}
    right = {tuple(r[i] for i in kidx): r for r in _rows(duck_pdf, cols)}
    if len(left) != len(spark_pdf):
        problems.append("key not unique in Spark result")
    for k in sorted(set(left) | set(right), key=_key):
        a, b = left.get(k), right.get(k)
        if a is None or b is None:
            problems.append(f"key {k} only in {'duckdb' if a is None else 'spark'}")
        else:
            for c, x, y in zip(cols, a, b):
                if not _same(x, y, rel):
                    problems.append(f"key {k} column {c}: {x!r} vs {y!r}")
        if len(problems) > 20:
            break
    return problems
