"""Helpers for checking jobs against reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os



def duckdb_frame(data_dir: str, sql: str):
    """Run ``sql`` in an in-process DuckDB with every Parquet table of ``data_dir``
    registered as a view under its own name; returns a pandas frame."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (_dt.datetime,)):
        return v.date().isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, int):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of_pandas(pdf, columns):
    recs = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        recs.append(tuple(_norm(v) for v in rec))
    return recs


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare_rows(left, right, rel=1e-9, abs_tol=1e-6) -> list[str]:
    """Differences between two row multisets, floats compared with tolerance."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        return problems
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                same = va is None and vb is None
            elif isinstance(va, (int, float)) and isinstance(vb, (int, float)):
                same = math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol)
            else:
                same = va == vb
            if not same:
                problems.append(f"{ra} != {rb}")
                break
        if len(problems) > 5:
            break
    return problems


def check_against_sql(df, data_dir: str, sql: str) -> list[str]:
    """Compare a Spark result with the reference SQL's result on the same tables."""
    expected = duckdb_frame(data_dir, sql)
    missing = [c for c in df.columns if c not in expected.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    return compare_rows(rows_of_spark(df), rows_of_pandas(expected, df.columns))


__all__ = ["check_against_sql", "compare_rows", "duckdb_frame"]
