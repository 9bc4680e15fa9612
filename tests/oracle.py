"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_ticks", "landed_polls", "poll_landings", "hourly_prices", "instruments", "events"]


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    out.sort(key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))
    return out


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key=None, rel=1e-9) -> list[str]:
    """Differences between two results; empty when they agree."""
    cols = list(spark_pdf.columns)
    problems = []
    if sorted(cols) != sorted(duck_pdf.columns):
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: spark {len(spark_pdf)} duckdb {len(duck_pdf)}")
    order = list(key) if key else cols
    rest = [c for c in cols if c not in order]
    left = rows_of(spark_pdf, order + rest)
    right = rows_of(duck_pdf, order + rest)
    if key:
        lk = {r[: len(order)]: r for r in left}
        rk = {r[: len(order)]: r for r in right}
        if len(lk) != len(left):
            problems.append("spark result repeats a key")
        for k in list(lk)[:]:
            if k not in rk:
                problems.append(f"only in spark: {lk[k]}")
            elif not all(same_value(a, b, rel) for a, b in zip(lk[k], rk[k])):
                problems.append(f"values differ: {lk[k]} vs {rk[k]}")
            if len(problems) > 10:
                break
        for k in rk:
            if k not in lk:
                problems.append(f"only in duckdb: {rk[k]}")
                if len(problems) > 10:
                    break
    else:
        for a, b in zip(left, right):
            if not all(same_value(x, y, rel) for x, y in zip(a, b)):
                problems.append(f"rows differ: {a} vs {b}")
                if len(problems) > 10:
                    break
    return problems
