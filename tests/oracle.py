"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["hr_snapshot", "defect_log", "hr_second_source", "training_records",
          "course_catalog", "scoring_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()[:10] if v == v.normalize() and v.hour == 0 else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        want = want[[c for c in got.columns if c in want.columns]] if set(got.columns) <= set(want.columns) else want
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g, w = _rows(got), _rows(want)
    bad = 0
    for a, b in zip(g, w):
        if not _close(a, b):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs:\n  spark {a}\n  sql   {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
