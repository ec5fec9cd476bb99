"""Compare a Spark job's result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["filings", "annotations", "filing_requests", "model_replies", "extracted_values",
          "variable_specs", "search_queries", "documents", "benchmark"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        s = v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v
        if hasattr(s, "hour") and (s.hour, s.minute, s.second, s.microsecond) == (0, 0, 0, 0):
            return s.date().isoformat()
        return s.isoformat()
    if hasattr(v, "item"):
        v = v.item()
        return round(v, 6) if isinstance(v, float) else v
    if isinstance(v, (int, bool, str)):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return float(v) if hasattr(v, "as_tuple") else v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(data, key=repr)


def assert_same(sdf, root: str, sql: str, exclude: tuple[str, ...] = ()) -> None:
    cols, got = spark_rows(sdf)
    want_df = duckdb_result(root, sql)
    assert list(want_df.columns) == cols, (list(want_df.columns), cols)
    keep = [i for i, c in enumerate(cols) if c not in exclude]
    got = sorted([tuple(r[i] for i in keep) for r in got], key=repr)
    want = sorted([tuple(r[i] for i in keep) for r in rows_of(want_df, cols)], key=repr)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected;\n"
                             f"missing {[str(m)[:400] for m in missing]}\nextra {[str(e)[:400] for e in extra]}")
