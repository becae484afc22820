"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["installments", "installment_feed", "asset_status", "branches", "loan_terms"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    columns = spark_df.columns
    got = sorted(rows_of_spark(spark_df, columns), key=_sort_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"


def assert_same_rows_frames(got_df, want_df, rel=1e-9):
    """Compare two Spark DataFrames as multisets of rows (floats within tolerance)."""
    columns = want_df.columns
    got = sorted(rows_of_spark(got_df, columns), key=_sort_key)
    want = sorted(rows_of_spark(want_df, columns), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
