"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("receipts", "products", "receipt_resends", "receipt_arrivals")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same_value(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets (floats within ``rel``)."""
    con = duck(folder)
    ref = con.sql(sql)
    ref_cols = list(ref.columns)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in ref_cols], (got_cols, ref_cols)
    expected = rows_of(ref.fetchall())
    got = rows_of(r for r in spark_df.collect())
    assert len(got) == len(expected), f"{len(got)} rows, reference has {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        for c, gv, ev in zip(got_cols, g, e):
            assert same_value(gv, ev, rel), f"row {i} column {c}: {gv!r} != {ev!r}\n{g}\n{e}"
