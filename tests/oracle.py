"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("articles", "customers", "purchases", "recommend_requests")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.floating, float, decimal.Decimal, np.integer, int)):
        # Whole numbers compare equal whichever side stored them as float.
        r = round(float(v), 6)
        return int(r) if r.is_integer() else r
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """(equal, message): same columns, same multiset of rows after normalising."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: spark {cols} vs sql {list(want.columns)}"
    a, b = _rows(got, cols), _rows(want, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    missing = [r for r in b if r not in sa][:3]
    extra = [r for r in a if r not in sb][:3]
    return False, f"rows differ: spark {len(a)} vs sql {len(b)}; only sql {missing}; only spark {extra}"
