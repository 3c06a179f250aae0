"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["log_lines", "topic_records", "catalog_products", "alert_rules", "alert_history"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    con.close()
    return df


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (str, bytes, int, float, bool)):
        return v
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str).where(out[c].notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    norm = _normalise(df)
    rows = []
    for r in norm.itertuples(index=False):
        rows.append(tuple(None if (v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v for v in r))
    return sorted(rows, key=lambda t: tuple((v is None, str(type(v)), str(v)) for v in t))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b or str(a) == str(b)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for x, y in zip(g, w):
        assert all(_same(a, b) for a, b in zip(x, y)), f"{x} != {y}"
