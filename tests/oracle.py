"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
            midnight = bool((s.dropna() == s.dropna().dt.normalize()).all())
            s = s.map(lambda v: None if pd.isna(v) else (str(v.date()) if midnight else str(v)))
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "quantize"):
            s = s.astype(float).round(6)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is pd.NaT else v)
            s = s.map(lambda v: str(v.date()) if isinstance(v, pd.Timestamp) and v == v.normalize() else v)
            s = s.map(lambda v: v if v is None or not isinstance(v, (list, np.ndarray)) else "|".join(map(str, v)))
            s = s.map(lambda v: str(v) if v is not None and not isinstance(v, str) else v)
        out[c] = s
    out = out.astype(object).where(out.notna(), None)
    return out


def compare(spark_df, con, sql: str, rel_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = _norm(got)
    w = _norm(want)
    keys = list(g.columns)
    g = g.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    w = w.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                a, b = float(a), float(b)
                assert abs(a - b) <= max(1e-6, rel_tol * max(abs(a), abs(b))), (c, i, a, b)
            else:
                assert str(a) == str(b), (c, i, a, b)
