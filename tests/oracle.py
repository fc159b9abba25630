"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sat_cities", "store_links", "fee_actuals", "complaint_returns", "contract_master",
          "contract_answers", "contract_links", "recall_parts", "ads_daily", "order_lines",
          "vendor_invoices", "po_lines"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _canon(v):
    """Canonical text for a non-numeric cell, equal across pandas, Arrow and DuckDB types."""
    if v is None:
        return "None"
    if isinstance(v, float) and np.isnan(v):
        return "None"
    if v is pd.NaT:
        return "None"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ", ".join(_canon(x) for x in list(v)) + "]"
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, (pd.Timestamp,)) or hasattr(v, "isoformat"):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _norm(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).map(_canon)
        elif s.dtype == object:
            out[c] = s.map(_canon)
    return out


def assert_same(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = (), atol: float = 0.011,
                check_columns: bool = True) -> None:
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = [c for c in expected.columns if c not in ignore]
    assert len(got) == len(expected), f"rows: spark {len(got)} vs duckdb {len(expected)}"
    g, e = _norm(got, cols), _norm(expected, cols)
    num = [c for c in cols if pd.api.types.is_numeric_dtype(e[c]) and not pd.api.types.is_bool_dtype(e[c])]
    keys = [c for c in cols if c not in num]
    for c in num:
        g[c] = pd.to_numeric(g[c], errors="coerce").astype(float)
        e[c] = pd.to_numeric(e[c], errors="coerce").astype(float)
    sort_cols = keys + num
    g = g.astype({k: str for k in keys}).sort_values(sort_cols, na_position="last").reset_index(drop=True)
    e = e.astype({k: str for k in keys}).sort_values(sort_cols, na_position="last").reset_index(drop=True)
    for k in keys:
        bad = g[k] != e[k]
        assert not bad.any(), f"column {k} differs:\n{g[bad].head()}\n{e[bad].head()}"
    for c in num:
        a, b = g[c].to_numpy(), e[c].to_numpy()
        ok = np.isclose(a, b, atol=atol, rtol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c} differs:\n{g[~ok].head()}\n{e[~ok].head()}"
