"""Helpers to compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "feature_uploads", "what_if_entries", "score_exports")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return str(pd.Timestamp(v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, col, x, y, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (i, col, x, y, a, b)
            else:
                assert x == y, (i, col, x, y, a, b)
