"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, base: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-12, sort: bool = True):
    """The Spark result equals the DuckDB result as a multiset of rows, floats within a tolerance."""
    got = spark_df.toPandas()
    want = duckdb_frame(base, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if sort:
        nonfloat = [i for i, c in enumerate(cols) if not any(isinstance(r[i], float) for r in g + w)]
        keyf = lambda r: _key(tuple(r[i] for i in nonfloat)) + _key(r)
        g = sorted(g, key=keyf)
        w = sorted(w, key=keyf)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
    return len(g)
