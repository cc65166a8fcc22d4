"""Compare a Spark result with a DuckDB reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "trending_observations", "crawler_messages", "api_raw_details", "search_pages", "detail_responses",
    "language_categories", "crawler_config", "config_updates",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, sql: str, root: str) -> None:
    con = duck(root)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref_rows = cur.fetchall()
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == ref_cols, (list(spark_df.columns), ref_cols)
    g = sorted([tuple(_norm(v) for v in row) for row in got_rows], key=_key)
    r = sorted([tuple(_norm(v) for v in row) for row in ref_rows], key=_key)
    assert len(g) == len(r), f"row count {len(g)} != {len(r)}"
    for a, b in zip(g, r):
        assert a == b, f"first difference:\n spark: {a}\n sql:   {b}"
