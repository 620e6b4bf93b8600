"""Comparing result sets from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sales_history", "landing_files", "landing_lines", "load_runs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_pandas(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        vals = []
        for v in rec:
            if isinstance(v, pd.Timestamp) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
                v = v.date()
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return out


def rows_of_spark(df, digits: int) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
                v = v.date()
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9) -> None:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset, doubles to ``digits`` figures."""
    expected = duck(folder).execute(sql).df()
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = sorted(rows_of_spark(spark_df, digits), key=_key)
    want = sorted(rows_of_pandas(expected, digits), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
