"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "thermoflow", "plans")


def query_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for col in df.columns:
        s = df[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(_plain)
        out[col] = s
    return out


def _plain(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.ndarray):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return int(pd.Timestamp(v).tz_localize(None).value // 1000) if v.tzinfo is None else int(pd.Timestamp(v).tz_convert("UTC").tz_localize(None).value // 1000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1000)
    return v


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, (float, np.floating)) and math.isnan(v)


def _same(a, b, rel: float) -> bool:
    a_na = _missing(a)
    b_na = _missing(b)
    if a_na or b_na:
        return a_na and b_na
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None, rel: float = 1e-9) -> None:
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    cols = list(got.columns)
    order = key or cols

    def sort_key(row):
        return tuple((_missing(x), "" if _missing(x) else str(x)) for x in row)

    got_rows = sorted((tuple(r) for r in got[cols].astype(object).itertuples(index=False)), key=lambda r: sort_key([r[cols.index(k)] for k in order] + list(r)))
    exp_rows = sorted((tuple(r) for r in exp[cols].astype(object).itertuples(index=False)), key=lambda r: sort_key([r[cols.index(k)] for k in order] + list(r)))
    bad = [(g, e) for g, e in zip(got_rows, exp_rows) if not all(_same(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
