"""Comparing a Spark result with an expected pandas frame, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

LANDED = ["areas", "air_sensors", "weather_payloads", "crash_payloads", "detail_payloads",
          "sensor_pages", "case_cache"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v) -> str:
    if v is None:
        return "<NULL>"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "<NULL>"
        return str(int(v)) if float(v).is_integer() else repr(round(float(v), 9))
    if isinstance(v, (pd.Timestamp, dt.date)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object).where(df[c].notna(), None)]
                        for c in df.columns})
    return out


def assert_same_rows(expected: pd.DataFrame, actual: pd.DataFrame, ordered: bool = False) -> None:
    assert list(expected.columns) == list(actual.columns)
    a, b = normalized(expected), normalized(actual)
    if not ordered:
        a = a.sort_values(list(a.columns)).reset_index(drop=True)
        b = b.sort_values(list(b.columns)).reset_index(drop=True)
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        diff = diff[diff["_merge"] != "both"]
        raise AssertionError(
            f"{len(expected)} expected vs {len(actual)} actual rows; first differences:\n"
            f"{diff.head(10).to_string()}")
