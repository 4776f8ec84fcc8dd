"""Order-insensitive comparison of query results from Spark and from DuckDB or plain Python."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _cell(float(v), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, digits) for x in v)
    if hasattr(v, "year"):
        return _cell(pd.Timestamp(v), digits)
    return v


def rows(df: pd.DataFrame, columns: list[str] | None = None, digits: int = 9) -> list[tuple]:
    cols = columns or list(df.columns)
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_cell(None if (not isinstance(v, (list, np.ndarray, bytes, bytearray)) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return rows(df.toPandas(), None, digits)


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"\n got {a}\nwant {e}"
