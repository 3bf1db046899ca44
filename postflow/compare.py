"""Comparison of a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math

import pandas as pd
from pyspark.sql import Row


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, Row):
        return _norm_value(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, str):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
    return v


def _key_part(x) -> str:
    if x is None:
        return "\x00"
    if isinstance(x, float):
        return f"f{x:.6g}"
    if isinstance(x, bool):
        return f"b{x}"
    if isinstance(x, int):
        return f"i{x:+021d}"
    return f"s{x!r}"


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key_part(x) for x in r))


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results with the same columns, ignoring row order."""
    problems = []
    columns = list(got.columns)
    if sorted(columns) != sorted(want.columns):
        return [f"columns differ: {columns} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    a, b = normalized_rows(got, columns), normalized_rows(want, columns)
    for ra, rb in zip(a, b):
        if not all(_equal(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) >= limit:
                break
    return problems
