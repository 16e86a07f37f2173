"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df_or_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_or_rows]


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel=1e-6):
    """Spark DataFrame and DuckDB result hold the same rows (as multisets), floats within `rel`."""
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, f"columns differ: {list(duck_df.columns)} vs {columns}"
    left = sorted(rows_of(spark_df.collect(), columns), key=_sort_key)
    right = sorted(rows_of(duck_df.to_dict("records"), columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{a}\n{b}"
