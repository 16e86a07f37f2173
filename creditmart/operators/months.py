"""Month snapshots: selecting them from a feed and listing the months of a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 1)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_floor(value: str | dt.date) -> dt.date:
    d = as_date(value)
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First-of-month date `n` months after the month of `d`."""
    index = d.year * 12 + d.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def months_in_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First-of-month dates from the month of `start` up to `end` inclusive; [] if end is earlier."""
    first, last = month_floor(start), as_date(end)
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = add_months(current, 1)
    return months


def is_month_snapshot(date_col: Column) -> Column:
    return F.dayofmonth(date_col) == 1


def month_range_slice(df: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Rows dated the first of a month between `start` floored to its month and `end`, inclusive.

    Dates are not truncated: a row dated on any other day is never selected. The
    bounds are DATE literals on the bare column, so they reach the Parquet scan as
    pushed filters and prune partitions of month-partitioned tables.
    """
    d = F.col("snapshot_date")
    return df.where(d.between(F.lit(month_floor(start)), F.lit(as_date(end))) & is_month_snapshot(d))


def all_month_snapshots(df: DataFrame) -> DataFrame:
    """Every first-of-month row, whatever its date."""
    return df.where(is_month_snapshot(F.col("snapshot_date")))


def month_index(date_col: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
