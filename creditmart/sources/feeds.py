"""Raw feeds: read by name with their declared schema, after checking it.

A feed is read from `<source_dir>/<table>.parquet`. Its footer schema is
compared with the declared one before any data is read; a missing column or a
column of another type stops the feed, so a broken delivery is never landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.schemas import FEEDS


class FeedSchemaError(ValueError):
    """A raw feed lacks a declared column or holds one with another type."""


def feed_path(source_dir: str, feed: str) -> str:
    table, _ = FEEDS[feed]
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def compare_schema(feed: str, found: T.StructType) -> list[tuple[str, str, str | None, str | None, str]]:
    """Rows (feed table, column, declared type, found type, status) for one feed.

    Status is 'ok', 'missing', 'extra' or 'type_mismatch'; names compare exactly.
    """
    table, declared = FEEDS[feed]
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for field in declared.fields:
        want = field.dataType.simpleString()
        have = found_types.get(field.name)
        if have is None:
            status = "missing"
        elif have != want:
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append((table, field.name, want, have, status))
    declared_names = set(declared.fieldNames())
    for field in found.fields:
        if field.name not in declared_names:
            rows.append((table, field.name, None, field.dataType.simpleString(), "extra"))
    return rows


def check_schema(feed: str, found: T.StructType) -> None:
    problems = [r for r in compare_schema(feed, found) if r[4] in ("missing", "type_mismatch")]
    if problems:
        detail = ", ".join(f"{r[1]} {r[4]} (declared {r[2]}, found {r[3]})" for r in problems)
        raise FeedSchemaError(f"feed {FEEDS[feed][0]} does not match its declared schema: {detail}")


def conform(feed: str, df: DataFrame) -> DataFrame:
    """Checks a feed's columns and returns exactly the declared columns, in order."""
    check_schema(feed, df.schema)
    _, declared = FEEDS[feed]
    return df.select([F.col(f.name) for f in declared.fields])


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Reads a raw feed with its declared schema; fails before landing if the schema differs."""
    return conform(feed, spark.read.parquet(feed_path(source_dir, feed)))
