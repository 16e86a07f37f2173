"""Feeds delivered as headered CSV text.

Every field is read as text (no type inference pass over the data), columns are
bound by their header names, not their positions, and then cast by name to the
declared types. A delivery that lacks a declared column is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.schemas import FEEDS
from creditmart.sources.feeds import FeedSchemaError


def read_csv_text(spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False) -> DataFrame:
    """Headered, quoted CSV read with every field as text; empty fields become NULL.

    `infer_types=True` adds Spark's type-inference pass over the data (an extra
    full scan); columns are still bound by header name afterwards. Quoted fields with
    line breaks need `multi_line=True`. Each file is then read by one task, so large
    deliveries should come as several files.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer_types)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def cast_by_name(feed: str, text: DataFrame) -> DataFrame:
    """Binds text columns to the feed's declared schema by header name and casts them.

    A value that does not parse as its declared type, or an empty field, becomes NULL.
    """
    table, declared = FEEDS[feed]
    return cast_to_schema(text, declared, f"CSV delivery of {table}")


def cast_to_schema(text: DataFrame, declared, what: str = "CSV table") -> DataFrame:
    """The declared columns of `text`, found by name and cast; a missing column is an error."""
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise FeedSchemaError(f"{what} lacks declared columns: {', '.join(missing)}")
    out = []
    for field in declared.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if kind == "string":
            # An empty field is a missing value, whether or not it was quoted.
            out.append(F.when(c != "", c).alias(field.name))
        else:
            out.append(c.try_cast(field.dataType).alias(field.name))
    return text.select(out)


def read_csv_feed(spark: SparkSession, path: str, feed: str, multi_line: bool = False) -> DataFrame:
    return cast_by_name(feed, read_csv_text(spark, path, multi_line=multi_line))


def text_columns(df: DataFrame) -> DataFrame:
    """Every column as text, for landing: dates ISO, timestamps ISO with microseconds (session time zone)."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if kind == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif kind != "string":
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(out)


def csv_writer(df: DataFrame):
    """A headered CSV writer that quotes every field and keeps spaces, so text lands verbatim."""
    return (
        text_columns(df)
        .write.option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
