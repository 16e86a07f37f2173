"""Clickstream rows scored as they arrive and appended to the silver clickstream table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditmart import schemas
from creditmart.operators import layers
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, month_range_slice


def clickstream_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The clickstream as a stream of Parquet files landing in `landing_dir`, with its declared schema."""
    reader = spark.readStream.schema(schemas.CLICKSTREAM)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def score_to_silver(
    arrivals: DataFrame,
    table_dir: str,
    checkpoint: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends the silver form of each arriving month snapshot of the range; other days are dropped.

    Scoring is a row-local projection, so the stream needs no state; the file
    sink's commit log lands every micro-batch exactly once.
    """
    silver = layers.silver_clickstream(month_range_slice(arrivals, start, end))
    writer = (
        silver.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("snapshot_date")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .queryName("clickstream_silver")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER_CLICKSTREAM).parquet(table_dir).select(
        *schemas.SILVER_CLICKSTREAM.fieldNames()
    )
