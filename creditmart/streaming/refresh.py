"""Keeps the feature store current while the four feeds stream in.

Each feed stream lands its arriving month snapshots under
`<landing>/<feed>/snapshot_date=…/batch_id=…` and notes the months it touched
in a change log. A single refresh stream reads that change log and, for each
micro-batch of changes, rebuilds the touched months: bronze and silver of the
feed that changed, then the feature store. Being the only writer of the gold
table, it never races with itself, and replacing a month in full leaves no rows
of an earlier version behind. Every write is keyed by month or batch id, so a
micro-batch replayed after a failure rewrites the same folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditmart import schemas
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, month_range_slice
from creditmart.plans import pipeline
from creditmart.sources.lake import Lake, read_or_empty, unsorted_months

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

BYTES_PER_BATCH = 1 << 30

# Lake tables rebuilt when a feed changes, before the feature store.
FEED_TABLES = {
    "loans": ["bronze_loans", "silver_loans"],
    "attributes": ["bronze_attributes", "silver_attributes"],
    "financials": ["bronze_financials", "silver_financials"],
    "clickstream": ["bronze_clickstream", "silver_clickstream"],
}


def feed_arrivals(
    spark: SparkSession, feed: str, landing_dir: str, files_per_batch: int | None = None, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """A raw feed as a stream of Parquet files landing in `landing_dir`, with its declared schema.

    A micro-batch takes files up to `bytes_per_batch`, so that many small files do not make as
    many batches; `files_per_batch` bounds their number instead.
    """
    reader = spark.readStream.schema(schemas.FEEDS[feed][1])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing_dir)


def land_feed(
    arrivals: DataFrame,
    feed: str,
    landing_root: str,
    changes_dir: str,
    checkpoint: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    available_now: bool = True,
) -> StreamingQuery:
    """Lands a feed's arriving month snapshots of the range and logs which months changed."""
    rows = month_range_slice(arrivals, start, end)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        with unsorted_months(batch.sparkSession):
            (
                tagged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot_date", "batch_id")
                .parquet(f"{landing_root}/{feed}")
            )
        # The months come from what was just landed, a partition listing rather than a rescan.
        landed = batch.sparkSession.read.schema(
            T.StructType(schemas.FEEDS[feed][1].fields + [T.StructField("batch_id", T.LongType())])
        ).parquet(f"{landing_root}/{feed}")
        months = landed.where(F.col("batch_id") == batch_id).select("snapshot_date").distinct()
        # A folder of its own, as other feeds may land at the same time.
        months.write.mode("overwrite").parquet(f"{changes_dir}/feed={feed}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(f"land_{feed}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_feed(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Every landed row of a feed (all micro-batches), with its declared columns; empty before any landing."""
    schema = schemas.FEEDS[feed][1]
    return read_or_empty(spark, f"{landing_root}/{feed}", schema)


def refresh_feature_store(
    spark: SparkSession,
    changes_dir: str,
    landing_root: str,
    lake_root: str,
    checkpoint: str,
    created_at: dt.datetime = pipeline.DEFAULT_CREATED_AT,
    available_now: bool = True,
) -> StreamingQuery:
    """Rebuilds the months named in each micro-batch of the change log, feed tables first, then gold.

    The months touched by a micro-batch are at most the months of the range per
    feed, so they are collected to plan the rebuild; the rows themselves stay on
    the executors.
    """
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(changes_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("feed", "snapshot_date").distinct().collect()
        if not touched:
            return
        raw = {feed: landed_feed(spark, landing_root, feed) for feed in schemas.FEEDS}
        ctx = pipeline.RunContext(spark, Lake(spark, lake_root), raw, created_at=created_at)
        for feed, tables in FEED_TABLES.items():
            months = sorted({r["snapshot_date"] for r in touched if r["feed"] == feed})
            if months:
                pipeline.build_tables(ctx, tables, months)
        all_months = sorted({r["snapshot_date"] for r in touched})
        pipeline.build_tables(ctx, ["feature_store"], all_months)

    writer = changes.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.queryName("feature_store_refresh")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_feature_store(spark: SparkSession, lake_root: str) -> DataFrame:
    return Lake(spark, lake_root).read("feature_store", pipeline.TABLES["feature_store"].schema)
