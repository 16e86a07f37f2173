"""Builds the mart from a folder of delivered CSV feeds, from the shell:

    spark-submit creditmart/plans/build.py SOURCE TARGET [--start 2023-01-01] [--end 2024-12-01] [--multi-line]

SOURCE holds one headered CSV file, or a folder of such files, per feed: `lms_loan_daily.csv`,
`features_attributes.csv`, `features_financials.csv` and `feature_clickstream.csv`. TARGET
is the lake folder that receives the tables.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators.months import DEFAULT_END, DEFAULT_START
from creditmart.plans import pipeline
from creditmart.schemas import FEEDS
from creditmart.sources.csv_feed import read_csv_feed


def context(spark: SparkSession, source: str, target: str, multi_line: bool = False) -> pipeline.RunContext:
    """A run over the CSV feeds in `source`. One that lacks a declared column stops it here, before any table changes."""
    raw = {feed: read_csv_feed(spark, f"{source.rstrip('/')}/{table}.csv", feed, multi_line) for feed, (table, _) in FEEDS.items()}
    return pipeline.context(spark, source, target, raw=raw)


def main(arguments: list[str] | None = None) -> DataFrame:
    """Builds all ten tables, shows both stores, and returns the rows stored per table and month."""
    parser = argparse.ArgumentParser(description="Build the credit mart from a folder of CSV feeds.")
    parser.add_argument("source", help="folder with one CSV file or folder per feed")
    parser.add_argument("target", help="lake folder that receives the tables")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=DEFAULT_START, help="first month")
    parser.add_argument("--end", type=dt.date.fromisoformat, default=DEFAULT_END, help="last month")
    parser.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks; each file is read by one task")
    options = parser.parse_args(arguments)

    ctx = context(SparkSession.builder.appName("creditmart build").getOrCreate(), options.source, options.target, options.multi_line)
    pipeline.backfill(ctx, options.start, options.end)
    stored = pipeline.count_stored(ctx, options.start, options.end)
    for table, key in (("label_store", "loan_id"), ("feature_store", "Customer_ID")):
        rows = stored.where(stored["table"] == table).groupBy().sum("rows").first()[0]
        print(f"{table}: {rows or 0} rows")
        ctx.lake.preview(table, pipeline.TABLES[table].schema, ["snapshot_date", key], rows=5).show()
    return stored


if __name__ == "__main__":
    main().show(1000, truncate=False)
