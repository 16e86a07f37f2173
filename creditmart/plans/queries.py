"""Ready-made jobs of the mart, each taking a session and the folder of raw feeds.

Every function reads the raw tables `<source_dir>/<table>.parquet` and returns a
DataFrame. Jobs that publish tables write them into a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from creditmart.functions import attributes
from creditmart.functions.loans import months_before
from creditmart.operators import history, labels, ledger, loan_book, portfolio, profiles
from creditmart.operators import months as month_ops
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, months_in_range
from creditmart.plans import audit, pipeline, rollup_feed
from creditmart.schemas import FEATURE_STORE_COLUMNS, FEEDS
from creditmart.sources.feeds import compare_schema, feed_path, read_feed
from creditmart.sources import csv_feed
from creditmart.sources.lake import Lake, derived_table, fresh_dir, read_or_empty, shared_root, upsert


def _run(spark: SparkSession, source_dir: str, name: str, **kwargs) -> pipeline.RunContext:
    return pipeline.context(spark, source_dir, fresh_dir(spark, name), **kwargs)


def _publish(spark: SparkSession, source_dir: str, table: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Builds `table` and everything it depends on for the range, and reads it back."""
    ctx = _run(spark, source_dir, table)
    order = _dependencies(table)
    months = months_in_range(start, end)
    pipeline.build_tables(ctx, order, months)
    return ctx.read(table, months)


def _dependencies(table: str) -> list[str]:
    seen: list[str] = []

    def visit(t: str) -> None:
        for parent in pipeline.TABLES[t].upstream:
            visit(parent)
        if t not in seen:
            seen.append(t)

    visit(table)
    return seen


# Landing and refining layers -------------------------------------------------


def bronze_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the ledger's month snapshots of the default range as the bronze table."""
    return _publish(spark, source_dir, "bronze_loans")


def bronze_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands customer attribute month snapshots as the bronze table."""
    return _publish(spark, source_dir, "bronze_attributes")


def bronze_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands customer financial month snapshots as the bronze table."""
    return _publish(spark, source_dir, "bronze_financials")


def bronze_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands clickstream month snapshots as the bronze table."""
    return _publish(spark, source_dir, "bronze_clickstream")


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ledger with months on book, arrears, days past due and payment ratios."""
    return _publish(spark, source_dir, "silver_loans")


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired financials with credit history months, affordability ratios and spending class."""
    return _publish(spark, source_dir, "silver_financials")


def silver_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes with integer age, occupation class, age band and age risk score."""
    return _publish(spark, source_dir, "silver_attributes")


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clickstream with engagement scores and the mean-square signal."""
    return _publish(spark, source_dir, "silver_clickstream")


def label_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default labels at six months on book, 1 when at least 30 days past due."""
    return _publish(spark, source_dir, "label_store")


def feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide feature row per customer and month present in all four feeds."""
    return _publish(spark, source_dir, "feature_store")


def month_range_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger month snapshots of the default range."""
    return _slice(read_feed(spark, source_dir, "loans"))


def _slice(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return month_ops.month_range_slice(df, start, end)


def backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds all ten tables for the default range; rows per table and month."""
    return pipeline.backfill(_run(spark, source_dir, "backfill"))


def label_store_readback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the label store, then reads every stored month back as one table."""
    ctx = _run(spark, source_dir, "label_store_readback")
    pipeline.build_tables(ctx, _dependencies("label_store"), months_in_range(DEFAULT_START, DEFAULT_END))
    return ctx.lake.read("label_store", pipeline.TABLES["label_store"].schema)


def feature_store_readback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the feature store, then reads every stored month back as one table."""
    ctx = _run(spark, source_dir, "feature_store_readback")
    pipeline.build_tables(ctx, _dependencies("feature_store"), months_in_range(DEFAULT_START, DEFAULT_END))
    return ctx.lake.read("feature_store", pipeline.TABLES["feature_store"].schema)


# In-memory silver frames used by the reports -----------------------------------


def _raw(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return read_feed(spark, source_dir, feed)


def _latest_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each ledger month snapshot, from a table by month that all reports share."""
    raw = _raw(spark, source_dir, "loans")
    build = lambda: ledger.dedup_latest(month_ops.all_month_snapshots(raw))
    return derived_table(spark, "latest-ledger", feed_path(source_dir, "loans"), ledger.dedup_latest(raw).schema, build)


def _range_months(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The first-of-month dates of a range as a one-column frame (one row per month)."""
    return spark.createDataFrame([(m,) for m in months_in_range(start, end)], "snapshot_date date")


# Ledger quality -------------------------------------------------------------------


def ledger_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each loan month snapshot in the default range."""
    return _slice(_latest_ledger(spark, source_dir))


def duplicate_ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan month snapshots sent more than once, exact repeats versus conflicting re-sends."""
    return ledger.duplicate_rows(month_ops.all_month_snapshots(_raw(spark, source_dir, "loans")))


def ledger_gap_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing between each loan's first and last month snapshot."""
    return ledger.snapshot_gaps(month_ops.all_month_snapshots(_raw(spark, source_dir, "loans")))


def ledger_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger month snapshots of the range that fail their declared types, one row per bad field, stored by month."""
    bad = ledger.quarantine(_slice(_raw(spark, source_dir, "loans")))
    root = fresh_dir(spark, "ledger_quarantine")
    bad.write.partitionBy("snapshot_date").parquet(root)
    return read_or_empty(spark, root, bad.schema)


def off_cycle_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the ledger and clickstream not dated the first of a month, per calendar month."""
    loans = ledger.off_cycle_rows(_raw(spark, source_dir, "loans"), "lms_loan_daily", "loan_id")
    clicks = ledger.off_cycle_rows(_raw(spark, source_dir, "clickstream"), "feature_clickstream", "Customer_ID")
    return loans.unionByName(clicks)


def customer_key_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger customer keys that only match a customer feed after trimming and upper-casing."""
    return ledger.customer_key_mismatch(
        _raw(spark, source_dir, "loans"),
        _raw(spark, source_dir, "attributes"),
        _raw(spark, source_dir, "financials"),
        _raw(spark, source_dir, "clickstream"),
    )


# Portfolio ------------------------------------------------------------------------


def portfolio_restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's portfolio totals as known one to twelve months later."""
    return portfolio.restatement_history(month_ops.all_month_snapshots(_raw(spark, source_dir, "loans")))


def _flexible(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/lms_flex_daily.parquet")


def loan_prepayment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flexible loans repaid in full before their tenure ends, with the month and the amount prepaid."""
    return ledger.early_repayments(month_ops.all_month_snapshots(_flexible(spark, source_dir)))


def _loan_book_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_ops.all_month_snapshots(loan_book.loan_book(_raw(spark, source_dir, "loans"), _flexible(spark, source_dir)))


def time_to_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vintage, the share of loans free of default by age; loans still running or repaid early leave the count."""
    return loan_book.time_to_default(_loan_book_months(spark, source_dir))


def exposure_at_grant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each borrower's other debt as known on the day a loan was granted."""
    return loan_book.exposure_at_grant(_loan_book_months(spark, source_dir))


def rollup_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delivery of both ledgers changed in the customers' monthly loan totals."""
    folder = fresh_dir(spark, "rollup_change_feed")
    rollup_feed.update(_loan_book_months(spark, source_dir), folder)
    return rollup_feed.read_changes(spark, folder)


# Labels ----------------------------------------------------------------------------


TRAINING_SCHEMA = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("label", IntegerType()),
        StructField("snapshot_date", DateType()),
        StructField("feature_date", DateType()),
        StructField("Age", IntegerType()),
        StructField("Annual_Income_Clean", FloatType()),
        StructField("debt_to_income_ratio", DoubleType()),
        StructField("Credit_History_Age_Months", IntegerType()),
        StructField("positive_behavior_score", LongType()),
        StructField("negative_behavior_score", LongType()),
        StructField("total_engagement_score", LongType()),
        StructField("Max_DPD", IntegerType()),
        StructField("Overdue_Rate", DoubleType()),
    ]
)

POINT_IN_TIME_START = dt.date(2022, 12, 1)
POINT_IN_TIME_END = dt.date(2025, 2, 1)


# Profiles --------------------------------------------------------------------------


def clickstream_signal_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread and range of each clickstream signal per month."""
    return profiles.clickstream_signal_stats(_slice(_raw(spark, source_dir, "clickstream")))


def clickstream_outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clickstream values more than four standard deviations from their month's mean."""
    return profiles.clickstream_outlier_rows(_slice(_raw(spark, source_dir, "clickstream")))


def financial_dirty_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and financial column: NULLs, repaired values and unusable values."""
    return profiles.financial_dirty_value_profile(_slice(_raw(spark, source_dir, "financials")))


def customer_feed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the four feeds hold each customer month."""
    feeds = {
        "loans": _slice(_raw(spark, source_dir, "loans")),
        "attributes": _slice(_raw(spark, source_dir, "attributes")),
        "financials": _slice(_raw(spark, source_dir, "financials")),
        "clickstream": _slice(_raw(spark, source_dir, "clickstream")),
    }
    return profiles.customer_feed_coverage(feeds)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and estimated distinct customers per month in each feed."""
    out = None
    for feed, (table, _) in FEEDS.items():
        part = profiles.approx_distinct_customers(_slice(_raw(spark, source_dir, feed)), table)
        out = part if out is None else out.unionByName(part)
    return out


PSI_FEATURES = [
    "Annual_Income_Clean",
    "debt_to_income_ratio",
    "Credit_History_Age_Months",
    "total_engagement_score",
    "Max_DPD",
    "Overdue_Rate",
]


# Customer histories -----------------------------------------------------------------


def occupation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of each customer's occupation, from a stored table of one occupation per customer and month."""
    rows = month_ops.all_month_snapshots(_raw(spark, source_dir, "attributes")).select("Customer_ID", "snapshot_date", "Occupation")
    return history.occupation_history(upsert(spark, fresh_dir(spark, "occupation_months"), rows, history.merge_occupation_months))


# Operations ---------------------------------------------------------------------------


def ingest_csv_delivery(
    spark: SparkSession, path: str, feed: str, lake_root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Lands a feed delivered as headered CSV text as its bronze table, and reads the months back.

    Columns are bound by header name and cast to the declared types with no
    inference pass; a delivery missing a declared column is rejected before
    anything is written.
    """
    rows = csv_feed.read_csv_feed(spark, path, feed)
    table = f"bronze_{feed}"
    months = months_in_range(start, end)
    lake = Lake(spark, lake_root)
    lake.write_months(table, _slice(rows, start, end), months, pipeline.TABLES[table].schema)
    return lake.read(table, pipeline.TABLES[table].schema)


def feed_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw feed's columns against its declared schema."""
    rows = []
    for feed in FEEDS:
        found = spark.read.parquet(feed_path(source_dir, feed)).schema
        rows.extend(compare_schema(feed, found))
    return spark.createDataFrame(
        rows, "feed string, column string, declared_type string, found_type string, status string"
    )


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds every table, then counts the rows stored per stage and month, from raw input through bronze, silver and gold."""
    ctx = _run(spark, source_dir, "row_count_audit")
    pipeline.build_tables(ctx, list(pipeline.TABLES), months_in_range(DEFAULT_START, DEFAULT_END))
    return audit.row_count_audit(ctx, DEFAULT_START, DEFAULT_END)


def rerun_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfills the default range, then re-runs March 2024 in all ten tables."""
    ctx = _run(spark, source_dir, "rerun_month")
    pipeline.backfill(ctx)
    return pipeline.rerun_month(ctx, dt.date(2024, 3, 1))


def customer_erasure(spark: SparkSession, source_dir: str, customers: tuple[str, ...] = ("CU9999999999",)) -> DataFrame:
    """Backfills the default range, then erases customers from all tables; rows erased and left per table and month."""
    ctx = _run(spark, source_dir, "customer_erasure")
    pipeline.backfill(ctx)
    return pipeline.erase_customers(ctx, list(customers))


# Default model ------------------------------------------------------------------------------

TRAIN_THROUGH = dt.date(2024, 6, 1)


def _split(training: DataFrame, through: dt.date = TRAIN_THROUGH) -> tuple[DataFrame, DataFrame]:
    earlier = training.where(F.col("snapshot_date") <= F.lit(through))
    later = training.where(F.col("snapshot_date") > F.lit(through))
    return earlier, later


MODEL_REPORT_SCHEMA = (
    "term string, coefficient double, fill_value double, train_rows bigint, train_positives bigint, train_auc double"
)


SCORES_SCHEMA = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("snapshot_date", DateType()),
        StructField("label", IntegerType()),
        StructField("score", DoubleType()),
    ]
)


SEGMENT_FEATURES = [
    "positive_behavior_score",
    "negative_behavior_score",
    "total_engagement_score",
    "behavioral_variance",
    "Annual_Income_Clean",
    "debt_to_income_ratio",
    "Credit_Utilization_Ratio",
    "credit_card_intensity",
]
