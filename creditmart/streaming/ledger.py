"""The loan ledger as a stream: landing, alerts, current loan state and on-time portfolio totals.

The ledger arrives in `ingested_at` order; late rows can belong to months long
closed. Every job keeps its progress in a checkpoint folder and writes to an
idempotent sink, so it can be stopped and restarted at any point without losing
or repeating rows. Except for the landed table, every job reduces each micro-batch by
itself and its reader combines the batches. No row is ever too late, in whatever order
rows arrive. Start a job, then wait with `run_until_caught_up`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditmart import schemas
from creditmart.operators import layers
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, is_month_snapshot, month_range_slice
from creditmart.streaming.sinks import BATCH, latest_by_key, since_snapshot, write_changes, write_snapshot

PARTITION = "snapshot_date"


def ledger_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ledger as a stream of Parquet files landing in `landing_dir`, read with its declared schema."""
    reader = spark.readStream.schema(schemas.LEDGER)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Landing ------------------------------------------------------------------------------


def land_bronze(
    arrivals: DataFrame,
    table_dir: str,
    checkpoint: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends arriving month snapshots of the range to the bronze ledger, partitioned by month.

    Late rows simply land in their (old) month's partition. The file sink's commit
    log makes every micro-batch land exactly once, also across restarts.
    """
    rows = month_range_slice(arrivals, start, end)
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy(PARTITION).option("path", table_dir)
    return _start(writer, checkpoint, "ledger_bronze", available_now)


def read_bronze(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed bronze ledger; only files of committed micro-batches are read."""
    return spark.read.schema(schemas.LEDGER).parquet(table_dir).select(*schemas.LEDGER.fieldNames())


# Days-past-due alerts ---------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("dpd", T.IntegerType()),
        T.StructField("alert_at", T.TimestampType()),
    ]
)


def _earliness() -> Column:
    """Earliest arrival first, then oldest snapshot, then fewest days past due; the key settles the rest."""
    return F.struct("alert_at", "snapshot_date", "dpd", "Customer_ID")


def dpd_alerts(
    arrivals: DataFrame, alerts_dir: str, checkpoint: str, threshold: int = 30, available_now: bool = True
) -> StreamingQuery:
    """One alert per loan, the first time an arriving month snapshot shows it `threshold`+ days past due.

    Days past due follow the silver rules on the arriving row alone. Each micro-batch
    writes the earliest qualifying row of each of its loans to the alert log.
    `read_alerts` returns the earliest of these per loan, so a loan that falls overdue
    again, however much later, has no second alert, and one that arrives out of order
    takes the place of a later one.
    """
    silver = layers.silver_loans(arrivals.where(is_month_snapshot(F.col("snapshot_date"))))
    qualifying = silver.where(F.col("dpd") >= threshold).withColumn("alert_at", F.col("ingested_at"))

    def earliest(batch: DataFrame, batch_id: int) -> None:
        write_changes(alerts_dir)(_earliest_alerts(batch.select(*ALERT_SCHEMA.fieldNames())), batch_id)

    return _start(qualifying.writeStream.foreachBatch(earliest), checkpoint, "ledger_dpd_alerts", available_now)


def _earliest_alerts(alerts: DataFrame) -> DataFrame:
    values = [c for c in alerts.columns if c != "loan_id"]
    picked = alerts.groupBy("loan_id").agg(F.min_by(F.struct(*values), _earliness()).alias("v"))
    return picked.select("loan_id", *[F.col(f"v.{c}").alias(c) for c in values])


def _alert_log(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType(ALERT_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])).parquet(alerts_dir)


def read_alerts(spark: SparkSession, alerts_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The alert of each loan that has one."""
    log = since_snapshot(spark, _alert_log(spark, alerts_dir), snapshot_dir)
    return _earliest_alerts(log).select(*ALERT_SCHEMA.fieldNames())


def compact_alerts(spark: SparkSession, alerts_dir: str, snapshot_dir: str) -> int | None:
    """Snapshots the alert log up to its newest batch; returns that batch id."""
    return write_snapshot(spark, _alert_log(spark, alerts_dir), snapshot_dir, _earliest_alerts)


# Current loan state --------------------------------------------------------------------------

STATE_COLUMNS = ["loan_id", "Customer_ID", "snapshot_date", "ingested_at", "dpd", "balance"]


def _recency() -> Column:
    """Newest snapshot first, then latest arrival; rows tied on both are ordered by their values, so
    the pick is repeatable."""
    return F.struct("snapshot_date", "ingested_at", "dpd", "balance", "Customer_ID")


def loan_state(arrivals: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upserts each arriving month snapshot into a loan-keyed state table.

    Each micro-batch writes, per loan, its row with the greatest (snapshot_date,
    ingested_at) to the change log. `read_loan_state` picks the newest of these, so a
    late correction replaces the state only when it is newer.
    """
    silver = layers.silver_loans(arrivals.where(is_month_snapshot(F.col("snapshot_date"))))

    def newest(batch: DataFrame, batch_id: int) -> None:
        write_changes(log_dir)(latest_by_key(batch.select(*STATE_COLUMNS), ["loan_id"], _recency()), batch_id)

    return _start(silver.writeStream.foreachBatch(newest), checkpoint, "ledger_loan_state", available_now)


LOAN_STATE_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("dpd", T.IntegerType()),
        T.StructField("balance", T.FloatType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _newest_loan_rows(log: DataFrame) -> DataFrame:
    return latest_by_key(log, ["loan_id"], _recency(), keep_batch=True)


def read_loan_state(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The current state table: per loan, its newest row in the change log (after its newest snapshot)."""
    log = since_snapshot(spark, spark.read.schema(LOAN_STATE_SCHEMA).parquet(log_dir), snapshot_dir)
    return _newest_loan_rows(log).select(*STATE_COLUMNS)


def compact_loan_state(spark: SparkSession, log_dir: str, snapshot_dir: str) -> int | None:
    """Snapshots the loan state change log up to its newest batch; returns that batch id."""
    return write_snapshot(spark, spark.read.schema(LOAN_STATE_SCHEMA).parquet(log_dir), snapshot_dir, _newest_loan_rows)


# On-time portfolio totals -------------------------------------------------------------------------


def closes_at(snapshot_date: Column, limit_days: int) -> Column:
    """When a month snapshot stops being on time: one calendar month plus `limit_days` after it."""
    return F.to_timestamp(F.date_add(F.add_months(snapshot_date, 1), limit_days))


def portfolio_on_time(
    arrivals: DataFrame, log_dir: str, checkpoint: str, limit_days: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Monthly totals of on-time rows, closed at the lateness limit, plus a separate count of late rows.

    Whether a row is on time depends on its own arrival alone: late rows never change
    a month's totals, and no month has to be held open for them. Each micro-batch adds
    its counts per snapshot month to the log; `read_portfolio_on_time` adds them up.
    """
    months = arrivals.where(is_month_snapshot(F.col("snapshot_date")))

    def count(batch: DataFrame, batch_id: int) -> None:
        on_time = F.col("ingested_at") < closes_at(F.col("snapshot_date"), limit_days)
        totals = batch.groupBy("snapshot_date").agg(
            F.count_if(on_time).alias("on_time_rows"),
            F.count_if(~on_time).alias("late_rows"),
            F.sum(F.when(on_time, F.col("balance").cast("double"))).alias("on_time_balance"),
        )
        write_changes(log_dir)(totals, batch_id)

    return _start(months.writeStream.foreachBatch(count), checkpoint, "ledger_portfolio_on_time", available_now)


ON_TIME_LOG = "snapshot_date date, on_time_rows bigint, late_rows bigint, on_time_balance double, batch_id bigint"


def _on_time_totals(log: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("on_time_rows", "late_rows", "on_time_balance")]
    return log.groupBy("snapshot_date").agg(*sums, F.max(BATCH).alias(BATCH))


def read_portfolio_on_time(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Per snapshot month: totals of its on-time rows, and the late rows counted so far."""
    log = since_snapshot(spark, spark.read.schema(ON_TIME_LOG).parquet(log_dir), snapshot_dir)
    return _on_time_totals(log).drop(BATCH)


def compact_portfolio_on_time(spark: SparkSession, log_dir: str, snapshot_dir: str) -> int | None:
    """Snapshots the log of the on-time portfolio job up to its newest batch; returns that batch id."""
    return write_snapshot(spark, spark.read.schema(ON_TIME_LOG).parquet(log_dir), snapshot_dir, _on_time_totals)


# Late-arrival monitor -----------------------------------------------------------------------------


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_monitor(
    arrivals: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per arrival day: rows whose snapshot month is older than the month before the arrival month.

    Each micro-batch adds its counts per arrival day (in UTC) and snapshot month to the
    log; `read_late_arrivals` combines them.
    """
    arrival_date = utc_date(F.col("ingested_at"))
    month = F.trunc(F.col("snapshot_date"), "month")
    late = arrivals.where(month < F.add_months(F.trunc(arrival_date, "month"), -1))

    def count(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy(arrival_date.alias("arrival_date"), month.alias("month"))
        totals = per_day.agg(F.count(F.lit(1)).alias("late_rows"), F.min("snapshot_date").alias("oldest_snapshot"))
        write_changes(log_dir)(totals, batch_id)

    return _start(late.writeStream.foreachBatch(count), checkpoint, "ledger_late_arrival_monitor", available_now)


LATE_ARRIVALS_LOG = "arrival_date date, month date, late_rows bigint, oldest_snapshot date, batch_id bigint"


def _per_day_and_month(log: DataFrame) -> DataFrame:
    return log.groupBy("arrival_date", "month").agg(
        F.sum("late_rows").alias("late_rows"), F.min("oldest_snapshot").alias("oldest_snapshot"), F.max(BATCH).alias(BATCH)
    )


def read_late_arrivals(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    log = since_snapshot(spark, spark.read.schema(LATE_ARRIVALS_LOG).parquet(log_dir), snapshot_dir)
    return _per_day_and_month(log).groupBy("arrival_date").agg(
        F.sum("late_rows").alias("late_rows"),
        F.min("oldest_snapshot").alias("oldest_snapshot"),
        F.count(F.lit(1)).alias("months_touched"),
    )


def compact_late_arrivals(spark: SparkSession, log_dir: str, snapshot_dir: str) -> int | None:
    """Snapshots the late-arrival monitor's change log up to its newest batch."""
    return write_snapshot(spark, spark.read.schema(LATE_ARRIVALS_LOG).parquet(log_dir), snapshot_dir, _per_day_and_month)
