"""Loan rows joined with their borrower's clickstream scores while both feeds arrive.

Rows of both feeds are stored by month as they come. A micro-batch meets only stored rows of
the months that it brings itself, so a month that no longer receives rows costs nothing, and
none is held in memory for rows that may still come. A pair is written with the
batch of its later row. Which row comes first, and when, therefore doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditmart.operators import layers
from creditmart.operators.months import all_month_snapshots
from creditmart.sources.lake import read_or_empty

DAY = 86_400_000_000
CUSTOMER_MONTH = ["Customer_ID", "snapshot_date"]
LOAN_ROW = ["loan_id", *CUSTOMER_MONTH, "ingested_at", "dpd"]
SCORES = ["positive_behavior_score", "negative_behavior_score", "total_engagement_score"]

JOINED = "loan_id string, Customer_ID string, snapshot_date date, ingested_at timestamp, dpd int, " + ", ".join(f"{s} bigint" for s in SCORES)
#: Rows of both feeds: `late` is null for clickstream rows.
ARRIVED = f"{JOINED}, late boolean"


def join_signals(
    ledger: DataFrame, clickstream: DataFrame, folder: str, checkpoint: str, limit_days: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Joins arriving month snapshots of the ledger with those of the clickstream, by customer and month.

    A ledger row that arrives a calendar month and `limit_days` days after its snapshot, or later, is
    late and gets no scores. Clickstream rows are never late. A batch that is replayed after a failure
    overwrites itself. `read_signals` gives the result so far.
    """
    closes = F.unix_date(F.date_add(F.add_months("snapshot_date", 1), limit_days)) * F.lit(DAY)
    late = F.coalesce(F.unix_micros("ingested_at") >= closes, F.lit(False))
    loans = layers.silver_loans(all_month_snapshots(ledger)).select(*LOAN_ROW, late.alias("late"))
    scores = layers.silver_clickstream(all_month_snapshots(clickstream)).select(*CUSTOMER_MONTH, *[F.col(s).cast("bigint").alias(s) for s in SCORES])

    def join(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{folder}/arrived/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
        new = read_or_empty(spark, path, StructType.fromDDL(ARRIVED))
        months = [r[0] for r in new.select("snapshot_date").distinct().collect()]  # one row per month
        earlier = _arrived(spark, folder).where((F.col("batch_id") < batch_id) & F.col("snapshot_date").isin(months)).drop("batch_id")
        pairs = _pairs(new, new.unionByName(earlier)).unionByName(_pairs(earlier, new))
        pairs.write.mode("overwrite").parquet(f"{folder}/joined/batch_id={batch_id}")

    both = loans.unionByName(scores, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(join).option("checkpointLocation", checkpoint).queryName("ledger_signals")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _arrived(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/arrived", StructType.fromDDL(f"{ARRIVED}, batch_id bigint"))


def _pairs(loans: DataFrame, scores: DataFrame) -> DataFrame:
    on_time = loans.where("NOT late").select(*LOAN_ROW)
    return on_time.join(scores.where("late IS NULL").select(*CUSTOMER_MONTH, *SCORES), CUSTOMER_MONTH).select(*LOAN_ROW, *SCORES)


def read_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row with the scores of its customer and month, and whether it is `joined`, has `no_signals` so far, or was `late`."""
    arrived = _arrived(spark, folder)
    known = arrived.where("late IS NULL").select(*CUSTOMER_MONTH).distinct()
    alone = arrived.where("NOT late").join(known, CUSTOMER_MONTH, "left_anti")
    parts = {"joined": read_or_empty(spark, f"{folder}/joined", StructType.fromDDL(JOINED)), "no_signals": alone, "late": arrived.where("late")}
    rows = [df.select(*LOAN_ROW, F.lit(status).alias("status"), *SCORES) for status, df in parts.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
