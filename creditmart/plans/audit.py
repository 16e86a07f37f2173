"""Row counts per stage and month, from raw input to the published stores."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.operators.months import add_months, month_floor, months_in_range
from creditmart.plans.pipeline import TABLES, RunContext


def row_count_audit(ctx: RunContext, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows per stage and month of the range; 0 where a stage has none.

    Raw rows count in the calendar month of their date. Every other stage is counted as it
    is stored in the lake, so rows lost on the way show.
    """
    months = months_in_range(start, end)
    day = F.col("snapshot_date")
    in_range = (day >= F.lit(month_floor(start))) & (day < F.lit(add_months(month_floor(end), 1)))
    stages = {f"raw_{feed}": rows.where(in_range).select(F.trunc(day, "month").alias("snapshot_date")) for feed, rows in ctx.raw.items()}
    stages |= {table: ctx.read(table, months) for table in TABLES}
    counts = [
        rows.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit(stage)) for stage, rows in stages.items()
    ]
    grid = ctx.spark.createDataFrame([(s, m) for s in stages for m in months], "stage string, snapshot_date date")
    joined = grid.join(functools.reduce(DataFrame.unionByName, counts), ["stage", "snapshot_date"], "left")
    return joined.select("stage", "snapshot_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
