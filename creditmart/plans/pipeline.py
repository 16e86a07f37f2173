"""The mart's table jobs: backfill, resume, single-month re-run and late-row refresh.

Ten tables are built in dependency order, each with one partitioned write that
replaces exactly the requested months: four bronze tables from the raw feeds,
four silver tables from bronze, then the label store and the feature store from
silver. Each layer reads the previous layer back from storage with partition
pruning, so a failed run can restart from the last committed table and lineage
never spans more than one layer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart import schemas
from creditmart.operators import layers, profiles
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, months_in_range
from creditmart.sources.feeds import read_feed
from creditmart.sources.lake import Lake, unsorted_months

# Default stamp of feature rows, so that rebuilds of the same inputs are identical.
DEFAULT_CREATED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Table of the lake that tells, per run and month, how many rows each join of the feature store keeps.
JOIN_LOSS = "_join_loss"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass
class RunContext:
    """Everything a table job needs: session, raw feeds, the lake and the label rule."""

    spark: SparkSession
    lake: Lake
    raw: dict[str, DataFrame]
    dpd: int = layers.DEFAULT_DPD
    mob: int = layers.DEFAULT_MOB
    created_at: dt.datetime = DEFAULT_CREATED_AT
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def stored_as(self, table: str) -> str:
        """The lake's name of a table. Labels of another rule than the usual one have a store of their own."""
        if table == "label_store" and (self.dpd, self.mob) != (layers.DEFAULT_DPD, layers.DEFAULT_MOB):
            return f"label_store_{self.dpd}dpd_{self.mob}mob"
        return table

    def read(self, table: str, months: list[dt.date]) -> DataFrame:
        return self.lake.read(self.stored_as(table), TABLES[table].schema).where(F.col("snapshot_date").isin(months))


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    upstream: tuple[str, ...]
    build: Callable[[RunContext, list[dt.date]], DataFrame]
    rebalance: bool = True
    log: Callable[[RunContext, list[dt.date]], None] | None = None


def _bronze(feed: str) -> Callable[[RunContext, list[dt.date]], DataFrame]:
    def build(ctx: RunContext, months: list[dt.date]) -> DataFrame:
        # Months are first-of-month dates, so this keeps month snapshots only.
        return ctx.raw[feed].where(F.col("snapshot_date").isin(months))

    return build


def _silver(bronze_table: str, transform: Callable[[DataFrame], DataFrame]):
    def build(ctx: RunContext, months: list[dt.date]) -> DataFrame:
        return transform(ctx.read(bronze_table, months))

    return build


def _label_store(ctx: RunContext, months: list[dt.date]) -> DataFrame:
    return layers.label_store(ctx.read("silver_loans", months), ctx.dpd, ctx.mob)


def _rollup(ctx: RunContext, months: list[dt.date]) -> DataFrame:
    return layers.customer_loan_rollup(ctx.read("silver_loans", months))


def _feature_store(ctx: RunContext, months: list[dt.date]) -> DataFrame:
    return layers.feature_store(
        ctx.read("silver_clickstream", months),
        ctx.read("silver_attributes", months),
        ctx.read("silver_financials", months),
        layers.customer_loan_rollup(ctx.read("silver_loans", months)),
        ctx.created_at,
    )


def _log_join_loss(ctx: RunContext, months: list[dt.date]) -> None:
    """Appends the rows that each join of the feature store keeps, per month of this run, to the lake's log."""
    loss = profiles.feed_join_loss(
        ctx.read("silver_clickstream", months),
        ctx.read("silver_attributes", months),
        ctx.read("silver_financials", months),
        ctx.read("silver_loans", months),
        ctx.spark.createDataFrame([(m,) for m in months], "snapshot_date date"),
    )
    loss.withColumn("run_id", F.lit(ctx.run_id)).write.mode("append").parquet(ctx.lake.path(JOIN_LOSS))


ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("Total_Loan_Amount", T.DoubleType()),
        T.StructField("Current_Outstanding_Balance", T.DoubleType()),
        T.StructField("Active_Loans_Count", T.LongType()),
        T.StructField("Avg_DPD", T.DoubleType()),
        T.StructField("Max_DPD", T.IntegerType()),
        T.StructField("Total_Overdue_Amount", T.DoubleType()),
        T.StructField("Max_Overdue_Amount", T.FloatType()),
        T.StructField("Avg_Payment_Ratio", T.DoubleType()),
        T.StructField("Overdue_Count", T.LongType()),
        T.StructField("Total_Installments", T.LongType()),
        T.StructField("Avg_Overdue_Severity", T.DoubleType()),
        T.StructField("Overdue_Rate", T.DoubleType()),
    ]
)

FEATURE_STORE_SCHEMA = T.StructType(
    [T.StructField("Customer_ID", T.StringType())]
    + [T.StructField(s, T.IntegerType()) for s in schemas.SIGNALS]
    + [
        T.StructField("positive_behavior_score", T.LongType()),
        T.StructField("negative_behavior_score", T.LongType()),
        T.StructField("total_engagement_score", T.LongType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Occupation_Category", T.StringType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("Age_Risk_Score", T.IntegerType()),
        T.StructField("Annual_Income_Clean", T.FloatType()),
        T.StructField("Monthly_Inhand_Salary", T.DoubleType()),
        T.StructField("Num_Bank_Accounts", T.IntegerType()),
        T.StructField("Num_Credit_Card", T.IntegerType()),
        T.StructField("Interest_Rate", T.IntegerType()),
        T.StructField("Credit_Utilization_Ratio", T.DoubleType()),
        T.StructField("Credit_History_Age_Months", T.IntegerType()),
        T.StructField("debt_to_income_ratio", T.DoubleType()),
        T.StructField("savings_rate", T.DoubleType()),
        T.StructField("credit_card_intensity", T.DoubleType()),
        T.StructField("Payment_Behaviour_Category", T.StringType()),
        T.StructField("Total_Loan_Amount", T.DoubleType()),
        T.StructField("Current_Outstanding_Balance", T.DoubleType()),
        T.StructField("Active_Loans_Count", T.LongType()),
        T.StructField("Avg_DPD", T.DoubleType()),
        T.StructField("Max_DPD", T.IntegerType()),
        T.StructField("Total_Overdue_Amount", T.DoubleType()),
        T.StructField("Max_Overdue_Amount", T.FloatType()),
        T.StructField("Overdue_Rate", T.DoubleType()),
        T.StructField("Avg_Payment_Ratio", T.DoubleType()),
        T.StructField("Avg_Overdue_Severity", T.DoubleType()),
        T.StructField("feature_creation_timestamp", T.TimestampType()),
        T.StructField("feature_store_version", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

TABLES: dict[str, TableSpec] = {
    # Feeds come in order of arrival, so a task meets few months and can write them without a shuffle.
    "bronze_loans": TableSpec(schemas.LEDGER, (), _bronze("loans"), rebalance=False),
    "bronze_attributes": TableSpec(schemas.ATTRIBUTES, (), _bronze("attributes"), rebalance=False),
    "bronze_financials": TableSpec(schemas.FINANCIALS, (), _bronze("financials"), rebalance=False),
    "bronze_clickstream": TableSpec(schemas.CLICKSTREAM, (), _bronze("clickstream"), rebalance=False),
    # Silver rows stay in the month they are read from, so their writes need no shuffle.
    "silver_loans": TableSpec(
        schemas.SILVER_LOANS, ("bronze_loans",), _silver("bronze_loans", layers.silver_loans), rebalance=False
    ),
    "silver_financials": TableSpec(
        schemas.SILVER_FINANCIALS, ("bronze_financials",), _silver("bronze_financials", layers.silver_financials), rebalance=False
    ),
    "silver_attributes": TableSpec(
        schemas.SILVER_ATTRIBUTES, ("bronze_attributes",), _silver("bronze_attributes", layers.silver_attributes), rebalance=False
    ),
    "silver_clickstream": TableSpec(
        schemas.SILVER_CLICKSTREAM, ("bronze_clickstream",), _silver("bronze_clickstream", layers.silver_clickstream), rebalance=False
    ),
    "label_store": TableSpec(schemas.LABEL_STORE, ("silver_loans",), _label_store),
    # The grouping and the joins below deal rows by customer and month. Another shuffle would move the widest
    # rows of the mart once more, only to save files: a task writes one per month.
    "customer_loan_rollup": TableSpec(ROLLUP_SCHEMA, ("silver_loans",), _rollup, rebalance=False),
    "feature_store": TableSpec(
        FEATURE_STORE_SCHEMA,
        ("silver_clickstream", "silver_attributes", "silver_financials", "silver_loans"),
        _feature_store,
        rebalance=False,
        log=_log_join_loss,
    ),
}

# The ten tables of a backfill, in dependency order.
BACKFILL_TABLES = [
    "bronze_loans",
    "bronze_attributes",
    "bronze_financials",
    "bronze_clickstream",
    "silver_loans",
    "silver_financials",
    "silver_attributes",
    "silver_clickstream",
    "label_store",
    "feature_store",
]


def context(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    dpd: int = layers.DEFAULT_DPD,
    mob: int = layers.DEFAULT_MOB,
    created_at: dt.datetime = DEFAULT_CREATED_AT,
    raw: dict[str, DataFrame] | None = None,
    bronze_as_csv: bool = False,
) -> RunContext:
    """A run over raw feeds read from `source_dir` (or given directly) into `lake_root`.

    With `bronze_as_csv` the four bronze tables are stored as headered CSV text,
    as a landing zone that other tools read; silver reads them back by header name.
    """
    if raw is None:
        raw = {feed: read_feed(spark, source_dir, feed) for feed in schemas.FEEDS}
    csv_tables = frozenset(BACKFILL_TABLES[:4]) if bronze_as_csv else frozenset()
    return RunContext(spark, Lake(spark, lake_root, csv_tables=csv_tables), raw, dpd, mob, created_at)


def build_table(ctx: RunContext, table: str, months: list[dt.date]) -> dict[dt.date, int]:
    """Builds `months` of one table from its upstream and replaces them in the lake."""
    spec = TABLES[table]
    with ThreadPoolExecutor(max_workers=1) as beside:
        logged = beside.submit(spec.log, ctx, months) if spec.log and months else None
        counts = ctx.lake.write_months(ctx.stored_as(table), spec.build(ctx, months), months, spec.schema, ctx.run_id, spec.rebalance)
        if logged:
            logged.result()
    return counts


def dependency_levels(tables: list[str]) -> list[list[str]]:
    """`tables` in levels: each level depends only on earlier levels or on tables outside the list."""
    wanted, done, levels = set(tables), set(), []
    remaining = list(tables)
    while remaining:
        level = [t for t in remaining if all(p in done or p not in wanted for p in TABLES[t].upstream)]
        levels.append(level)
        done |= set(level)
        remaining = [t for t in remaining if t not in done]
    return levels


def build_tables(ctx: RunContext, tables: list[str], months: list[dt.date]) -> dict[tuple[str, dt.date], int]:
    """Builds the tables level by level; tables of one level run as concurrent Spark jobs.

    Independent tables (the four bronze feeds, the four silver tables, the two
    stores) share the cluster instead of waiting for each other; every table
    writes only to its own folders.
    """
    counts: dict[tuple[str, dt.date], int] = {}
    for level in dependency_levels(tables):
        with unsorted_months(ctx.spark), ThreadPoolExecutor(max_workers=len(level)) as pool:
            results = list(zip(level, pool.map(lambda t: build_table(ctx, t, months), level)))
        for table, per_month in results:
            for month, rows in per_month.items():
                counts[(table, month)] = rows
    return counts


def _audit(spark: SparkSession, counts: dict[tuple[str, dt.date], int]) -> DataFrame:
    rows = [(t, m, int(n)) for (t, m), n in sorted(counts.items())]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def backfill(
    ctx: RunContext, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    """Rebuilds all ten tables for the months of the range; returns rows per table and month.

    Each raw feed is scanned once for the whole range and each table is written
    once, with the month as partition key.
    """
    months = months_in_range(start, end)
    return _audit(ctx.spark, build_tables(ctx, BACKFILL_TABLES, months))


def stored_counts(ctx: RunContext, table: str, months: list[dt.date]) -> dict[dt.date, int]:
    """Rows stored per month of a table (one small aggregate, one row per month)."""
    counted = ctx.read(table, months).groupBy("snapshot_date").count().collect()
    found = {r["snapshot_date"]: int(r["count"]) for r in counted}
    return {m: found.get(m, 0) for m in months}


def count_stored(ctx: RunContext, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Rows per table and month of the range, counted by reading the ten tables of a backfill."""
    months = months_in_range(start, end)
    return _audit(ctx.spark, {(t, m): n for t in BACKFILL_TABLES for m, n in stored_counts(ctx, t, months).items()})


ERASURE_SCHEMA = "table string, snapshot_date date, rows_erased bigint, rows_left bigint"


def erase_customers(ctx: RunContext, customers: list[str]) -> DataFrame:
    """Removes the rows of `customers` from every table of the lake; rows erased and left per table and month.

    Keys match whatever their case and the spaces around them. Months that hold such rows are
    written anew without them, which replaces their files; other months are left alone. Tables
    are treated in the order in which they are built, so a later resume finds them complete.
    A second run erases nothing.
    """
    key = F.upper(F.trim("Customer_ID"))
    theirs = F.coalesce(key.isin([c.strip(" ").upper() for c in customers]), F.lit(False))
    # One row per table and month.
    written = {tuple(r) for r in ctx.lake.manifest().select("table", "snapshot_date").distinct().collect()}
    order = [*TABLES]
    report = []
    for name in sorted({t for t, _ in written}, key=lambda t: order.index(_spec_name(t))):
        spec = TABLES[_spec_name(name)]
        rows = ctx.lake.read(name, spec.schema)
        found = rows.groupBy("snapshot_date").agg(F.count_if(theirs).alias("erased"), F.count_if(~theirs).alias("left")).collect()
        counts = {m: (0, 0) for t, m in written if t == name} | {r["snapshot_date"]: (r["erased"], r["left"]) for r in found}
        months = sorted(m for m, (erased, _) in counts.items() if erased)
        if months:
            kept = rows.where(F.col("snapshot_date").isin(months) & ~theirs)
            # The stored files are by month already, so no table needs a shuffle here.
            with unsorted_months(ctx.spark):
                ctx.lake.write_months(name, kept, months, spec.schema, ctx.run_id, rebalance=False)
        report += [(name, m, *n) for m, n in sorted(counts.items())]
    return ctx.spark.createDataFrame(report, ERASURE_SCHEMA)


def _spec_name(stored_name: str) -> str:
    """The table whose rules made a stored table; label stores of other rules have names of their own."""
    return "label_store" if stored_name.startswith("label_store") else stored_name


def completed_months(ctx: RunContext, table: str, months: list[dt.date]) -> set[dt.date]:
    """Months that are stored as their latest write left them, and written after every table they are built from.

    A month with no manifest entry was never committed. One whose rows or write token
    differ from its entry was partly written or altered. One older than the same month
    of an upstream table is stale. None of these is complete.
    """
    names = {t: ctx.stored_as(t) for t in (table, *TABLES[table].upstream)}
    entries = ctx.lake.manifest().where(F.col("table").isin(list(names.values())) & F.col("snapshot_date").isin(months))
    newest = F.max_by(F.struct("rows", "written_by", "written_at"), "written_at").alias("write")
    latest = {(r["table"], r["snapshot_date"]): r["write"] for r in entries.groupBy("table", "snapshot_date").agg(newest).collect()}
    stored = ctx.lake.stored_writes(names[table], months)
    done = set()
    for month in months:
        write = latest.get((names[table], month))
        upstream = [latest[key] for t in TABLES[table].upstream if (key := (names[t], month)) in latest]
        if write is None or any(w["written_at"] > write["written_at"] for w in upstream):
            continue
        rows, first, last = stored[month]
        if rows == write["rows"] and (rows == 0 or first == last == write["written_by"]):
            done.add(month)
    return done


RESUME_SCHEMA = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("rebuilt", T.BooleanType())])


def resume_backfill(
    ctx: RunContext, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    """Finishes an interrupted backfill: rebuilds only incomplete table months and their dependants.

    Returns, per table and month, the rows after the run and whether this run wrote it.
    """
    months = months_in_range(start, end)
    rebuilt: dict[str, set[dt.date]] = {}
    result = []
    for table in BACKFILL_TABLES:
        spec = TABLES[table]
        done = completed_months(ctx, table, months)
        todo = {m for m in months if m not in done}
        for parent in spec.upstream:
            todo |= rebuilt.get(parent, set())
        todo_list = sorted(todo)
        rebuilt[table] = set(todo_list)
        with unsorted_months(ctx.spark):
            written = build_table(ctx, table, todo_list) if todo_list else {}
        kept = stored_counts(ctx, table, sorted(set(months) - set(todo_list))) if len(todo_list) < len(months) else {}
        for m in months:
            rows = written[m] if m in written else kept.get(m, 0)
            result.append((table, m, int(rows), m in written))
    return ctx.spark.createDataFrame(result, RESUME_SCHEMA)


RERUN_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("rows_before", T.LongType()),
    ]
)


def rerun_month(ctx: RunContext, month: str | dt.date) -> DataFrame:
    """Rebuilds one month in all ten tables from the current raw feeds.

    A month that now has no rows is cleared; other months are not touched.
    """
    months = months_in_range(month, month)
    before = {t: stored_counts(ctx, t, months)[months[0]] for t in BACKFILL_TABLES}
    after = build_tables(ctx, BACKFILL_TABLES, months)
    rows = [(t, int(after[(t, months[0])]), int(before[t])) for t in BACKFILL_TABLES]
    return ctx.spark.createDataFrame(rows, RERUN_SCHEMA)


LATE_TABLES = ["bronze_loans", "silver_loans", "customer_loan_rollup", "label_store", "feature_store"]

LATE_SCHEMA = T.StructType(
    [T.StructField("snapshot_date", T.DateType()), T.StructField("late_rows", T.LongType())]
)


def late_rows_by_month(
    ledger: DataFrame, cutoff: dt.datetime, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    """Month snapshots in range that received ledger rows after `cutoff`, with their counts."""
    months = months_in_range(start, end)
    return (
        ledger.where(F.col("snapshot_date").isin(months) & (F.col("ingested_at") > F.lit(cutoff)))
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


def late_row_reprocess(
    ctx: RunContext,
    cutoff: dt.datetime,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """Rebuilds downstream only the months that received ledger rows after `cutoff`.

    The affected months (at most one row per month of the range) are found with
    one aggregate; the ledger-fed tables are then rebuilt for those months only.
    """
    late = late_rows_by_month(ctx.raw["loans"], cutoff, start, end).collect()
    affected = sorted(r["snapshot_date"] for r in late)
    if affected:
        build_tables(ctx, LATE_TABLES, affected)
    return ctx.spark.createDataFrame(
        [(r["snapshot_date"], int(r["late_rows"])) for r in sorted(late, key=lambda r: r["snapshot_date"])],
        LATE_SCHEMA,
    )
