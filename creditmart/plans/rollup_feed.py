"""Each customer's monthly loan totals, kept up to date by deliveries, with a feed of what changed.

A delivery is all that arrived on one UTC day. Its rows can correct earlier ones, so a loan
month first takes back what its last version added and then adds the new one. The greatest
days past due can thus fall too: the rollup keeps, per customer month, how many loans stand
at each number of days past due, and the maximum is the greatest number with a loan left.

Everything lies in one folder. A run writes the loans and customer months that its deliveries
touch under its own number, and reads only the months they belong to. A run counts once its
`runs` entry is written, last of all, so one that failed is simply repeated.
One job at a time may update a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.functions.loans import add_delinquency, type_ledger
from creditmart.operators.ledger import version
from creditmart.operators.loan_book import LOAN
from creditmart.schemas import LEDGER
from creditmart.sources.lake import read_or_empty, unsorted_months
from creditmart.streaming.ledger import utc_date

MONTH = ["Customer_ID", "snapshot_date"]
TOTALS = ["loans", "outstanding", "max_dpd"]

LOANS = "ledger string, loan_id string, snapshot_date date, Customer_ID string, dpd int, owed decimal(28,6), run int"
LEVELS = "Customer_ID string, snapshot_date date, dpd int, n bigint, owed decimal(38,6), run int"
CHANGES = "delivery_date date, Customer_ID string, snapshot_date date, loans bigint, outstanding double, max_dpd int, run int"
RUNS = "last_delivery date, run int"


def _latest_versions(book: DataFrame) -> DataFrame:
    """Per delivery and loan month the latest version sent, as far as the rollup needs it."""
    latest = book.groupBy(*LOAN, "snapshot_date", "delivery_date").agg(F.max(version()).alias("v"))
    names = [c for c in LEDGER.fieldNames() if c not in ("loan_id", "snapshot_date")]
    rows = latest.select(*LOAN, "snapshot_date", "delivery_date", *[f"v.{c}" for c in names], F.col("v.balance").alias("sent"))
    owed = F.coalesce(F.col("sent").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    return add_delinquency(type_ledger(rows)).select(*LOAN, "snapshot_date", "delivery_date", "Customer_ID", "dpd", owed.alias("owed"))


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row that the last run wrote for each key."""
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("v")).select(*keys, *[f"v.{c}" for c in values if c != "run"])


def _moves(versions: DataFrame) -> DataFrame:
    """What each new version takes from one customer month and adds to another or the same; `delivery_date` is null for versions known before."""
    value = F.struct("Customer_ID", "dpd", "owed")
    by_delivery = Window.partitionBy(*LOAN, "snapshot_date").orderBy(F.col("delivery_date").asc_nulls_first())
    steps = versions.select("snapshot_date", "delivery_date", value.alias("now"), F.lag(value).over(by_delivery).alias("before"))
    steps = steps.where(F.col("delivery_date").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("n"), F.col("before").alias("v")))
    moves = steps.select("snapshot_date", "delivery_date", F.explode(sides).alias("side")).where("side.v.Customer_ID IS NOT NULL")
    summed = moves.groupBy(F.col("side.v.Customer_ID").alias("Customer_ID"), "snapshot_date", "delivery_date", F.col("side.v.dpd").alias("dpd"))
    return summed.agg(F.sum("side.n").alias("n"), F.sum(F.col("side.n") * F.col("side.v.owed")).cast("decimal(38,6)").alias("owed"))


def _after_each_delivery(moves: DataFrame) -> DataFrame:
    """Totals of each customer month after every delivery that touched it.

    A customer month has one row per number of days past due and delivery here, however many loans it has.
    """
    days = F.collect_set(F.coalesce("delivery_date", F.lit("0001-01-01").cast("date"))).over(Window.partitionBy(*MONTH))
    move = F.struct("delivery_date", "n", "owed")
    levels = moves.withColumn("days", days).groupBy(*MONTH, "dpd").agg(F.first("days").alias("days"), F.collect_list(move).alias("moves"))
    levels = levels.select(*MONTH, "dpd", "moves", F.explode("days").alias("day"))
    so_far = F.filter("moves", lambda m: m["delivery_date"].isNull() | (m["delivery_date"] <= F.col("day")))

    def total(field: str, kind: str) -> Column:
        return F.aggregate(so_far, F.lit(0).cast(kind), lambda sum, m: (sum + m[field]).cast(kind))

    levels = levels.select(*MONTH, "day", "dpd", total("n", "bigint").alias("n"), total("owed", "decimal(38,6)").alias("owed"))
    return levels.groupBy(*MONTH, "day").agg(
        F.sum("n").alias("loans"),
        F.round(F.sum("owed"), 2).cast("double").alias("outstanding"),
        F.max(F.when(F.col("n") > 0, F.col("dpd"))).alias("max_dpd"),
    )


def update(book: DataFrame, folder: str) -> None:
    """Applies to the rollup in `folder` all deliveries of `book` later than those it already has.

    `book` holds month snapshots of both ledgers, as `loan_book` gives them; a delivery must be complete
    when it is first passed. Rows without `ingested_at` belong to no delivery. Loans without a
    customer are followed, but counted nowhere.
    """
    spark = book.sparkSession
    last = _runs(spark, folder).agg(F.max("run").alias("run"), F.max("last_delivery").alias("day")).first()
    run = 0 if last.run is None else last.run + 1
    arrived = book.withColumn("delivery_date", utc_date(F.col("ingested_at"))).where("delivery_date IS NOT NULL")
    if last.day is not None:
        arrived = arrived.where(F.col("delivery_date") > F.lit(last.day))

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}/run={run}"
        with unsorted_months(spark):
            rows.write.mode("overwrite").partitionBy(*[c for c in ("snapshot_date",) if c in rows.columns]).parquet(path)
        return read_or_empty(spark, path, rows.schema)

    new = write(_latest_versions(arrived), "arrived")
    touched = new.groupBy("snapshot_date").agg(F.max("delivery_date").alias("day")).collect()  # one row per month
    if not touched:
        return
    in_months = F.col("snapshot_date").isin([r.snapshot_date for r in touched])

    known = _committed(spark, folder, "loans", LOANS, run).where(in_months)
    known = _newest(known.join(new.select(*LOAN, "snapshot_date").distinct(), [*LOAN, "snapshot_date"], "left_semi"), [*LOAN, "snapshot_date"])
    moves = write(_moves(new.unionByName(known.withColumn("delivery_date", F.lit(None).cast("date")))), "moves")
    levels = _committed(spark, folder, "levels", LEVELS, run).where(in_months)
    levels = _newest(levels.join(moves.select(*MONTH).distinct(), MONTH, "left_semi"), [*MONTH, "dpd"])
    moves = moves.unionByName(levels.withColumn("delivery_date", F.lit(None).cast("date")))

    totals = _after_each_delivery(moves)
    before = F.lag(F.struct(*TOTALS)).over(Window.partitionBy(*MONTH).orderBy("day"))
    changed = totals.withColumn("before", before).where((F.year("day") > 1) & ~F.struct(*TOTALS).eqNullSafe(F.col("before")))
    write(changed.select(F.col("day").alias("delivery_date"), *MONTH, *TOTALS), "changes")
    write(moves.groupBy(*MONTH, "dpd").agg(F.sum("n").alias("n"), F.sum("owed").cast("decimal(38,6)").alias("owed")), "levels")
    write(new.groupBy(*LOAN, "snapshot_date").agg(F.max_by(F.struct("Customer_ID", "dpd", "owed"), "delivery_date").alias("v")).select(*LOAN, "snapshot_date", "v.*"), "loans")
    write(spark.range(1).select(F.lit(max(r.day for r in touched)).alias("last_delivery")), "runs")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/runs", StructType.fromDDL(RUNS))


def _committed(spark: SparkSession, folder: str, table: str, schema: str, before: int) -> DataFrame:
    return read_or_empty(spark, f"{folder}/{table}", StructType.fromDDL(schema)).where(F.col("run") < before)


def _all_changes(spark: SparkSession, folder: str) -> DataFrame:
    last = _runs(spark, folder).agg(F.max("run")).first()[0]
    return _committed(spark, folder, "changes", CHANGES, 0 if last is None else last + 1)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery and customer month whose totals it changed, with the totals after it."""
    return _all_changes(spark, folder).drop("run")


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of each customer month as they stand; a month whose loans all moved away has 0, 0 and null."""
    changes = _all_changes(spark, folder).drop("run")
    return changes.groupBy(*MONTH).agg(F.max_by(F.struct(*TOTALS), "delivery_date").alias("v")).select(*MONTH, "v.*")
