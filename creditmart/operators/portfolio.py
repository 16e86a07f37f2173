"""Portfolio delinquency reports over silver ledger rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.loans import DPD_BUCKETS, add_delinquency, dpd_bucket, type_ledger
from creditmart.operators.ledger import LOAN_MONTH, version
from creditmart.operators.months import DEFAULT_END, DEFAULT_START, add_months, month_index, month_range_slice


def dpd_bucket_distribution(silver: DataFrame) -> DataFrame:
    """Loans, balances and shares per month and days-past-due bucket."""
    counts = silver.groupBy("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("balance").cast("double")).alias("balance")
    )
    # One row per month and bucket at most: the window runs over at most six rows.
    month_total = F.sum("loans").over(Window.partitionBy("snapshot_date"))
    return counts.select(
        "snapshot_date", "bucket", "loans", "balance", (F.col("loans") / month_total).alias("share")
    )


def payment_shortfall_by_month(silver: DataFrame) -> DataFrame:
    """Collections per month and days-past-due bucket, over loan months with an instalment due.

    loans = loan months with an amount due; due and paid = their sums; shortfall =
    the sum of what each loan paid short of its instalment (overpayments do not
    offset other loans); short_loans = loan months that paid less than due;
    collection_rate = paid / due. One partial-then-final aggregation.
    """
    due = F.col("due_amt").cast("double")
    paid = F.col("paid_amt").cast("double")
    owing = silver.where(F.col("due_amt") > 0)
    sums = owing.groupBy("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(due).alias("due"),
        F.sum(paid).alias("paid"),
        F.sum(F.greatest(due - paid, F.lit(0.0))).alias("shortfall"),
        F.count_if(paid < due).alias("short_loans"),
    )
    return sums.select(
        "snapshot_date", "bucket", "loans", "due", "paid", "shortfall", "short_loans",
        F.try_divide(F.col("paid"), F.col("due")).alias("collection_rate"),
    )


def roll_rate_matrix(silver: DataFrame) -> DataFrame:
    """Loans moving from one bucket in month m to another in month m + 1.

    `silver` holds one row per loan month, so a loan's next row tells where it moved.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    bucketed = silver.where(F.col("loan_id").isNotNull()).select("loan_id", "snapshot_date", dpd_bucket(F.col("dpd")).alias("from_bucket"))
    moves = bucketed.withColumn("next", F.lead(F.struct("snapshot_date", "from_bucket")).over(w)).where(
        F.col("next.snapshot_date") == F.add_months("snapshot_date", 1)
    )
    counts = moves.groupBy(F.col("snapshot_date").alias("from_month"), "from_bucket", F.col("next.from_bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    total = F.sum("loans").over(Window.partitionBy("from_month", "from_bucket"))
    return counts.select("from_month", "from_bucket", "to_bucket", "loans", (F.col("loans") / total).alias("rate"))


def roll_rate_forecast(
    matrix: DataFrame, distribution: DataFrame, last_month: dt.date, horizon: int = 12
) -> DataFrame:
    """Bucket shares for the next `horizon` months, applying pooled roll rates repeatedly.

    Rates pool the transitions of the twelve from-months before `last_month`;
    a bucket with no transitions stays where it is. Start shares are those of
    `last_month`. Only the pooled counts, one per pair of buckets, and the start
    shares, one per bucket, are brought to the driver and multiplied there.
    """
    window = matrix.where(F.col("from_month").between(F.lit(add_months(last_month, -12)), F.lit(add_months(last_month, -1))))
    pooled = window.groupBy("from_bucket", "to_bucket").agg(F.sum("loans").alias("loans")).collect()
    moved = {(r["from_bucket"], r["to_bucket"]): r["loans"] for r in pooled}
    leaving = {b: sum(n for (source, _), n in moved.items() if source == b) for b in DPD_BUCKETS}
    start = distribution.where(F.col("snapshot_date") == F.lit(last_month)).select("bucket", "share").collect()
    shares = {b: 0.0 for b in DPD_BUCKETS} | {r["bucket"]: r["share"] for r in start}

    def rate(source: str, target: str) -> float:
        return moved.get((source, target), 0) / leaving[source] if leaving[source] else float(source == target)

    rows = []
    for step in range(horizon + 1):
        rows += [(step, b, shares[b]) for b in DPD_BUCKETS]
        shares = {target: sum(shares[b] * rate(b, target) for b in DPD_BUCKETS) for target in DPD_BUCKETS}
    return matrix.sparkSession.createDataFrame(rows, "horizon int, bucket string, share double")


def vintage_default_curve(silver: DataFrame, threshold: int = 30) -> DataFrame:
    """Per origination month and months on book: loans, bad loans, bad rate and cumulative bad loans."""
    rows = silver.where(F.col("loan_start_date").isNotNull()).select(
        F.col("loan_start_date").alias("vintage"),
        "loan_id",
        "mob",
        F.coalesce(F.col("dpd") >= threshold, F.lit(False)).cast("int").alias("bad"),
    )
    per_loan_mob = rows.groupBy("vintage", "mob", "loan_id").agg(F.max("bad").alias("bad"))
    grid = per_loan_mob.groupBy("vintage", "mob").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("bad").cast("bigint").alias("bad")
    )
    first_bad = (
        per_loan_mob.where(F.col("bad") == 1)
        .groupBy("vintage", "loan_id")
        .agg(F.min("mob").alias("mob"))
        .groupBy("vintage", "mob")
        .agg(F.count(F.lit(1)).alias("new_bad"))
    )
    curve = grid.join(first_bad, ["vintage", "mob"], "left").fillna(0, ["new_bad"])
    # One row per vintage and months on book: a vintage spans a few dozen rows at most.
    running = Window.partitionBy("vintage").orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(
        "vintage",
        "mob",
        "loans",
        "bad",
        (F.col("bad") / F.col("loans")).alias("bad_rate"),
        F.sum("new_bad").over(running).cast("bigint").alias("cumulative_bad"),
    )


def portfolio_balance_by_month(silver: DataFrame) -> DataFrame:
    """Per month: loans, customers, principal, outstanding, arrears, overdue loans and new loans.

    Aggregated first per customer and month, then per month, so the distinct
    customer count needs no separate pass and a dominant customer is collapsed early.
    """
    per_customer = silver.groupBy("snapshot_date", "Customer_ID").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("loan_amt").cast("double")).alias("principal"),
        F.sum(F.col("balance").cast("double")).alias("outstanding"),
        F.sum(F.when(F.col("overdue_amt") > 0, F.col("overdue_amt").cast("double"))).alias("overdue"),
        F.sum("is_overdue").alias("overdue_loans"),
        F.sum(F.when(F.col("mob") == 0, 1).otherwise(0)).alias("new_loans"),
    )
    return per_customer.groupBy("snapshot_date").agg(
        F.sum("loans").cast("bigint").alias("loans"),
        F.count("Customer_ID").alias("customers"),
        F.sum("principal").alias("principal"),
        F.sum("outstanding").alias("outstanding"),
        F.coalesce(F.sum("overdue"), F.lit(0.0)).alias("overdue"),
        F.sum("overdue_loans").cast("bigint").alias("overdue_loans"),
        F.sum("new_loans").cast("bigint").alias("new_loans"),
    )


def top_exposure_customers(rollup: DataFrame, top: int = 10) -> DataFrame:
    """The `top` customers by outstanding balance per month, ties by customer key.

    The rank filter lets Spark keep only the leading rows of each month inside
    every task before the shuffle, so no month is gathered whole.
    """
    known = rollup.where(F.col("Customer_ID").isNotNull())
    order = Window.partitionBy("snapshot_date").orderBy(F.col("Current_Outstanding_Balance").desc(), F.col("Customer_ID"))
    ranked = known.select(
        "snapshot_date", "Customer_ID", "Current_Outstanding_Balance", "Active_Loans_Count",
        F.row_number().over(order).alias("rank"),
    ).where(F.col("rank") <= top)
    totals = known.groupBy("snapshot_date").agg(F.sum("Current_Outstanding_Balance").alias("total"))
    # One row per month: bounded by the number of months, never by the data.
    joined = ranked.join(F.broadcast(totals), "snapshot_date")
    return joined.select(
        "snapshot_date",
        F.col("rank").cast("int").alias("rank"),
        "Customer_ID",
        "Current_Outstanding_Balance",
        "Active_Loans_Count",
        F.try_divide(F.col("Current_Outstanding_Balance"), F.col("total")).alias("share"),
    )


def exposure_concentration(rollup: DataFrame) -> DataFrame:
    """Per month: customers with a positive balance, total, Herfindahl index and the top customer's share."""
    positive = rollup.where(F.col("Customer_ID").isNotNull() & (F.col("Current_Outstanding_Balance") > 0))
    b = F.col("Current_Outstanding_Balance")
    agg = positive.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(b).alias("total"),
        F.sum(b * b).alias("squares"),
        F.min(F.struct((-b).alias("neg"), F.col("Customer_ID").alias("id"))).alias("top"),
    )
    return agg.select(
        "snapshot_date",
        "customers",
        "total",
        (F.col("squares") / (F.col("total") * F.col("total"))).alias("hhi"),
        F.col("top.id").alias("top_customer"),
        (-F.col("top.neg") / F.col("total")).alias("top_share"),
    )


def customer_rolling_delinquency(rollup: DataFrame) -> DataFrame:
    """Per customer month: worst days past due and overdue count over this and the two previous months.

    Windows run per customer over the customer's monthly rollup rows (one per
    month), ordered by calendar month index, so absent months are skipped.
    """
    known = rollup.where(F.col("Customer_ID").isNotNull()).withColumn("mi", month_index(F.col("snapshot_date")))
    w = Window.partitionBy("Customer_ID").orderBy("mi")
    last3 = w.rangeBetween(-2, 0)
    previous = w.rangeBetween(-1, -1)
    return known.select(
        "Customer_ID",
        "snapshot_date",
        F.max("Max_DPD").over(last3).alias("max_dpd_3m"),
        F.sum("Overdue_Count").over(last3).cast("bigint").alias("overdue_count_3m"),
        F.count(F.lit(1)).over(last3).cast("int").alias("months_in_window"),
        (F.col("Current_Outstanding_Balance") - F.max("Current_Outstanding_Balance").over(previous)).alias(
            "balance_change"
        ),
    )


def restatement_history(ledger_months: DataFrame, through: int = 12) -> DataFrame:
    """Each month's totals as known 1 to `through` months later, when late and corrected rows had arrived.

    A month's totals after k months count the rows that arrived before the day k calendar months
    after it, midnight UTC, and of these each loan's latest version. `late_loans` were not known
    after the first month. Every version counts over the span of k in which it was the latest;
    versions of equal spans are summed before the spans are spread over their values of k.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    known_from = F.greatest(F.lit(1), month_index(arrived) - month_index(F.col("snapshot_date")) + 1)
    # One shuffle by loan month serves both the latest versions and their order.
    known = ledger_months.withColumn("known_from", known_from).where(F.col("known_from") <= through).repartition(*LOAN_MONTH)
    versions = known.groupBy(*LOAN_MONTH, "known_from").agg(F.max(version()).alias("v"))
    in_order = Window.partitionBy(*LOAN_MONTH).orderBy("known_from")
    spans = versions.select(
        *LOAN_MONTH, "v.*", "known_from",
        (F.lead("known_from", 1, through + 1).over(in_order) - 1).alias("known_to"),
        (F.min("known_from").over(in_order) > 1).alias("late"),
    )
    overdue = F.col("overdue_amt").cast("double")
    alike = add_delinquency(type_ledger(spans)).groupBy("snapshot_date", "known_from", "known_to").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("balance").cast("double")).alias("outstanding"),
        F.sum(F.when(overdue > 0, overdue).otherwise(0.0)).alias("overdue"),
        F.sum(F.col("paid_amt").cast("double")).alias("paid"),
        F.count_if("late").alias("late_loans"),
    )
    totals = ["loans", "outstanding", "overdue", "paid", "late_loans"]
    by_month = alike.select("snapshot_date", F.explode(F.sequence("known_from", "known_to")).alias("months_after"), *totals)
    return by_month.groupBy("snapshot_date", "months_after").agg(*[F.sum(c).alias(c) for c in totals])


def expected_loss(
    silver: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    loss_share: float = 0.45,
    horizon: int = 12,
) -> DataFrame:
    """Loss to expect over the next `horizon` months, per month and days-past-due bucket.

    `silver` holds one row per loan month, of all months. The chance of default is the
    share of earlier loan months of that bucket after which the loan reached 90 days past
    due within the horizon. Only loan months whose horizon has ended by the reported month
    count, so later snapshots change nothing. Loans that ended before are not bad. Loans
    already 90 days past due have a chance of 1; a bucket without history has none (null).
    The ledger is shuffled once, by loan; all else runs over one row per month and bucket.
    """
    # In descending order, the rows before a row are the loan's later months.
    later = Window.partitionBy("loan_id").orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    next_bad = F.min(F.when(F.col("dpd") >= 90, F.col("snapshot_date"))).over(later)
    judged = silver.select("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket"), "balance", next_bad.alias("next_bad"))
    counts = judged.groupBy("snapshot_date", "bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("balance").cast("double")).alias("balance"),
        F.count_if(F.col("next_bad") <= F.add_months("snapshot_date", horizon)).alias("bad"),
    )
    history = Window.partitionBy("bucket").orderBy(month_index(F.col("snapshot_date"))).rangeBetween(Window.unboundedPreceding, -horizon)
    known = {name: F.coalesce(F.sum(c).over(history), F.lit(0)) for name, c in (("history_rows", "loans"), ("history_bad", "bad"))}
    chance = F.when(F.col("bucket") == "90+", 1.0).otherwise(F.try_divide("history_bad", "history_rows"))
    reported = month_range_slice(counts.withColumns(known), start, end).withColumn("pd", chance)
    loss = F.col("balance") * F.col("pd") * loss_share
    return reported.select("snapshot_date", "bucket", "loans", "balance", "history_rows", "pd", loss.alias("expected_loss"))
