"""Questions to both ledgers at once: loans with fixed instalments and flexible ones.

A loan is known by its ledger and `loan_id`, as the two ledgers may use the same key
for different loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.loans import add_delinquency, type_ledger
from creditmart.operators.months import month_index
from creditmart.schemas import LEDGER

LOAN = ["ledger", "loan_id"]
DAY = 86_400_000_000

#: Parts over which a customer's loans are spread when they meet that customer's grant dates.
PARTS = 16


def loan_book(loans: DataFrame, flexible: DataFrame) -> DataFrame:
    """Rows of both ledgers with the name of their `ledger`; `loan_status` is null for loans with fixed instalments."""
    names = LEDGER.fieldNames()
    fixed = loans.select(F.lit("lms_loan_daily").alias("ledger"), *names, F.lit(None).cast("string").alias("loan_status"))
    return fixed.unionByName(flexible.select(F.lit("lms_flex_daily").alias("ledger"), *names, "loan_status"))


def with_dpd(book: DataFrame) -> DataFrame:
    """The rows as sent, with their days past due."""
    sent = F.struct(*book.columns).alias("sent")
    return add_delinquency(type_ledger(book.select("*", sent))).select("sent.*", "dpd")


def time_to_default(months: DataFrame, dpd: int = 30) -> DataFrame:
    """How many loans of each vintage stay free of default, by age in months.

    A loan defaults when it is first `dpd` days past due or written off. All others leave
    the loans at risk at their last snapshot, whether repaid, sold or still running, so
    they count neither as good nor as bad from then on (the Kaplan-Meier estimator).
    Only the latest version of a loan month counts. Loans without a start date are left
    out. One row per vintage and age at which loans default or leave.
    """
    values = ["loan_start_date", "overdue_amt", "due_amt", "dpd", "loan_status"]
    latest = with_dpd(months).groupBy(*LOAN, "snapshot_date").agg(F.max(F.struct("ingested_at", *values)).alias("v"))
    defaulted = (F.col("v.dpd") >= dpd) | (F.lower(F.trim("v.loan_status")) == "written_off")
    loans = latest.groupBy(*LOAN).agg(
        F.trunc(F.min("v.loan_start_date"), "month").alias("vintage"),
        F.min(F.when(defaulted, F.col("snapshot_date"))).alias("default"),
        F.max("snapshot_date").alias("last"),
    )
    age = month_index(F.coalesce("default", "last")) - month_index(F.col("vintage"))
    ends = loans.where("vintage IS NOT NULL").groupBy("vintage", age.cast("int").alias("age"))
    counts = ends.agg(F.count("default").alias("defaults"), F.count_if(F.col("default").isNull()).alias("leavers"))
    # A vintage has one row per month of age here.
    by_age = Window.partitionBy("vintage").orderBy("age")
    at_risk = F.sum(F.col("defaults") + F.col("leavers")).over(by_age.rowsBetween(0, Window.unboundedFollowing))
    counts = counts.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("vintage", "age", "at_risk", "defaults", "leavers", survival.alias("survival"))


def _midnight(date: Column) -> Column:
    """00:00 UTC of a date in microseconds, whatever the session's time zone."""
    return F.unix_date(date) * F.lit(DAY)


def exposure_at_grant(months: DataFrame) -> DataFrame:
    """What each borrower owed on other loans when a loan was granted, as known on that day.

    Of another loan, only the newest snapshot counts that had arrived before the day of the
    grant, and only while it names the same customer and a balance. Later arrivals, also
    those about earlier months, change nothing. One row per loan whose first snapshot has
    a customer and a start date.

    Each loan's rows are put in order of arrival, which gives what was known from one
    arrival to the next. These spans meet the days on which the same customer was granted
    a loan, and are summed per customer and day before the loans are looked up. The spans
    of a customer with very many loans are spread over `PARTS` parts.
    """
    rows = with_dpd(months).withColumn("arrival", F.unix_micros("ingested_at"))
    loan = Window.partitionBy(*LOAN)
    so_far = loan.orderBy("arrival").rowsBetween(Window.unboundedPreceding, 0)
    first = F.max(F.struct(-F.unix_date("snapshot_date"), "arrival", "Customer_ID", "loan_start_date"))
    known = F.max(F.struct("snapshot_date", "arrival", "Customer_ID", "balance", "dpd"))
    spans = rows.select(
        *LOAN,
        "arrival",
        F.lead("arrival").over(loan.orderBy("arrival")).alias("until"),
        known.over(so_far).alias("known"),
        first.over(loan).alias("first"),
    )

    owed = F.struct("known.Customer_ID", "known.balance", "known.dpd")
    before_grant = F.col("arrival") < _midnight(F.col("first.loan_start_date"))
    grants = spans.groupBy(*LOAN).agg(F.first("first").alias("first"), F.max_by(F.when(before_grant, owed), F.when(before_grant, F.col("known"))).alias("own"))
    grants = grants.select(*LOAN, "first.Customer_ID", "first.loan_start_date", "own").where("Customer_ID IS NOT NULL AND loan_start_date IS NOT NULL")

    days = grants.groupBy("Customer_ID").agg(F.collect_set("loan_start_date").alias("days"))
    days = days.select("Customer_ID", "days", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    open_spans = spans.where("known.balance > 0").select("known.*", F.col("arrival").alias("since"), "until", F.pmod(F.hash("loan_id"), F.lit(PARTS)).alias("part"))
    in_span = lambda day: (F.col("since") < _midnight(day)) & (F.col("until").isNull() | (F.col("until") >= _midnight(day)))
    met = open_spans.join(days, ["Customer_ID", "part"]).select("Customer_ID", "balance", "dpd", F.explode(F.filter("days", in_span)).alias("loan_start_date"))

    # Per number of days past due, so that a loan's own debt can be taken back from the maximum too.
    by_dpd = met.groupBy("Customer_ID", "loan_start_date", "dpd").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("balance").cast("decimal(28,6)")).alias("owed"))
    debts = by_dpd.groupBy("Customer_ID", "loan_start_date").agg(
        F.sum("n").alias("n"), F.sum("owed").alias("owed"), F.collect_list(F.struct("dpd", "n")).alias("levels")
    )
    own_counts = (F.col("own.Customer_ID") == F.col("Customer_ID")) & (F.col("own.balance") > 0)
    joined = grants.join(debts, ["Customer_ID", "loan_start_date"], "left").withColumn("own", F.when(own_counts, F.col("own")))
    is_own = lambda level: F.when(F.col("own").isNotNull() & level["dpd"].eqNullSafe(F.col("own.dpd")), 1).otherwise(0)
    others = F.filter("levels", lambda level: level["n"] > is_own(level))
    n_own = F.when(F.col("own").isNotNull(), 1).otherwise(0)
    exposure = F.coalesce("owed", F.lit(0)) - F.coalesce(F.col("own.balance").cast("decimal(28,6)"), F.lit(0))
    return joined.select(
        *LOAN,
        "Customer_ID",
        "loan_start_date",
        (F.coalesce("n", F.lit(0)) - n_own).cast("long").alias("other_loans"),
        exposure.cast("double").alias("exposure"),
        F.array_max(F.transform(others, lambda level: level["dpd"])).alias("worst_dpd"),
    )
