"""Customer histories: occupation versions, month-over-month financial changes, latest features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.months import month_index


def occupation_by_month(attributes: DataFrame) -> DataFrame:
    """One occupation per customer and month: the greatest text among the month's rows."""
    return (
        attributes.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID", "snapshot_date")
        .agg(F.max("Occupation").alias("Occupation"))
    )


def occupation_history(monthly: DataFrame) -> DataFrame:
    """Versions of each customer's occupation: maximal runs of observed months with the same text.

    Gaps between observed months do not break a run, and NULL equals NULL. The
    windows run per customer over one row per observed month.
    """
    w = Window.partitionBy("Customer_ID").orderBy("snapshot_date")
    changed = monthly.withColumn(
        "starts", F.coalesce(~F.lag("Occupation").over(w).eqNullSafe(F.col("Occupation")), F.lit(True))
    )
    numbered = changed.withColumn("version", F.sum(F.col("starts").cast("int")).over(w))
    versions = numbered.groupBy("Customer_ID", "version").agg(
        F.first("Occupation").alias("Occupation"),
        F.min("snapshot_date").alias("valid_from"),
        F.count(F.lit(1)).alias("months"),
    )
    vw = Window.partitionBy("Customer_ID").orderBy("valid_from")
    with_end = versions.withColumn("valid_to", F.lead("valid_from").over(vw))
    return with_end.select(
        "Customer_ID", "Occupation", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "months"
    )


def merge_occupation_months(history_months: DataFrame, new_attributes: DataFrame) -> DataFrame:
    """Merges new attribute rows into the monthly occupation table kept behind the history.

    The monthly table holds one row per customer and month; merging takes the
    greatest text per month again, so re-applying a month changes nothing.
    """
    return occupation_by_month(
        history_months.select("Customer_ID", "snapshot_date", "Occupation").unionByName(
            new_attributes.select("Customer_ID", "snapshot_date", "Occupation")
        )
    )


def financials_month_over_month(silver_financials: DataFrame) -> DataFrame:
    """Change of income, take-home pay and debt-to-income ratio against the previous calendar month.

    Only customer months with exactly one distinct row are usable. The previous
    month is found by an equi-join on (customer, month index), one row per key.
    """
    distinct_rows = silver_financials.dropDuplicates()
    usable = (
        distinct_rows.groupBy("Customer_ID", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.first("Annual_Income_Clean").alias("inc"),
            F.first("Monthly_Inhand_Salary").alias("sal"),
            F.first("debt_to_income_ratio").alias("dti"),
        )
        .where((F.col("versions") == 1) & F.col("Customer_ID").isNotNull())
        .withColumn("mi", month_index(F.col("snapshot_date")))
    )
    prev = usable.select(
        "Customer_ID", (F.col("mi") + 1).alias("mi"),
        F.col("inc").alias("p_inc"), F.col("sal").alias("p_sal"), F.col("dti").alias("p_dti"),
    )
    joined = usable.join(prev, ["Customer_ID", "mi"])
    return joined.select(
        "Customer_ID",
        "snapshot_date",
        (F.col("inc").cast("double") - F.col("p_inc").cast("double")).alias("income_change"),
        (F.col("sal") - F.col("p_sal")).alias("salary_change"),
        (F.col("dti") - F.col("p_dti")).alias("dti_change"),
    )


LATEST_COLUMNS = [
    "Age_Group",
    "Payment_Behaviour_Category",
    "debt_to_income_ratio",
    "Max_DPD",
    "Overdue_Rate",
    "total_engagement_score",
]


def customer_latest_features(features: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Each customer's feature row from its latest month; all columns come from one row."""
    latest = (
        features.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.max(F.struct("snapshot_date", *columns)).alias("r"))
    )
    return latest.select("Customer_ID", "r.snapshot_date", *[F.col(f"r.{c}").alias(c) for c in columns])


def customer_loan_count_mismatch(silver_financials: DataFrame, silver: DataFrame) -> DataFrame:
    """Financial rows whose reported loan count is unknown or differs from the ledger's distinct loans."""
    key = ["Customer_ID", "snapshot_date"]
    ledger = (
        silver.select(*key, "loan_id").where(F.col("loan_id").isNotNull()).distinct()
        .groupBy(*key).agg(F.count(F.lit(1)).alias("ledger_loans"))
    )
    joined = silver_financials.select(*key, F.col("Num_of_Loan_Clean").alias("reported")).join(ledger, key, "left")
    counted = joined.withColumn("ledger_loans", F.coalesce("ledger_loans", F.lit(0)).cast("bigint"))
    return counted.where(F.col("reported").isNull() | (F.col("reported") != F.col("ledger_loans"))).select(
        *key, "reported", "ledger_loans", (F.col("reported") - F.col("ledger_loans")).cast("bigint").alias("difference")
    )
