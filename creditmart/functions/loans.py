"""Ledger typing and delinquency measures (months on book, arrears, days past due)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.casts import lenient_float, lenient_int

AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
INTEGERS = ["tenure", "installment_num"]

# Added to the amount due or to take-home pay so a zero denominator stays defined.
EPSILON = 0.01


def type_ledger(df: DataFrame) -> DataFrame:
    """Casts the ledger by name: text integers leniently, amounts to 32-bit float.

    Text is trimmed and parsed; a value that does not parse becomes NULL.
    Columns that already have a numeric type are cast directly.
    """
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    casts = {}
    for name in INTEGERS:
        casts[name] = lenient_int(F.col(name)) if kinds[name] == "string" else F.col(name).cast("int")
    for name in AMOUNTS:
        casts[name] = lenient_float(F.col(name)) if kinds[name] == "string" else F.col(name).cast("float")
    return df.withColumns(casts)


def _fill_zero(df: DataFrame, names: list[str]) -> DataFrame:
    filled = {}
    for name in names:
        c = F.col(name)
        if name in AMOUNTS:
            filled[name] = F.coalesce(F.nanvl(c, F.lit(None).cast("float")), F.lit(0.0).cast("float"))
        else:
            filled[name] = F.coalesce(c, F.lit(0))
    return df.withColumns(filled)


def installments_missed(overdue: Column, due: Column) -> Column:
    """Arrears in instalments, rounded up; NULL when the ratio is undefined."""
    return F.ceil(F.try_divide(overdue.cast("double"), due.cast("double"))).try_cast("int")


def months_before(date: Column, n: Column) -> Column:
    """The date `n` months earlier; NULL where that lies outside the years 1 to 9999."""
    month = F.year(date).cast("long") * 12 + F.month(date) - 13 - n.cast("long")
    return F.when(month.between(0, 9999 * 12 - 1), F.add_months(date, -n))


def add_delinquency(typed: DataFrame) -> DataFrame:
    """Adds the nine delinquency columns to a typed ledger.

    Order matters: months on book and missed instalments are taken first, then
    every NULL numeric input becomes 0, then the date and ratio columns follow.
    Arrears of so many instalments that no date can tell when they began have
    neither that date nor days past due.
    """
    step = typed.withColumns(
        {
            "mob": F.col("installment_num"),
            "installments_missed": installments_missed(F.col("overdue_amt"), F.col("due_amt")),
        }
    )
    step = _fill_zero(step, INTEGERS + AMOUNTS + ["mob", "installments_missed"])
    missed = F.col("installments_missed")
    overdue = F.col("overdue_amt")
    first_missed = F.when(missed > 0, months_before(F.col("snapshot_date"), missed))
    step = step.withColumn("first_missed_date", first_missed)
    return step.withColumns(
        {
            "dpd": F.when(overdue > 0, F.datediff(F.col("snapshot_date"), F.col("first_missed_date")))
            .otherwise(F.lit(0))
            .cast("int"),
            "is_current": F.when(overdue == 0, 1).otherwise(0),
            "is_overdue": F.when(overdue > 0, 1).otherwise(0),
            "payment_ratio": F.try_divide(
                F.col("paid_amt").cast("double"), F.col("due_amt").cast("double") + F.lit(EPSILON)
            ),
            "balance_ratio": F.try_divide(F.col("balance").cast("double"), F.col("loan_amt").cast("double")),
            "overdue_severity": F.when(
                overdue > 0, F.try_divide(overdue.cast("double"), F.col("due_amt").cast("double"))
            ).otherwise(F.lit(0.0)),
        }
    )


# Days-past-due bucket labels, in order.
DPD_BUCKETS = ["0", "1-29", "30-59", "60-89", "90+", "unknown"]


def dpd_bucket(dpd: Column) -> Column:
    """Bucket of a days-past-due value; NULL days past due is 'unknown'."""
    return (
        F.when(dpd.isNull(), "unknown")
        .when(dpd <= 0, "0")
        .when(dpd < 30, "1-29")
        .when(dpd < 60, "30-59")
        .when(dpd < 90, "60-89")
        .otherwise("90+")
    )
