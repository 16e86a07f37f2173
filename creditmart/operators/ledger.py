"""Ledger quality and loan-level history: de-duplication, gaps, quarantine, state.

Every operator here groups by a loan or a loan month. Groupings use built-in
aggregates, which Spark computes partially before the shuffle, so repeated
copies of a row are collapsed map-side however many of them there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.casts import is_integer_text, lenient_double, lenient_int
from creditmart.schemas import LEDGER

LEDGER_COLUMNS = LEDGER.fieldNames()
LOAN_MONTH = ["loan_id", "snapshot_date"]


def version() -> Column:
    """A ledger row without its loan and month; of two versions of a loan month the greater is the later one sent."""
    return F.struct("ingested_at", *[c for c in LEDGER_COLUMNS if c not in (*LOAN_MONTH, "ingested_at")])


def dedup_latest(ledger: DataFrame) -> DataFrame:
    """One row per loan and month snapshot: the version with the greatest `ingested_at`.

    Rows tied on `ingested_at` are ordered by their remaining columns, so the
    result is one whole input row and running it on its own output changes nothing.
    """
    latest = ledger.groupBy(*LOAN_MONTH).agg(F.max(version()).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) if c not in LOAN_MONTH else F.col(c) for c in LEDGER_COLUMNS])


def duplicate_rows(ledger_months: DataFrame) -> DataFrame:
    """Loan month snapshots sent more than once, with their copies and distinct versions.

    Exact copies are first collapsed by grouping on all twelve columns (NULLs
    compare equal), then versions are counted per loan month.
    """
    versions = ledger_months.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*LOAN_MONTH).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_key.where(F.col("copies") > 1).select(
        *LOAN_MONTH,
        F.col("copies").cast("bigint").alias("copies"),
        "distinct_versions",
        F.when(F.col("distinct_versions") == 1, "exact").otherwise("conflict").alias("kind"),
        "first_ingested_at",
        "last_ingested_at",
    )


def snapshot_gaps(ledger_months: DataFrame) -> DataFrame:
    """Months strictly between a loan's first and last snapshot with no row for the loan.

    Only loans whose observed months are fewer than their span are expanded,
    and each expands to its own span of months at most.
    """
    seen = ledger_months.select(*LOAN_MONTH).distinct()
    spans = seen.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("observed"),
    )
    span_months = F.months_between("last_snapshot", "first_snapshot") + 1
    gapped = spans.where(F.col("observed") < span_months)
    candidates = gapped.select(
        "loan_id",
        "first_snapshot",
        "last_snapshot",
        F.explode(
            F.sequence(
                F.add_months("first_snapshot", 1), F.add_months("last_snapshot", -1), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("missing_month"),
    )
    missing = candidates.join(
        seen.withColumnRenamed("snapshot_date", "missing_month"), ["loan_id", "missing_month"], "left_anti"
    )
    return missing.select("loan_id", "missing_month", "first_snapshot", "last_snapshot")


def _failure(field: str, reason: str, cond: Column, raw: Column) -> Column:
    return F.when(
        cond,
        F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"), raw.cast("string").alias("raw_value")),
    )


def quarantine(ledger_months: DataFrame) -> DataFrame:
    """One row per ledger row and field that fails its declared type, with the reason.

    Text integers must be an optional sign and digits with an optional fraction;
    paid amounts must parse as a number after trimming; keys, start date and the
    four amounts must be present. Well-typed rows give no output.
    """
    null = F.lit(None).cast("string")
    checks = [
        _failure(
            "installment_num",
            "unparsable",
            F.col("installment_num").isNotNull() & ~is_integer_text(F.col("installment_num")),
            F.col("installment_num"),
        ),
        _failure(
            "paid_amt",
            "unparsable",
            F.col("paid_amt").isNotNull() & F.trim(F.col("paid_amt")).try_cast("double").isNull(),
            F.col("paid_amt"),
        ),
        _failure("Customer_ID", "null", F.col("Customer_ID").isNull(), null),
        _failure("loan_start_date", "null", F.col("loan_start_date").isNull(), null),
    ]
    for amount in ["loan_amt", "due_amt", "overdue_amt", "balance"]:
        checks.append(_failure(amount, "null", F.col(amount).isNull(), null))
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    exploded = ledger_months.select(
        "loan_id", "snapshot_date", "ingested_at", F.explode(failures).alias("f")
    )
    return exploded.select("loan_id", "snapshot_date", "ingested_at", "f.field", "f.reason", "f.raw_value")


STATE_FIELDS = ["snapshot_date", "ingested_at", "Customer_ID", "mob", "dpd", "balance", "overdue_amt"]


def loan_state_rows(silver: DataFrame) -> DataFrame:
    """Silver rows in the shape of the loan state table, one state row per input row."""
    return silver.select(
        "loan_id",
        F.struct(*STATE_FIELDS).alias("last"),
        F.array(F.struct("snapshot_date", "ingested_at", F.coalesce(F.col("dpd") >= 30, F.lit(False)).alias("bad"))).alias("months"),
    )


def merge_loan_state(*parts: DataFrame) -> DataFrame:
    """Merges state rows by loan: the latest snapshot wins, and so does the latest version of each month.

    Applying a month twice or out of order yields the same table, and a re-sent month
    replaces what its earlier version said. The months of a loan are bounded by its life.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = union.groupBy("loan_id").agg(
        F.max("last").alias("last"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("months")
    )
    newest = F.expr("filter(months, (m, i) -> NOT (m.snapshot_date <=> get(months, i + 1).snapshot_date))")
    return merged.withColumn("months", newest)


def loan_current_state(state: DataFrame) -> DataFrame:
    """The published view of the state table: one row per loan."""
    return state.select(
        "loan_id",
        "last.Customer_ID",
        "last.snapshot_date",
        "last.mob",
        "last.dpd",
        "last.balance",
        "last.overdue_amt",
        "last.ingested_at",
        F.size("months").cast("bigint").alias("months_seen"),
        F.exists("months", lambda m: m["bad"]).alias("ever_30dpd"),
    )


def first_default(silver: DataFrame, threshold: int = 30) -> DataFrame:
    """Per loan: first and last snapshot, months observed, and the first month at `threshold` days past due."""
    bad = F.when(F.col("dpd") >= threshold, F.struct("snapshot_date", "mob"))
    per_loan = silver.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("months_observed"),
        F.min(bad).alias("d"),
    )
    return per_loan.select(
        "loan_id",
        "first_snapshot",
        "last_snapshot",
        "months_observed",
        F.col("d.snapshot_date").alias("first_default_date"),
        F.col("d.mob").alias("mob_at_default"),
        F.col("d").isNotNull().alias("defaulted"),
    )


def cure_events(silver: DataFrame) -> DataFrame:
    """Loans overdue in one month snapshot and fully current in the next calendar month.

    `silver` holds one row per loan month, so a loan's next row tells what came next.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    following = silver.where(F.col("loan_id").isNotNull()).select(
        "loan_id", "snapshot_date", "is_overdue", "dpd", "overdue_amt",
        F.lead(F.struct("snapshot_date", "is_current")).over(w).alias("next"),
    )
    cured = (F.col("is_overdue") == 1) & (F.col("next.is_current") == 1)
    return following.where(cured & (F.col("next.snapshot_date") == F.add_months("snapshot_date", 1))).select(
        "loan_id", F.col("next.snapshot_date").alias("cure_month"), F.col("dpd").alias("dpd_before"), F.col("overdue_amt").alias("arrears_cleared")
    )


def normalized_key(key: Column) -> Column:
    """White space removed at both ends and ASCII letters upper-cased."""
    trimmed = F.regexp_replace(key, r"^\s+|\s+$", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def customer_key_mismatch(ledger: DataFrame, *customer_feeds: DataFrame) -> DataFrame:
    """Ledger customer keys that match no customer feed exactly but do after normalising."""
    known = None
    for feed in customer_feeds:
        keys = feed.where(F.col("Customer_ID").isNotNull()).select("Customer_ID")
        known = keys if known is None else known.unionByName(keys)
    known = known.distinct()
    ledger_keys = (
        ledger.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    unknown = ledger_keys.join(known, "Customer_ID", "left_anti").withColumn(
        "normalized_id", normalized_key(F.col("Customer_ID"))
    )
    matched = unknown.join(known.withColumnRenamed("Customer_ID", "normalized_id"), "normalized_id", "left_semi")
    return matched.select("Customer_ID", "normalized_id", "ledger_rows")


def off_cycle_rows(feed: DataFrame, feed_name: str, key: str) -> DataFrame:
    """Per calendar month, rows not dated the first of the month, and their distinct keys."""
    off = feed.where(F.dayofmonth("snapshot_date") != 1).select(
        F.trunc("snapshot_date", "month").alias("month"), F.col(key).alias("k")
    )
    per_key = off.groupBy("month", "k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("k").alias("distinct_keys")
    ).select(F.lit(feed_name).alias("feed"), "month", "rows", "distinct_keys")


def early_repayments(flex_months: DataFrame) -> DataFrame:
    """Flexible loans repaid in full before their tenure ends: the first such month, the months left and the amount prepaid.

    Only the latest version of a loan month counts, as a closing may first be sent as open.
    A missing status, balance, tenure or instalment number rules a month out. The amount
    prepaid is what was paid beyond that month's instalment.
    """
    fields = ["Customer_ID", "tenure", "installment_num", "due_amt", "paid_amt", "balance", "loan_status"]
    latest = flex_months.groupBy(*LOAN_MONTH).agg(F.max(F.struct("ingested_at", *fields)).alias("v")).select(*LOAN_MONTH, "v.*")
    months_early = F.col("tenure") - lenient_int(F.col("installment_num"))
    repaid = latest.where((F.lower(F.trim("loan_status")) == "closed") & (F.col("balance") == 0) & (months_early > 0))
    event = F.struct(
        "snapshot_date", "Customer_ID", months_early.alias("months_early"), (lenient_double(F.col("paid_amt")) - F.col("due_amt")).alias("prepaid_amt")
    )
    first = repaid.groupBy("loan_id").agg(F.min(event).alias("e"))
    return first.select("loan_id", "e.Customer_ID", "e.snapshot_date", "e.months_early", "e.prepaid_amt")
