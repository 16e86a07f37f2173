"""Label variants, label summaries and point-in-time training pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.loans import months_before

POINT_IN_TIME_FEATURES = [
    "Age",
    "Annual_Income_Clean",
    "debt_to_income_ratio",
    "Credit_History_Age_Months",
    "positive_behavior_score",
    "negative_behavior_score",
    "total_engagement_score",
    "Max_DPD",
    "Overdue_Rate",
]


def label_rule_grid(silver: DataFrame, thresholds: list[int], mobs: list[int]) -> DataFrame:
    """Labels for every (threshold, months on book) rule in one pass over silver rows.

    Each row at one of the `mobs` is expanded into one row per threshold by
    exploding a literal array, so the ledger is read once for all rules.
    """
    at_mob = silver.where(F.col("mob").isin(mobs))
    rules = F.array(*[F.lit(t) for t in thresholds])
    expanded = at_mob.select("loan_id", "Customer_ID", "dpd", "mob", "snapshot_date", F.explode(rules).alias("t"))
    return expanded.select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= F.col("t"), 1).otherwise(0).cast("int").alias("label"),
        F.concat(F.col("t").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")).alias("label_def"),
        "snapshot_date",
    )


def ever_delinquent_label(silver: DataFrame, threshold: int = 30, mob: int = 6) -> DataFrame:
    """Loans at `mob` months on book labelled bad if they reached `threshold` days past due by then.

    The worst days past due up to `mob` is one aggregate per loan, joined back
    to the loan's rows at `mob`; both sides are keyed by loan.
    """
    worst = (
        silver.where(F.col("mob") <= mob).groupBy("loan_id").agg(F.max("dpd").alias("max_dpd"))
    )
    at_mob = silver.where(F.col("mob") == mob).select("loan_id", "Customer_ID", "snapshot_date")
    joined = at_mob.join(worst, "loan_id", "left")
    return joined.select(
        "loan_id",
        "Customer_ID",
        "max_dpd",
        F.when(F.col("max_dpd") >= threshold, 1).otherwise(0).cast("int").alias("label"),
        F.lit(f"{threshold}dpd_ever_{mob}mob").alias("label_def"),
        "snapshot_date",
    )


def label_rate_by_month(silver: DataFrame, threshold: int = 30, mob: int = 6) -> DataFrame:
    """Per label month: labels, positives, default rate, labels with unknown and with 28-29 days past due.

    Computed directly from the silver rows behind the label store in one aggregate.
    """
    at_mob = silver.where(F.col("mob") == mob)
    agg = at_mob.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("dpd") >= threshold).alias("positives"),
        F.count_if(F.col("dpd").isNull()).alias("null_dpd"),
        F.count_if(F.col("dpd").isin(28, 29)).alias("feb_short"),
    )
    return agg.select(
        "snapshot_date", "labels", "positives", (F.col("positives") / F.col("labels")).alias("default_rate"),
        "null_dpd", "feb_short",
    )


def stratified_label_sample(labels: DataFrame, fractions: dict[int, float], seed: int) -> DataFrame:
    """A reproducible sample keeping each row independently with its label's fraction.

    Each row's draw is a seeded 64-bit hash of its content and of its copy number
    among identical rows, scaled to [0, 1). Repeated rows are thus separate draws,
    and the same seed over the same input keeps the same rows however the data
    is split into partitions. Numbering the copies groups identical rows only
    (one shuffle, no hot key: a group is the repeats of one label row).
    """
    weight = None
    for label, fraction in fractions.items():
        w = F.lit(1.0 / fraction)
        weight = F.when(F.col("label") == label, w) if weight is None else weight.when(F.col("label") == label, w)
    columns = labels.columns
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(1)))
    numbered = labels.withColumn("_copy", copy)
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], F.col("_copy"))
    unit = hashed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))
    drawn = numbered.withColumn("u", unit)
    keep = None
    for label, fraction in fractions.items():
        cond = (F.col("label") == label) & (F.col("u") < F.lit(float(fraction)))
        keep = cond if keep is None else keep | cond
    return drawn.where(keep).select(*labels.columns, weight.alias("sample_weight"))


def missing_labels(silver: DataFrame, start: dt.date, end: dt.date, mob: int = 6) -> DataFrame:
    """Loans due for a label between `start` and `end` that have none, with the reason.

    A loan is due `mob` months after its first month, which its rows tell by their months
    on book. 'other_mob': its row of that month has another number of months on book.
    'ended': it was last reported before. 'gap': that month alone is missing. `silver` holds
    the rows of the range; one aggregate per loan keeps no more than its distinct months.
    """
    loans = silver.groupBy("loan_id").agg(
        F.min(months_before(F.col("snapshot_date"), F.col("mob"))).alias("first_month"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.collect_set("snapshot_date").alias("months"),
        F.max(F.col("mob") == mob).alias("labelled"),
    )
    reason = (
        F.when(F.array_contains("months", F.col("due_month")), "other_mob")
        .when(F.col("last_snapshot") < F.col("due_month"), "ended")
        .otherwise("gap")
    )
    due = loans.withColumn("due_month", months_before(F.col("first_month"), F.lit(-mob))).where(F.col("due_month").between(F.lit(start), F.lit(end)))
    return due.where(~F.col("labelled")).select("loan_id", "first_month", "due_month", "last_snapshot", reason.alias("reason"))


def occupation_age_default_rate(labels: DataFrame, silver_attributes: DataFrame) -> DataFrame:
    """Default rate by the borrower's occupation class and age band in the label month.

    Labels are first reduced to counts per customer and month, so a customer
    with many loans never forms a skewed join key; attribute repeats still
    multiply the counts as an inner join would.
    """
    key = ["Customer_ID", "snapshot_date"]
    per_key = labels.where(F.col("Customer_ID").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")
    )
    attrs = silver_attributes.select(*key, "Occupation_Category", "Age_Group")
    joined = per_key.join(attrs, key)
    agg = joined.groupBy("Occupation_Category", "Age_Group").agg(
        F.sum("n").cast("bigint").alias("labels"), F.sum("pos").cast("bigint").alias("positives")
    )
    return agg.select(
        "Occupation_Category", "Age_Group", "labels", "positives",
        (F.col("positives") / F.col("labels")).alias("default_rate"),
    )


def training_set_point_in_time(
    labels: DataFrame, features: DataFrame, lag_months: int = 6, columns: list[str] = POINT_IN_TIME_FEATURES
) -> DataFrame:
    """Each label paired with the customer's feature rows from `lag_months` before the label month.

    The join key is (customer, feature month); a customer with many loans is a
    heavy key on the label side only, which adaptive execution splits.
    """
    f = features.select(
        "Customer_ID", F.col("snapshot_date").alias("feature_date"), *columns
    )
    l = labels.select(
        "loan_id", "Customer_ID", "label", "snapshot_date",
        F.add_months("snapshot_date", -lag_months).alias("feature_date"),
    )
    joined = l.join(f, ["Customer_ID", "feature_date"])
    return joined.select(
        "loan_id", "Customer_ID", "label", "snapshot_date", "feature_date", *columns
    )


def fallback_default_rates(pairs: DataFrame, classes: dict[str, list[str]], levels: list[str], min_pairs: int = 100) -> DataFrame:
    """A default rate for every combination of the classes, from the narrowest group with `min_pairs` labels.

    `pairs` has a `label` and the columns of `classes`, which lists the values of each.
    Where a combination has too few pairs, its last class is left out, then the one before,
    down to all pairs. `levels` names these groups from the narrowest. One pass with
    grouping sets counts them all, and only these few rows are joined.
    """
    names = list(classes)
    counted = pairs.rollup(*names).agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("pairs"), F.sum("label").alias("positives"))
    counted = counted.where((F.col("level") > 0) | F.expr(" AND ".join(f"`{n}` IS NOT NULL" for n in names)))
    out = pairs.sparkSession.range(1).select()
    for name, values in classes.items():
        out = out.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    for left_out in range(len(names) + 1):
        kept = names[: len(names) - left_out]
        group = counted.where(F.col("level") == 2**left_out - 1).select(*kept, F.struct("pairs", "positives").alias(f"group_{left_out}"))
        group = F.broadcast(group)
        out = out.join(group, kept, "left") if kept else out.join(group, F.lit(True), "left")
    groups = [F.col(f"group_{i}") for i in range(len(levels))]
    enough = [F.when(g["pairs"] >= min_pairs, F.struct(F.lit(n).alias("level"), g.alias("group"))) for g, n in zip(groups[:-1], levels)]
    used = F.coalesce(*enough, F.struct(F.lit(levels[-1]).alias("level"), groups[-1].alias("group")))
    counts = [F.coalesce(groups[0][c], F.lit(0)).cast("long").alias(c) for c in ("pairs", "positives")]
    return out.withColumn("used", used).select(*names, *counts, "used.level", (F.col("used.group.positives") / F.col("used.group.pairs")).alias("default_rate"))


def leakage_check(training: DataFrame, labels: DataFrame, features: DataFrame) -> DataFrame:
    """Counts of paired rows, leaking rows and same-month dpd overlaps for two pairings.

    The same-month pairing is counted from per-key counts of both sides, so the
    multiplied pairs are never materialised.
    """
    pit = training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("feature_date") >= F.col("snapshot_date")).alias("leaking_rows"),
        F.count_if((F.col("Max_DPD") >= 30) & (F.col("label") == 1)).alias("max_dpd_at_label"),
    ).select(F.lit("point_in_time").alias("check"), "*")
    key = ["Customer_ID", "snapshot_date"]
    lk = labels.groupBy(*key).agg(F.count(F.lit(1)).alias("ln"), F.sum("label").alias("lp"))
    fk = features.groupBy(*key).agg(F.count(F.lit(1)).alias("fn"), F.count_if(F.col("Max_DPD") >= 30).alias("fd"))
    same = lk.join(fk, key).agg(
        F.sum(F.col("ln") * F.col("fn")).cast("bigint").alias("rows"),
        F.sum(F.col("ln") * F.col("fn")).cast("bigint").alias("leaking_rows"),
        F.sum(F.col("lp") * F.col("fd")).cast("bigint").alias("max_dpd_at_label"),
    ).select(F.lit("same_month").alias("check"), "*")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "leaking_rows", "max_dpd_at_label"]}
    return pit.unionByName(same).select("check", *zero.values())
