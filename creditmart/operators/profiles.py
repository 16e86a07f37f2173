"""Data-quality and distribution profiles of feeds and tables.

Per-column statistics are computed in one wide aggregate per month (one
partial-aggregation pass over the rows) and only then turned into one row per
month and column, so rows are never multiplied by the number of columns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions import financials as fin
from creditmart.functions.attributes import near_title
from creditmart.functions.casts import lenient_int
from creditmart.schemas import SIGNALS


def _melt(wide: DataFrame, keys: list[str], label: str, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turns columns `<field>__<name>` of a small aggregated frame into rows (name, field...)."""
    entries = [
        F.struct(F.lit(name).alias(label), *[F.col(f"`{f}__{name}`").alias(f) for f in fields])
        for name in names
    ]
    out = wide.select(*keys, F.inline(F.array(*entries)))
    return out.select(*keys, label, *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def clickstream_signal_stats(clickstream: DataFrame) -> DataFrame:
    """Per month and signal: non-null count, nulls, mean, sample standard deviation, min and max."""
    aggs = []
    for s in SIGNALS:
        c = F.col(s)
        aggs += [
            F.count(c).alias(f"n__{s}"),
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"nulls__{s}"),
            F.avg(c).alias(f"mean__{s}"),
            F.when(F.count(c) >= 2, F.stddev_samp(c)).alias(f"stddev__{s}"),
            F.min(c).alias(f"min__{s}"),
            F.max(c).alias(f"max__{s}"),
        ]
    wide = clickstream.groupBy("snapshot_date").agg(*aggs)
    fields = {"n": "bigint", "nulls": "bigint", "mean": "double", "stddev": "double", "min": "int", "max": "int"}
    return _melt(wide, ["snapshot_date"], "signal", SIGNALS, fields)


def clickstream_outlier_rows(clickstream: DataFrame, k: float = 4.0) -> DataFrame:
    """Signal values more than `k` population standard deviations from their month's mean.

    Month statistics form one row per month, so they are broadcast to the rows
    (their size is bounded by the number of months, not by the data); outliers
    are picked per row with an array filter and only they are emitted.
    """
    stats = clickstream.groupBy("snapshot_date").agg(
        *[F.avg(s).alias(f"mu_{s}") for s in SIGNALS], *[F.stddev_pop(s).alias(f"sd_{s}") for s in SIGNALS]
    )
    joined = clickstream.join(F.broadcast(stats), "snapshot_date")
    entries = []
    for s in SIGNALS:
        v, mu, sd = F.col(s), F.col(f"mu_{s}"), F.col(f"sd_{s}")
        z = (v.cast("double") - mu) / sd
        entries.append(
            F.when(
                v.isNotNull() & (sd > 0) & (F.abs(v.cast("double") - mu) > F.lit(k) * sd),
                F.struct(F.lit(s).alias("signal"), v.alias("value"), z.alias("z")),
            )
        )
    flagged = joined.select(
        "Customer_ID", "snapshot_date", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("o")
    )
    return flagged.select("Customer_ID", "snapshot_date", "o.signal", "o.value", "o.z")


RATIO_MEASURES = [
    "Annual_Income_Clean",
    "debt_to_income_ratio",
    "savings_rate",
    "credit_card_intensity",
    "Credit_History_Age_Months",
]


def financial_ratio_stats(silver_financials: DataFrame) -> DataFrame:
    """Per month and measure: non-null count, nulls, mean, min and max, in double."""
    aggs = []
    for m in RATIO_MEASURES:
        c = F.col(m).cast("double")
        aggs += [
            F.count(c).alias(f"n__{m}"),
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"nulls__{m}"),
            F.avg(c).alias(f"mean__{m}"),
            F.min(c).alias(f"min__{m}"),
            F.max(c).alias(f"max__{m}"),
        ]
    wide = silver_financials.groupBy("snapshot_date").agg(*aggs)
    fields = {"n": "bigint", "nulls": "bigint", "mean": "double", "min": "double", "max": "double"}
    return _melt(wide, ["snapshot_date"], "measure", RATIO_MEASURES, fields)


DIRTY_COLUMNS = [
    "Annual_Income",
    "Num_of_Loan",
    "Credit_History_Age",
    "Amount_invested_monthly",
    "Monthly_Inhand_Salary",
    "Payment_Behaviour",
]


def _parses_float(text: Column) -> Column:
    return text.try_cast("float").isNotNull()


def _dirty_flags(name: str) -> tuple[Column, Column]:
    """(repaired, unusable) flags of one financial column under the silver rules."""
    c = F.col(name)
    zero = F.lit(False)
    if name == "Annual_Income":
        repaired = c.endswith("_") & ~_parses_float(c) & _parses_float(fin.strip_trailing_underscores(c))
        unusable = c.isNotNull() & fin.annual_income_clean(c).isNull()
        return repaired, unusable
    if name == "Num_of_Loan":
        repaired = c.endswith("_") & lenient_int(c).isNull() & fin.num_of_loan_clean(c).isNotNull()
        unusable = c.isNotNull() & fin.num_of_loan_clean(c).isNull()
        return repaired, unusable
    if name == "Credit_History_Age":
        return zero, c.isNotNull() & ~c.rlike(fin.CREDIT_HISTORY)
    if name == "Amount_invested_monthly":
        return zero, c.isNotNull() & F.trim(c).try_cast("double").isNull()
    if name == "Monthly_Inhand_Salary":
        # Passed through unchanged: a present value is always usable.
        return zero, zero
    if name == "Payment_Behaviour":
        return zero, c.isNotNull() & ~fin.is_classified_behaviour(c)
    raise ValueError(name)


def financial_dirty_value_profile(financials: DataFrame) -> DataFrame:
    """Per month and dirty column: rows, nulls, values repaired by the underscore rule and unusable values."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for name in DIRTY_COLUMNS:
        repaired, unusable = _dirty_flags(name)
        aggs += [
            F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).alias(f"nulls__{name}"),
            F.sum(F.when(F.coalesce(repaired, F.lit(False)), 1).otherwise(0)).alias(f"repaired__{name}"),
            F.sum(F.when(F.coalesce(unusable, F.lit(False)), 1).otherwise(0)).alias(f"unusable__{name}"),
        ]
    wide = financials.groupBy("snapshot_date").agg(*aggs)
    fields = {"nulls": "bigint", "repaired": "bigint", "unusable": "bigint"}
    melted = _melt(wide, ["snapshot_date", "total"], "column", DIRTY_COLUMNS, fields)
    return melted.select("snapshot_date", "column", F.col("total").cast("bigint").alias("total"), *fields)


def payment_behaviour_mix(silver_financials: DataFrame) -> DataFrame:
    """Per month and spending class: rows, distinct customers, rows from unclassifiable text, share of month."""
    per_customer = silver_financials.groupBy("snapshot_date", "Payment_Behaviour_Category", "Customer_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(fin.is_classified_behaviour(F.col("Payment_Behaviour")), 0).otherwise(1)).alias("from_junk"),
    )
    per_class = per_customer.groupBy("snapshot_date", "Payment_Behaviour_Category").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("Customer_ID").alias("customers"),
        F.sum("from_junk").cast("bigint").alias("from_junk"),
    )
    month_rows = F.sum("rows").over(Window.partitionBy("snapshot_date"))
    return per_class.select(
        "snapshot_date", "Payment_Behaviour_Category", "rows", "customers", "from_junk",
        (F.col("rows") / month_rows).alias("share"),
    )


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per month and column: rows, NULL values and their share. NaN is a value, not a NULL."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"nulls__{c}") for c in columns]
    wide = df.groupBy("snapshot_date").agg(*aggs)
    melted = _melt(wide, ["snapshot_date", "rows"], "column", columns, {"nulls": "bigint"})
    return melted.select(
        "snapshot_date", "column", F.col("rows").cast("bigint").alias("rows"), "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def occupation_unmapped_values(silver_attributes: DataFrame) -> DataFrame:
    """Occupation texts classed as Other, with rows, distinct customers and the near-miss title."""
    other = silver_attributes.where(F.col("Occupation_Category") == "Other")
    per_customer = other.groupBy("Occupation", "Customer_ID").agg(F.count(F.lit(1)).alias("rows"))
    per_text = per_customer.groupBy("Occupation").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("Customer_ID").alias("customers")
    )
    return per_text.select("Occupation", "rows", "customers", near_title(F.col("Occupation")).alias("near_title"))


def customer_feed_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per customer and month: which feeds hold it, and whether all of them do.

    Each feed is first reduced to its distinct keys (map-side), then the four key
    sets are combined with one grouping.
    """
    parts = None
    for name, df in feeds.items():
        keys = (
            df.where(F.col("Customer_ID").isNotNull())
            .select("Customer_ID", "snapshot_date")
            .distinct()
            .withColumn("feed", F.lit(name))
        )
        parts = keys if parts is None else parts.unionByName(keys)
    flags = {name: F.max(F.col("feed") == name).alias(f"in_{name}") for name in feeds}
    grouped = parts.groupBy("Customer_ID", "snapshot_date").agg(*flags.values())
    complete = None
    for name in feeds:
        complete = F.col(f"in_{name}") if complete is None else complete & F.col(f"in_{name}")
    return grouped.withColumn("complete", complete)


def feed_join_loss(
    clickstream: DataFrame, attributes: DataFrame, financials: DataFrame, loans: DataFrame, months: DataFrame
) -> DataFrame:
    """Per month: rows of each input and row counts after each inner join of the feature store.

    Rows multiply per key, so the joins' sizes follow from how many rows each input has of
    a key. All inputs are counted in one grouping, and nothing is joined. Loans join as their
    rollup, which has one row for each key of the ledger rows given here.
    """
    inputs = {"clickstream_rows": clickstream, "attributes_rows": attributes, "financials_rows": financials, "rollup_rows": loans}
    key = ["Customer_ID", "snapshot_date"]
    marked = [df.select(*key, *[F.lit(int(name == own)).alias(name) for name in inputs]) for own, df in inputs.items()]
    per_key = reduce(DataFrame.unionByName, marked).groupBy(*key).agg(
        *[(F.max if name == "rollup_rows" else F.sum)(name).cast("bigint").alias(name) for name in inputs]
    )

    # Null keys match nothing.
    joined = F.when(F.col("Customer_ID").isNotNull(), F.col("clickstream_rows"))
    sizes = {name: F.sum(name) for name in inputs}
    for after, name in (("after_attributes", "attributes_rows"), ("after_financials", "financials_rows"), ("after_rollup", "rollup_rows")):
        joined = joined * F.col(name)
        sizes[after] = F.sum(joined)
    per_month = per_key.groupBy("snapshot_date").agg(*[size.alias(name) for name, size in sizes.items()])
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in sizes]
    return months.join(per_month, "snapshot_date", "left").select("snapshot_date", *counts)


def approx_distinct_customers(feed: DataFrame, feed_name: str, lg_entries: int = 12) -> DataFrame:
    """Per month: exact rows and an estimate of distinct customer keys.

    A theta sketch per month: exact while the month has fewer distinct keys than
    its nominal entries (4096 by default), about 1.6% relative error beyond.
    Sketches are merged map-side, so each task sends one small sketch per month. They
    skip empty text, so every key enters with a sign before it.
    """
    agg = feed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "Customer_ID"), lg_entries)).alias("distinct_customers"),
    )
    return agg.select(
        F.lit(feed_name).alias("feed"), "snapshot_date", "rows", F.col("distinct_customers").cast("bigint")
    )


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """Per month: exact count of non-null values and approximate quantiles, one row per probability.

    Spark's percentile sketch guarantees a rank error of at most n / accuracy
    and returns values that occur in the input.
    """
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probabilities, accuracy).alias("values"),
    )
    entries = [F.struct(F.lit(float(q)).alias("q"), F.col("values")[i].alias("value")) for i, q in enumerate(probabilities)]
    return agg.select("snapshot_date", F.inline(F.array(*entries)), "n")


def numeric_columns(df: DataFrame, exclude: set[str] = frozenset()) -> list[str]:
    """Integer and floating columns of `df`, in byte order of their names."""
    kinds = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return sorted(
        (f.name for f in df.schema.fields if f.dataType.simpleString() in kinds and f.name not in exclude),
        key=lambda n: n.encode("utf-8"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of `columns` over the rows where both are non-null.

    One pass over the data: each task turns its rows into a matrix and adds up,
    for every pair at once, the pairwise-complete count, sums, sums of squares
    and cross products (a few matrix products in numpy), plus each column's
    range over the rows where the other is present. Values are centred on the
    column means first (one small aggregate), which keeps the sums well
    conditioned. Partial sums, one row per pair and task, are added by pair.
    The correlation is NULL with fewer than two rows or when either column is
    constant over them.
    """
    names = sorted(columns, key=lambda n: n.encode("utf-8"))
    k = len(names)
    values = df.select([F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(names)])
    means = values.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shift = np.array([means[i] if means[i] is not None else 0.0 for i in range(k)])
    upper_a, upper_b = np.triu_indices(k, 1)

    def partial_sums(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf.to_numpy(dtype="float64") - shift
            present = ~np.isnan(v)
            z = np.where(present, v, 0.0)
            m = present.astype("float64")
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for b in range(k):
                rows = v[present[:, b]]
                if len(rows):
                    lo[:, b] = np.fmin.reduce(rows, axis=0, initial=np.inf)
                    hi[:, b] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
            part = [m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z, lo, hi]
            if acc is None:
                acc = part
            else:
                acc = [x + y for x, y in zip(acc[:4], part[:4])] + [np.fmin(acc[4], lo), np.fmax(acc[5], hi)]
        if acc is None:
            return
        n, s_xm, s_xxm, s_xy, lo, hi = acc
        a, b = upper_a, upper_b
        yield pd.DataFrame(
            {
                "a": a.astype("int32"),
                "b": b.astype("int32"),
                "n": n[a, b],
                "sa": s_xm[a, b],
                "sb": s_xm[b, a],
                "saa": s_xxm[a, b],
                "sbb": s_xxm[b, a],
                "sab": s_xy[a, b],
                "lo_a": lo[a, b],
                "hi_a": hi[a, b],
                "lo_b": lo[b, a],
                "hi_b": hi[b, a],
            }
        )

    schema = (
        "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double, "
        "lo_a double, hi_a double, lo_b double, hi_b double"
    )
    sums = (
        values.mapInPandas(partial_sums, schema)
        .groupBy("a", "b")
        .agg(
            *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]],
            F.min("lo_a").alias("lo_a"),
            F.max("hi_a").alias("hi_a"),
            F.min("lo_b").alias("lo_b"),
            F.max("hi_b").alias("hi_b"),
        )
    )
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varies = (F.col("hi_a") > F.col("lo_a")) & (F.col("hi_b") > F.col("lo_b")) & (var_a > 0) & (var_b > 0)
    corr = F.least(F.greatest(cov / F.sqrt(var_a * var_b), F.lit(-1.0)), F.lit(1.0))
    name = F.array(*[F.lit(c) for c in names])
    return sums.select(
        name[F.col("a")].alias("feature_a"),
        name[F.col("b")].alias("feature_b"),
        n.cast("bigint").alias("n"),
        F.when((n >= 2) & varies, corr).alias("corr"),
    )
