"""Judging page captures by the URL lists in force when they were fetched.

A list changes over time: a host is listed, taken off, perhaps listed again. Its dated
entries become validity intervals. Each capture is then joined as of its fetch time with
the intervals of its host and of every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import stored, unwrapped, wrapped

#: List intervals sent to every executor at most; a longer list is joined by a shuffle.
MAX_SENT = 500_000


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or a final dot; empty where there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|$)", 1))


def validity(entries: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_to) of dated entries (domain, category, listed, changed_at).

    `valid_to` is null while an entry is in force. Of entries of one domain, category and
    time, a listing counts. Entries with a null domain or time are void.
    """
    entries = entries.where("domain IS NOT NULL AND changed_at IS NOT NULL").withColumn("category", F.coalesce("category", F.lit("")))
    entries = entries.groupBy(F.lower("domain").alias("domain"), "category", "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("domain", "category").orderBy("changed_at"))
    return entries.withColumn("valid_to", later).where("listed").select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, ...) with `blocked` and the entry that blocks: listed_domain, category, listed_from.

    An entry covers its domain and all hosts below it, from its listing up to, not
    including, the time it is taken off. The most specific domain is named, then the
    last listing. A capture without a host or fetch time is not blocked. Columns of
    the added names are replaced; repeated rows are judged each.
    """
    added = ("blocked", "listed_domain", "category", "listed_from")
    names = [c for c in captures.columns if c not in added]
    rows = stored(wrapped(captures, row=F.monotonically_increasing_id(), host=host(F.col("url")), at=F.col("fetched_at")), "captures")

    intervals = stored(validity(entries), "list-intervals")
    intervals = F.broadcast(intervals) if intervals.count() <= MAX_SENT else intervals
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.where("host <> ''").select("row", "at", F.explode(domains).alias("domain"))
    active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    best = F.max(F.struct(F.length("domain").alias("size"), "valid_from", "category", "domain")).alias("entry")
    blocked = asked.join(intervals, "domain").where(active).groupBy("row").agg(best)
    return rows.join(blocked, "row", "left").select(
        *unwrapped(names),
        F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("listed_domain"),
        F.col("entry.category").alias("category"),
        F.col("entry.valid_from").alias("listed_from"),
    )
