"""Exact de-duplication by merging sorted runs of digests in a tree.

Each input partition forms one run of digests. In every round `fan_in`
neighbouring runs exchange their rows by digest and merge into one, keeping per
digest only the best identifier and the number of rows behind it. After
log(runs) rounds one run is left, which knows every group of copies. The answer
then goes back down the same tree, from each merged run to the runs it came from.

No step gathers a group of copies in one place: a merge meets at most `fan_in`
rows of a digest, and the last step only the copies within one input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.tables import stored

KEY = ["run", "digest", "n_bytes"]


def group_copies(rows: DataFrame, keep: str = "largest", fan_in: int = 8) -> DataFrame:
    """For each row of (id, digest, n_bytes), the id that stays of its group and the group's size.

    Rows belong together when the digest and, as a check on it, the length agree.
    `keep` is "largest" or "smallest". Rows may repeat and count each time. A null
    id never stays while another id of the group exists. No rows give no rows.
    """
    best = F.max if keep == "largest" else F.min
    runs = stored(rows.select("id", "digest", "n_bytes", F.spark_partition_id().alias("run")).sortWithinPartitions("digest"), "digest-runs")
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.groupBy(*KEY).agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    levels = []
    while last > 0:
        merged = stored(merged, "digest-runs")
        levels.append(merged)
        joined_run = F.expr(f"run div {fan_in}").cast("int").alias("run")
        merged = (
            merged.select(joined_run, "digest", "n_bytes", "keep_id", "group_size")
            .groupBy(*KEY)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        last //= fan_in

    found = merged.where("group_size > 1")
    for level in reversed(levels):
        below = level.select(F.col("run").alias("lower"), F.expr(f"run div {fan_in}").cast("int").alias("run"), "digest", "n_bytes")
        found = below.join(found, KEY).select(F.col("lower").alias("run"), "digest", "n_bytes", "keep_id", "group_size")
    return runs.join(found, KEY, "left").select(
        "id",
        "digest",
        "n_bytes",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 8) -> DataFrame:
    """One row per document of (doc_id, text): the document that stays of its equal texts, and whether it is this one.

    Texts are equal when identical, without any normalisation; null counts as
    empty. Rows that repeat one doc_id count as copies of each other and are all
    marked `kept` when that id stays.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))
    return group_copies(rows, keep, fan_in).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


#: The same result as DuckDB SQL over `documents`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
