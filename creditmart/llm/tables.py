"""Helpers that the corpus operators share: tables between steps, and rows put back together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.sources import lake

#: A word is a run of characters other than the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks. Such tables stay in the shared folder,
    whose owner expires them.
    """
    path = lake.fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wrapped(docs: DataFrame, **keys: Column) -> DataFrame:
    """All columns of `docs` in one column `doc`, beside working columns that can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[v.alias(k) for k, v in keys.items()])


def unwrapped(names: list[str], **changed: Column) -> list[Column]:
    """The columns held in `doc` under their own names, some of them replaced."""
    return [changed.get(c, F.col("doc").getField(c)).alias(c) for c in names]


def joined_by_key(rows: DataFrame, keys: DataFrame, name: str, n_frequent: int = 10_000) -> DataFrame:
    """Inner join of `rows` with `keys`, which holds one row per key and in `n` how many of `rows` have it.

    Keys with more than one in `n_frequent` of these rows are at most so many, so
    they are sent to every task, and no task gets all rows of a frequent key.
    The other keys are joined as usual. `n` is not returned.
    """
    keys = stored(keys, "join-keys")
    frequent = (keys.agg(F.sum("n")).first()[0] or 0) / n_frequent
    others = keys.where(F.col("n") <= frequent).drop("n")
    keys = F.broadcast(keys.where(F.col("n") > frequent).drop("n"))
    return rows.join(keys, name).unionByName(rows.join(keys, name, "left_anti").join(others, name))


def pieces(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with about `size` bytes in column `text`, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype="int64")
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end
