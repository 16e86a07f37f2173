"""Ranking rows of any number by a distributed radix sort.

The sort goes over the digits of a composite key, the least significant first. Each
pass is a stable counting sort: rows lie in blocks by their present position, every
block counts its digits, and running totals over digits and blocks tell where
each block's rows of a digit go. No task holds more than one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import stored

#: Bits of a digit.
DIGIT = 11
#: Rows that one task sorts at once.
BLOCK = 500_000


def _unsigned(name: str, low: int | None, high: int | None) -> tuple[Column, int]:
    """The column as a number that sorts alike bit by bit, and how many bits it takes."""
    if low is None or high - low < 2**63:
        low = low or 0
        return F.col(name) - F.lit(low), (high or 0) - low
    return F.col(name).bitwiseXOR(F.lit(-(2**63))), 2**64 - 1


def _numbered(rows: DataFrame, block: int) -> DataFrame:
    """Rows with a position from 0: those of each partition follow those of the partition before."""
    rows = stored(rows.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "sort-input")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, whatever the number of rows.
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    sizes = sizes.select("_part", "_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_at") - F.col("_first")
    return rows.join(F.broadcast(sizes), "_part").withColumn("_position", position).drop("_part", "_at", "_first", "_before")


def _placed(block: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """One block's rows with their next positions: those of a digit follow each other from where the digit starts."""
    block = block.sort_values("_position", ignore_index=True)
    digit = block["_digit"].to_numpy()
    order = np.argsort(digit.astype("uint16"), kind="stable")
    n = np.bincount(digit, minlength=1 << DIGIT)
    first = np.zeros(1 << DIGIT, "int64")
    first[starts["_value"].to_numpy()] = starts["_start"].to_numpy()
    within = np.arange(len(order)) - np.repeat(np.cumsum(n) - n, n)
    position = np.empty(len(order), "int64")
    position[order] = first[digit[order]] + within
    return block.assign(_position=position).drop(columns=["_digit", "_block"])


def with_rank(rows: DataFrame, by: list[tuple[str, bool]], block: int = BLOCK) -> DataFrame:
    """`rows` with `rank` 1, 2, 3... in the order of the columns `by`, each with whether it descends.

    These columns are of type long and never null. Rows that agree in all of them get
    different ranks in any order. No rows give no rows. Names that begin with an
    underscore are reserved for the sort.
    """
    limits = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c, _ in by for f in (F.min, F.max)]).first()
    rows = stored(_numbered(rows, block), "sorted")
    for name, descends in reversed(by):
        key, largest = _unsigned(name, limits[f"min_{name}"], limits[f"max_{name}"])
        for shift in range(0, largest.bit_length(), DIGIT):
            digit = F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT) - 1).cast("int")
            digit = (1 << DIGIT) - 1 - digit if descends else digit
            rows = stored(_pass(rows, digit, block), "sorted")
    return rows.withColumn("rank", F.col("_position") + 1).drop("_position")


def _pass(rows: DataFrame, digit: Column, block: int) -> DataFrame:
    schema = rows.schema
    rows = rows.withColumns({"_digit": digit, "_block": F.expr(f"_position div {block}")})
    counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("n"))
    # Offsets of digits are a few thousand rows; within a digit, blocks follow each other.
    totals = counts.groupBy("_digit").agg(F.sum("n").alias("total"))
    up_to = Window.orderBy("_digit")
    totals = totals.select("_digit", (F.sum("total").over(up_to) - F.col("total")).alias("_offset"))
    earlier = F.sum("n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("n")
    starts = counts.withColumn("_earlier", earlier).join(F.broadcast(totals), "_digit")
    starts = starts.select(F.col("_block").alias("_to"), F.col("_digit").alias("_value"), (F.col("_offset") + F.col("_earlier")).alias("_start"))
    return rows.groupBy("_block").cogroup(starts.groupBy("_to")).applyInPandas(_placed, schema)
