"""Mixing sources to target weights: every source gives as many words as its weight asks for.

A source repeats whole as often as its target allows. What then remains of its
budget is filled by choosing documents by their exact length: an even share of
every length first, then a bounded knapsack over the remaining lengths, solved by
dynamic programming. Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import WORD, stored, unwrapped, wrapped

#: Remaining budget, in words, below which the knapsack takes over from taking one more document of each length.
KNAPSACK_WORDS = 1 << 16
#: Parts into which documents of one source and length are dealt by their hash, so that none is ranked as a whole.
PARTS = 4096


def n_words(text: str = "text"):
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words each source should give, from (source, source_size, weight): its share of all words by weight.

    No target exceeds `max_repeats` times its source; the excess is shared again
    among the others by weight. Sources fill up in the order of room per weight, so
    a source is full exactly when its even share of what is left exceeds its room.
    Adds `target`. The table has one row per source.
    """
    room = F.col("source_size") * max_repeats
    fill = Window.orderBy(room / F.col("weight"), "source")
    before = F.coalesce(F.sum(room).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (total - before) / weight_left
    full = sources.withColumn("full", level * F.col("weight") >= room).withColumn("level", level)
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return full.withColumn("target", F.when(F.col("full"), room).otherwise(open_level * F.col("weight")).cast("double")).drop("full", "level")


def weights_in_turn(sizes: DataFrame, turn: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, weight) of a table of (source, size): sources by code point, null last, weigh `turn` in turn."""
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return each.withColumn("weight", F.array(*map(F.lit, turn))[place % len(turn)])


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take, at most `counts`, so that their words come closest to `budget`.

    An even share of every length comes first. Where the knapsack can't meet the rest
    exactly, it gets back up to `KNAPSACK_WORDS` of that share to choose anew.
    """
    total = int((lengths * counts).sum())
    best = np.zeros(len(lengths), np.int64)
    if total == 0 or budget <= 0:
        return best
    for given_back in (0, KNAPSACK_WORDS):
        share = min(1.0, max(0.0, budget - given_back) / total)
        taken = _fill(lengths, counts, budget, np.floor(counts * share).astype(np.int64))
        if abs((taken * lengths).sum() - budget) < abs((best * lengths).sum() - budget):
            best = taken
        if abs((best * lengths).sum() - budget) <= 0.5:
            break
    return best


def _fill(lengths: np.ndarray, counts: np.ndarray, budget: float, taken: np.ndarray) -> np.ndarray:
    """`taken` with more documents, whose words come closest to what is left of the budget."""
    left = budget - int((lengths * taken).sum())
    longest_first = np.argsort(-lengths, kind="stable")
    before = None
    while left > KNAPSACK_WORDS and left != before:
        before = left
        for i in longest_first:
            if left > KNAPSACK_WORDS and 0 < lengths[i] <= left and taken[i] < counts[i]:
                taken[i] += 1
                left -= int(lengths[i])
    spare = np.flatnonzero((lengths > 0) & (taken < counts))
    if not len(spare):
        return taken
    if left > KNAPSACK_WORDS:  # all that is left is longer than the rest of the budget
        shortest = spare[np.argmin(lengths[spare])]
        taken[shortest] += abs(int(lengths[shortest]) - left) < left
        return taken

    # reached[w] tells the item that first made a sum of w words. Past twice the budget, taking nothing is closer.
    size = int(2 * left) + 1
    reached = np.full(size, -1, np.int64)
    reached[0] = 0
    items: list[tuple[int, int]] = []
    goal = int(round(left))
    for i in spare:
        copies, chunk = int(min(counts[i] - taken[i], size // lengths[i])), 1
        while copies > 0 and reached[min(goal, size - 1)] < 0:
            chunk = min(chunk, copies)
            words = int(lengths[i]) * chunk
            if words < size:
                reached[np.flatnonzero((reached[:-words] >= 0) & (reached[words:] < 0)) + words] = len(items)
                items.append((i, chunk))
            copies, chunk = copies - chunk, chunk * 2
    sums = np.flatnonzero(reached >= 0)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, chunk = items[reached[at]]
        taken[i] += chunk
        at -= int(lengths[i]) * chunk
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    whole, size, target = 0, int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    if size:
        whole = int(target // size)
    fitted = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), target - whole * size)
    return rows[["key", "size", "source_size", "target"]].assign(whole=whole, take=fitted)


def mix(docs: DataFrame, weighted: DataFrame, seed: int = 0, max_repeats: int = 3) -> DataFrame:
    """`docs`, which has doc_id, source and size (words), with how many `copies` of each document the mix takes.

    `weighted` has a row (source, source_size, weight) for each source. Adds (or
    replaces) source_size, target and copies, 0 to `max_repeats`. The choice depends
    on `seed`, doc_id and size alone, so a re-run agrees. A null source is a source
    of its own. Documents without words are taken as often as their source repeats
    whole. Rows that repeat are chosen one by one.

    A source's lengths are fitted in one task: as different lengths add up, a source
    of w words has at most sqrt(2w) of them.
    """
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    part = F.pmod(order, F.lit(PARTS))
    parts = docs.groupBy(key.alias("key"), "size", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    parts = stored(parts, "mix-lengths")

    goals = targets(weighted, max_repeats).select(key.alias("key"), "source_size", "target")
    lengths = parts.groupBy("key", "size").agg(F.sum("n").alias("n")).join(goals, "key")
    fitted = lengths.groupBy("key").applyInPandas(
        _fit_source, "key string, size long, source_size long, target double, whole long, take long"
    )
    before = F.sum("n").over(Window.partitionBy("key", "size").orderBy("part")) - F.col("n")
    shares = parts.withColumn("before", before).join(fitted, ["key", "size"])
    shares = shares.select("key", "size", "part", "source_size", "target", "whole", (F.col("take") - F.col("before")).alias("take"))

    names = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    docs = wrapped(docs, key=key, size=F.col("size"), part=part, order=order, id=F.col("doc_id"))
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("order", "id"))
    return (
        docs.join(shares, ["key", "size", "part"])
        .withColumn("place", place)
        .select(*unwrapped(names), "source_size", "target", (F.col("whole") + (F.col("place") <= F.col("take")).cast("long")).alias("copies"))
    )
