"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, and a table per segment finds all codes with a
given value there. Two codes within distance d agree in some segment up to d // segments
bits. A search therefore looks up each segment's value, then all values one bit away,
then two, and stops as soon as the distance of its k-th neighbour is covered.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import stored

SEGMENT = 16
#: Distinct codes indexed in one task, and queries that meet them there.
INDEX_CODES, QUERY_CODES = 1 << 16, 1 << 11


@functools.lru_cache(maxsize=None)
def _flips(bits: int) -> np.ndarray:
    """All changes of exactly `bits` bits of a segment."""
    values = np.arange(1 << SEGMENT, dtype=np.uint16)
    return values[np.bitwise_count(values) == bits]


class CodeIndex:
    """Codes of equal length, an even number of bytes each, with a table per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments = codes.view(np.uint16)
        self.tables = []
        for s in range(segments.shape[1]):
            order = np.argsort(segments[:, s], kind="stable")
            self.tables.append((order, np.searchsorted(segments[order, s], np.arange((1 << SEGMENT) + 1))))

    def search(self, code: np.ndarray, enough) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the codes met until `enough(positions, distances, covered)` holds."""
        met = np.zeros(len(self.codes), bool)
        positions, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(SEGMENT + 1):
            for (order, starts), value in zip(self.tables, code.view(np.uint16)):
                values = (value ^ _flips(radius)).astype(np.int64)
                first, sizes = starts[values], starts[values + 1] - starts[values]
                first, sizes = first[sizes > 0], sizes[sizes > 0]
                at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                new = order[at]
                new = new[~met[new]]
                met[new] = True
                positions = np.concatenate([positions, new])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)])
            if len(positions) == len(self.codes) or enough(positions, distances, len(self.tables) * (radius + 1) - 1):
                break
        return positions, distances


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(id, code) of (id, vector): one bit per component, set where it is above zero.

    Rows without a vector or an id are left out. Missing components, as in shorter vectors,
    give 0. Codes are padded to whole segments.
    """
    vectors = vectors.where("vector IS NOT NULL AND id IS NOT NULL")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-size // SEGMENT) * SEGMENT

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), width), bool)
            for row, vector in zip(bits, batch["vector"]):
                row[: len(vector)] = np.asarray(vector, float) > 0
            yield pd.DataFrame({"id": batch["id"], "code": [c.tobytes() for c in np.packbits(bits, axis=1)]})

    return vectors.mapInPandas(code, f"id {vectors.schema['id'].dataType.simpleString()}, code binary")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest rows of `index` (id, code) for each of `queries` (id, code), by Hamming distance and then id.

    Returns query_id, rank (from 1), neighbour_id and distance. A row is not its own
    neighbour; fewer rows than `k` give them all. Equal codes are one entry, which
    keeps its k + 1 smallest ids: no more can be among the nearest. Repeated ids are one
    row each.
    """
    index, queries = (t.where("id IS NOT NULL") for t in (index, queries))
    smallest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = index.distinct().withColumn("place", smallest).where(F.col("place") <= k + 1)
    index = stored(index.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    queries = stored(queries.distinct(), "query-codes")
    shelves, rounds = (max(1, math.ceil(t.count() / most)) for t, most in ((index, INDEX_CODES), (queries, QUERY_CODES)))

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = index.withColumn("shelf", F.pmod(F.xxhash64("code"), F.lit(shelves)).cast("int")).withColumn("round", everywhere(rounds))
    queries = queries.withColumn("round", F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int")).withColumn("shelf", everywhere(shelves))

    def search(codes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(codes) and len(asked):
            table = CodeIndex(np.stack([np.frombuffer(c, np.uint8) for c in codes["code"]]))
            ids, held = codes["ids"].to_list(), codes["ids"].map(len).to_numpy()
            for own, code in zip(asked["id"], asked["code"]):

                def enough(positions, distances, covered):
                    return held[positions[distances <= covered]].sum() > k  # one of them may be the query itself

                positions, distances = table.search(np.frombuffer(code, np.uint8), enough)
                order = np.argsort(distances, kind="stable")
                total = np.cumsum(held[positions[order]])
                last = distances[order][min(int(np.searchsorted(total, k + 1)), len(order) - 1)]
                near = [(int(d), i) for p, d in zip(positions, distances) if d <= last for i in ids[p] if i != own]
                rows += [(own, i, d) for d, i in sorted(near)[:k]]
        return pd.DataFrame(rows, columns=["query_id", "neighbour_id", "distance"])

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    found = index.groupBy("shelf", "round").cogroup(queries.groupBy("shelf", "round"))
    found = found.applyInPandas(search, f"query_id {id_type}, neighbour_id {id_type}, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
