"""Packing tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, which is what attention within each document costs). Pieces are
placed longest first. Each goes into the open sequence that has room in every
dimension and scores best, by the least weighted norm of what stays free or by the
largest weighted dot product of need and room.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm import bpe
from creditmart.llm.tables import stored, unwrapped, wrapped

#: Pieces placed together in one task. Each such group leaves about one sequence partly filled.
GROUP_PIECES = 4096

PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each document of (doc_id, text) and an end id, cut into pieces of at most `max_tokens`.

    Returns doc_id, piece (from 0), start (ids of the document before it), length
    and ids_crc32, the checksum of its ids as little-endian 32-bit numbers. Null text
    counts as empty and gives the end id alone.
    """
    content, end = bpe.vocabulary(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = bpe.words_of(content)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(words.ids_of(text or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids travel as text, as pandas would turn whole numbers beside a null into floating-point ones.
    cut_docs = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)
    return cut_docs.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit(
    lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float] = (1.0, 1.0, 1.0), score: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there. `capacity` holds tokens, documents and attention cost."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / np.array(capacity, float)
    if (needs > 1 + 1e-9).any():
        raise ValueError("a piece exceeds the capacity of a sequence")
    room, ids = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    least = needs.min(axis=0) if len(needs) else 0
    n_open = n_all = 0
    for i in np.argsort(-lengths, kind="stable"):
        free = room[:n_open] - needs[i]
        fits = (free > -1e-9).all(axis=1)
        if fits.any():
            points = -(weights * free**2).sum(axis=1) if score == "norm" else (weights * needs[i] * room[:n_open]).sum(axis=1)
            at = int(np.argmax(np.where(fits, points, -np.inf)))
            room[at] = free[at]
        else:
            at, n_open = n_open, n_open + 1
            room[at], ids[at], n_all = 1 - needs[i], n_all, n_all + 1
        s = sequence[i] = ids[at]
        offset[i] = used[s]
        used[s] += lengths[i]
        if (room[at] < least - 1e-9).any():  # full: the last open one takes its place
            n_open -= 1
            room[at], ids[at] = room[n_open], ids[n_open]
    return sequence, offset


def pack(
    pieces: DataFrame,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    score: str = "norm",
) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with the sequence_id and offset of each piece.

    No sequence exceeds `max_tokens`, `max_documents` or `max_attention`; by default
    the last two are as high as `max_tokens` allows. Offsets have no gaps. Pieces are
    dealt by hash into groups of about `GROUP_PIECES`, packed one by one. Repeated
    rows are packed each; no rows give no sequences. Other columns stay, but columns
    named `sequence_id` or `offset` are replaced.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(wrapped(pieces, ordinal=F.monotonically_increasing_id(), length=F.col("length")), "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ordinal"], ascending=[False, True], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, weights, score)
        return rows[["ordinal"]].assign(sequence_id=(rows["part"].to_numpy(np.int64) << 32) + sequence, offset=offset)

    part = F.pmod(F.xxhash64("ordinal"), F.lit(groups)).alias("part")
    placed = pieces.select("ordinal", "length", part).groupBy("part").applyInPandas(place, "ordinal long, sequence_id long, offset long")
    return pieces.join(placed, "ordinal").select(*unwrapped(names), "sequence_id", "offset")
