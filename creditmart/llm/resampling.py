"""Choosing documents that resemble a target, by importance resampling of hashed word runs.

Runs of one to three words fall into buckets by their CRC-32. A bucket's gain is the log
ratio of its share in the target to its share in the corpus, and a document's weight
is the sum of its gains. Random numbers of the Gumbel distribution are added, so that the
highest scores are a sample without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm import radix_sort
from creditmart.llm.tables import pieces, stored

BUCKETS = 10_000
#: Bytes of text whose words are held as objects at a time.
PIECE = 1 << 20

#: Letters, digits and bytes above 127 are kept, A to Z as lower case; all others part words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _crc_tables() -> np.ndarray:
    """For each power of two n, what n further zero bytes do to a checksum, as a table per byte of it."""
    tables = np.zeros((32, 4, 256), "uint32")
    for byte in range(4):
        for value in range(256):
            start = value << (8 * byte)
            # The part of the checksum that depends on what came before, without that of the zero byte itself.
            tables[0, byte, value] = zlib.crc32(b"\0", start) ^ zlib.crc32(b"\0", 0)
    for k in range(1, 32):
        tables[k] = _apply(tables[k - 1], tables[k - 1])
    return tables


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_ZEROS = _crc_tables()


def _followed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of joined strings from those of their parts and the second part's length."""
    first = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((length >> k) & 1)
        first[chosen] = _apply(_ZEROS[k], first[chosen])
    return first ^ second


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Checksums and lengths of a text's words."""
    data = (text or "").encode().translate(_WORD_BYTES)
    crcs, lengths, at = [np.zeros(0, "uint32")], [np.zeros(0, "int64")], 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        crcs.append(np.fromiter(map(zlib.crc32, words), "uint32", len(words)))
        lengths.append(np.fromiter(map(len, words), "int64", len(words)))
        at = end
    return np.concatenate(crcs), np.concatenate(lengths)


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three words, the text that each belongs to, and the words of each text."""
    found = [_words(t) for t in texts]
    n_words = np.array([len(crc) for crc, _ in found], "int64")
    crc, length = (np.concatenate(x) if found else np.zeros(0, "int64") for x in (list(zip(*found)) or [(), ()]))
    owner = np.repeat(np.arange(len(texts)), n_words)
    spaced = _followed(np.full(len(crc), zlib.crc32(b" "), "uint32"), crc, length)
    runs, owners, run = [crc], [owner], crc
    for n in (1, 2):
        run = _followed(run[:-1], spaced[n:], length[n:] + 1)
        whole = owner[n:] == owner[:-n]
        runs.append(run[whole])
        owners.append(owner[n:][whole])
    return np.concatenate(runs) % BUCKETS, np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of a column `text` fall into each bucket. At most one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "int64")
        for batch in batches:
            for piece in pieces(batch):
                total += np.bincount(_buckets(piece["text"].to_pylist())[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, "int64")
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype("int64")


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per document of (doc_id, text): the number of its words and word runs, and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                bucket, owner, n_words = _buckets(piece["text"].to_pylist())
                n_features = np.bincount(owner, minlength=len(n_words))
                # Sums of whole numbers below 2**53 are exact.
                weight = np.bincount(owner, gain[bucket], minlength=len(n_words)).astype("int64")
                columns = [piece["doc_id"], pa.array(n_words), pa.array(n_features.astype("int64")), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """All documents of (doc_id, text) with their score; those drawn to resemble the texts of `target` have a `rank`.

    Of the documents with `min_words` words or more, `percent` percent are drawn, rounded down:
    those with the highest scores, ties to the smaller doc_id. Null texts have no words and
    weigh 0. `doc_id` is a whole number; a row without one has no score and is never
    drawn. Repeated rows are drawn each for itself. No documents give no rows; an empty
    target makes rare word runs weigh most. Returns doc_id, n_words, n_features, weight, score and rank.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn_from + 0.5) / 4294967296.0)))
    scored = stored(weighted(docs, gain).withColumn("score", F.col("weight") + noise), "resampling-scores")

    candidate = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    candidates = scored.where(candidate).withColumn("doc_id", F.col("doc_id").cast("long"))
    ranked = radix_sort.with_rank(candidates, [("score", True), ("doc_id", False)])
    n_drawn = candidates.count() * percent // 100
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")
    names = ["n_words", "n_features", "weight", "score"]
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return ranked.select(doc_id, *names, rank).unionByName(scored.where(~candidate).select("doc_id", *names, F.lit(None).cast("long").alias("rank")))
