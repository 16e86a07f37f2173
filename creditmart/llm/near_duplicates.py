"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two similar sets share rare shingles. Each document therefore lists only a prefix of
its shingles, rarest first, and is compared with documents that list the same ones. A
prefix that is l - 1 shingles longer than the shortest valid one lets the join demand l
shared shingles before it compares two whole sets. Each document picks its l, up to
`MAX_MATCHES`, by the candidates it expects. How common a shingle is comes from a table
of `1 << SKETCH_BITS` counters over all documents; it only orders the shingles, so the
result is exact whatever its collisions.

Groups of copies are kept from making a pair of every two members. Documents with equal
sets count as one. Each document is then compared with the most ordinary one of those
that share its rare shingles, their hub, which links most groups in one step. Only
documents that are not yet in one component are joined after that. Those with one hub are
joined on the shingles in which they differ from it: most of a group shares the hub's
shingles, but few share the same changes.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.components import components
from creditmart.llm.exact_dedup import group_copies
from creditmart.llm.tables import stored

SKETCH_BITS = 21
#: Counters that travel in one row.
BLOCK = 1 << 12
MAX_MATCHES = 4
#: Comparing two sets costs about as much as reading so many entries of the lists.
COMPARE = 20
#: Pairs of identifiers sent to every executor at most; more are joined by a shuffle.
MAX_SENT = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _ODD, np.uint64))


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text in UTF-8, with A to Z in lower case."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    found, at = [], 0
    while at < len(starts):  # slices of whole words bound memory for very long texts
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SLICE, "right")))
        lengths = ends[at:to] - starts[at:to]
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        letters = raw[place + np.repeat(starts[at:to], lengths)]
        letters = letters + np.where((letters >= 65) & (letters <= 90), np.uint8(32), np.uint8(0))
        powers = _powers(1 << max(8, int(lengths.max()).bit_length()))
        found.append(_mixed(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], first)))
        at = to
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of all runs of `words` words, sorted. A shorter text is one shingle, one without words has none."""
    hashes = _word_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total * _ODD + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size and digest of its set, and per task the blocks of its counters."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, waiting, n = np.zeros(1 << SKETCH_BITS, np.uint32), [], 0

        def count() -> None:
            nonlocal n
            if waiting:
                np.add(counters, np.bincount(np.concatenate(waiting), minlength=len(counters)).astype(np.uint32), out=counters)
            waiting.clear()
            n = 0

        for batch in batches:
            sets = []
            for text in batch["text"]:
                found = shingles(text, words)
                sets.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest()))
                waiting.append(_slots(found))
                n += len(found)
                if n > 1 << 21:
                    count()
            n_shingles, digests = zip(*sets) if sets else ((), ())
            yield pd.DataFrame({"id": batch["doc_id"], "n_shingles": list(n_shingles), "digest": list(digests), "block": None})
        count()
        blocks = counters.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"id": None, "n_shingles": 0, "digest": [blocks[b].tobytes() for b in used], "block": used})

    # Ids travel as text, as pandas would turn whole numbers beside a null into floating-point ones.
    described = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(describe, "id string, n_shingles long, digest binary, block int")
    return stored(described.withColumn("id", F.col("id").cast(docs.schema["doc_id"].dataType)), "shingle-sets")


def _counters(described: DataFrame) -> np.ndarray:
    """The counters of all documents, `4 << SKETCH_BITS` bytes."""

    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for block, counts in zip(batch["block"], batch["digest"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pd.DataFrame({"block": list(sums), "counts": [np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()]})

    blocks = described.where("block IS NOT NULL").select("block", "digest").repartition("block").mapInPandas(add, "block int, counts binary").toArrow()
    counters = np.zeros((1 << SKETCH_BITS) // BLOCK * BLOCK, np.uint32).reshape(-1, BLOCK)
    for block, counts in zip(blocks["block"].to_pylist(), blocks["counts"].to_pylist()):
        counters[block] = np.frombuffer(counts, np.uint32)
    return counters.ravel()


def _rarest_first(found: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return np.lexsort((found, counters[_slots(found)]))


def prefix(found: np.ndarray, counters: np.ndarray, background: float, percent: int) -> tuple[np.ndarray, int, float]:
    """A set's rarest shingles in order, how many of them a similar set must share, and how common the whole set is."""
    common = counters[_slots(found)]
    order = _rarest_first(found, counters)
    base = len(found) - -(-percent * len(found) // 100)
    matches = np.arange(1, min(MAX_MATCHES, len(found) - base) + 1)
    expected = np.cumsum(np.maximum(common[order] - background, 0.0) + 1)[base + matches - 1]
    best = int(matches[np.argmin(expected * (1 + COMPARE / matches))])
    return found[order[: base + best]].view(np.int64), best, float(np.log2(common + 1.0).mean())


def _lists(docs: DataFrame, firsts: DataFrame, sent: Broadcast, words: int, percent: int) -> DataFrame:
    """One row per document and shingle of its prefix, for the first document of each set."""

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = sent.value
        background = float(counters.mean())
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, words)
                if len(found):
                    rows.append((doc_id, len(found), *prefix(found, counters, background, percent)))
            yield pd.DataFrame(rows, columns=["id", "n", "tokens", "matches", "common"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(prefixes, f"id {doc_id}, n long, tokens array<long>, matches int, common double")
    rows = stored(rows.join(firsts, "id", "left_semi"), "prefixes")
    return rows.select("id", "n", "matches", "common", F.posexplode("tokens").alias("position", "token"))


def _compared(docs: DataFrame, pairs: DataFrame, sent: Broadcast, words: int, percent: int) -> DataFrame:
    """`pairs` (a, b) with whether their whole sets are `similar`, the size n of a's set and the `difference` of the two.

    The difference lists the shingles that only one of them has, rarest first. It is null
    where it isn't smaller than a's set or where a doc_id has several texts.
    """
    pairs = stored(pairs.select("a", "b"), "candidate-pairs")
    sides = pairs.select("a", "b", F.posexplode(F.array("a", "b")).alias("side", "id"))
    ids = sides.select(F.col("id").alias("doc_id")).distinct()
    if pairs.count() <= MAX_SENT:
        sides, ids = F.broadcast(sides), F.broadcast(ids)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "found": [shingles(t, words).tobytes() for t in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = sent.value
        for batch in batches:
            similar, sizes, differences = [], [], []
            for sets_a, sets_b in zip(batch["sets_a"], batch["sets_b"]):
                links, difference = False, None
                for a, b in itertools.product(sets_a, sets_b):
                    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    union = len(a) + len(b) - shared
                    links |= shared > 0 and 100 * shared >= percent * union
                    if len(sets_a) == len(sets_b) == 1 and union - shared < len(a):
                        only_one = np.setxor1d(a, b, assume_unique=True)
                        difference = only_one[_rarest_first(only_one, counters)].view(np.int64)
                similar.append(links)
                sizes.append(len(a))
                differences.append(difference)
            yield batch[["a", "b"]].assign(similar=similar, n=sizes, difference=differences)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInPandas(sets, f"id {doc_id}, found binary")
    of = found.join(sides, "id").groupBy("a", "b")
    both = of.agg(*[F.collect_list(F.when(F.col("side") == side, F.col("found"))).alias(c) for side, c in enumerate(("sets_a", "sets_b"))])
    return stored(both.mapInPandas(compare, f"a {doc_id}, b {doc_id}, similar boolean, n long, difference array<long>"), "compared-pairs")


def _differing_alike(near: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents with one hub, not yet in one component, that may be similar.

    `near` has a row per document and shingle of its difference from its hub. Similar sets
    differ in at most (100 - percent) / (100 + percent) of the sum of their sizes, so two
    differences from one hub must share `need` shingles, and the rarest ones of both
    without the last need - 1 have one in common. As at most one of the two is similar to
    the hub, `need` is large enough to leave only the first 100 / (100 + percent) of the
    smaller difference.
    """
    several = near.groupBy("hub", "token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    near = near.join(several.select("hub", "token"), ["hub", "token"], "left_semi")
    a, b = (near.select("hub", "token", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "size", "position", "component")]) for side in "ab")
    a = a.where(F.col("position_a") * (100 + percent) < 100 * F.col("size_a"))
    ordered = F.struct("size_a", "id_a") < F.struct("size_b", "id_b")
    need = F.ceil(((100 + percent) * F.expr("size_a + size_b") - (100 - percent) * F.expr("n_a + n_b")) / (2 * (100 + percent)))
    within = (F.col("position_a") <= F.col("size_a") - need) & (F.col("position_b") <= F.col("size_b") - need)
    met = a.join(b, (a["hub"] == b["hub"]) & (a["token"] == b["token"]) & ordered & (F.col("component_a") != F.col("component_b")) & within)
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document of (doc_id, text): n_shingles and component_id, the smallest doc_id that links lead to.

    Documents link when their sets of `words`-word shingles have a Jaccard similarity
    of at least `percent` / 100. A to Z are read in lower case. A text with fewer words
    is one shingle; one without words, or null, has none and links with nothing, and so
    does a null doc_id. Rows that repeat a doc_id are one document, which has the links
    of all its texts.
    """
    described = _described(docs, words)
    sent = docs.sparkSession.sparkContext.broadcast(_counters(described))
    sets = described.where("block IS NULL").select("id", "digest", F.col("n_shingles").alias("n_bytes"))
    grouped = stored(group_copies(sets, keep="smallest"), "equal-sets")
    firsts = grouped.where("n_bytes > 0 AND id = keep_id").select("id").distinct()

    lists = _lists(docs, firsts, sent, words, percent)
    # Only shingles that several documents list can lead to a link. The most common set among those is their hub.
    shared = lists.groupBy("token").agg(F.count(F.lit(1)).alias("docs"), F.max_by("id", "common").alias("hub")).where("docs > 1")
    lists = stored(lists.drop("common").join(shared.drop("docs"), "token"), "shared-shingles")
    hubs = lists.where("id <> hub").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("shared"), F.first("matches").alias("matches"))
    nearest = hubs.where("shared >= matches").groupBy("id").agg(F.max_by("hub", "shared").alias("hub"))
    to_hub = _compared(docs, nearest.select(F.col("id").alias("a"), F.col("hub").alias("b")), sent, words, percent)
    links = to_hub.where("similar").select("a", "b")

    tied = components(links).withColumnRenamed("node", "id")
    close = to_hub.where("difference IS NOT NULL").withColumnsRenamed({"a": "id", "b": "hub"}).join(tied, "id", "left")
    near = close.select("id", "hub", "n", F.coalesce("component", "id").alias("component"), F.size("difference").alias("size"), F.posexplode("difference").alias("position", "token"))
    changed_alike = _differing_alike(near, percent)

    known = close.select("id", "hub").join(tied, "id", "full")
    lists = lists.drop("hub").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lists = stored(lists, "shared-shingles")
    spread = lists.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("hub").alias("hub"), F.max("hub").alias("other_hub"), F.count_if(F.col("hub").isNull()).alias("no_hub")
    )
    open_tokens = spread.where("low <> high AND (no_hub > 0 OR hub <> other_hub)").select("token")
    lists = lists.join(open_tokens, "token", "left_semi")
    a, b = (lists.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "matches", "position", "component", "hub")]) for side in "ab")
    need = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    matches = F.least("matches_a", "matches_b")
    within = (F.col("position_a") < F.col("n_a") - need + matches) & (F.col("position_b") < F.col("n_b") - need + matches)
    sizes = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    one_hub = F.coalesce(F.col("hub_a") == F.col("hub_b"), F.lit(False))
    untied = (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & ~one_hub
    met = a.join(b, (a["token"] == b["token"]) & untied & sizes & within)
    pairs = met.groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b")).agg(F.count(F.lit(1)).alias("shared"), F.min(matches).alias("matches"))
    pairs = pairs.where("shared >= matches").select("a", "b").unionByName(changed_alike)
    more = _compared(docs, pairs, sent, words, percent).where("similar").select("a", "b")

    tied = components(links.unionByName(more)).withColumnRenamed("node", "keep_id")
    linked = grouped.join(tied, "keep_id", "left")
    component = F.when((F.col("n_bytes") > 0) & F.col("id").isNotNull(), F.coalesce("component", "keep_id")).otherwise(F.col("id"))
    return linked.select(F.col("id").alias("doc_id"), F.col("n_bytes").alias("n_shingles"), component.alias("component_id"))
