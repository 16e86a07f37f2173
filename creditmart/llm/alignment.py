"""Aligning the tokens of two tokenizers, as needed to transfer a model from one to the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
tokens since the last such place form a group, and the two last tokens are linked.

The unit of work is a fragment: what a range of bytes tells without its neighbours. It
holds the tokens up to the first common end, the closed groups after that, and the
tokens after the last common end. Joining fragments is associative, so a very long text
is cut into ranges that different tasks encode, and its fragments are joined in a tree.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm import bpe
from creditmart.llm.tables import pieces, stored

#: Characters of a text that one task encodes at once; longer texts are cut.
RANGE = 1 << 16
#: Fragments joined by one step of the tree.
FAN_IN = 8
#: A link is stored as one number: the first tokenizer's id times this, plus the second's.
SECOND = 1 << 32

#: How byte-level tokenizers cut a text before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stops of Chinese and Japanese, which part sentences where no spaces do.
STOPS = "。，、！？：；"

#: Places that no token of either tokenizer crosses, and at which the text can be cut without other tokens.
_CUT = re.compile(rf"(?<=\S)(?=[ \n])|(?<=\w)(?=[{STOPS}])")


@dataclass
class Fragment:
    """Tokens of a range of bytes. `head` is open to the left, `tail` to the right; each is a pair of id lists."""

    closed: bool = False
    head: tuple[list[int], list[int]] = ((), ())
    groups: list[str] = field(default_factory=list)
    links: list[int] = field(default_factory=list)
    tail: tuple[list[int], list[int]] = ((), ())


def _plus(left: tuple[list[int], list[int]], right: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    return [*left[0], *right[0]], [*left[1], *right[1]]


def _group(tokens: tuple[list[int], list[int]]) -> str:
    return "|".join(",".join(map(str, ids)) for ids in tokens)


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. An empty `Fragment()` changes nothing."""
    if not right.closed:
        if left.closed:
            return Fragment(True, left.head, left.groups, left.links, _plus(left.tail, right.head))
        return Fragment(False, _plus(left.head, right.head))
    if not left.closed:
        return Fragment(True, _plus(left.head, right.head), right.groups, right.links, right.tail)
    middle = _plus(left.tail, right.head)
    links = [*left.links, middle[0][-1] * SECOND + middle[1][-1], *right.links]
    return Fragment(True, left.head, [*left.groups, _group(middle), *right.groups], links, right.tail)


def fragment(tokens: tuple[list[int], list[int]], ends: tuple[list[int], list[int]]) -> Fragment:
    """The fragment of tokens whose ends, in bytes from any common start, are known.

    A common end closes the group before it, so the first group of a fragment is its head.
    """
    common = np.intersect1d(ends[0], ends[1], assume_unique=True)
    if not len(common):
        return Fragment(False, (list(tokens[0]), list(tokens[1])))
    cuts = [np.searchsorted(e, common, side="right").tolist() for e in ends]
    (a, b), (ca, cb) = tokens, cuts
    parts = [(a[i:j], b[k:m]) for i, j, k, m in zip([0, *ca], ca, [0, *cb], cb)]
    groups = [_group(p) for p in parts[1:]]
    links = [p[0][-1] * SECOND + p[1][-1] for p in parts[1:]]
    return Fragment(True, parts[0], groups, links, (a[ca[-1] :], b[cb[-1] :]))


def whole(part: Fragment) -> tuple[list[str], list[int]]:
    """Groups and links of a complete text, whose first group nothing precedes."""
    if not part.closed:
        return [], []
    a, b = part.head
    return [_group(part.head), *part.groups], [a[-1] * SECOND + b[-1], *part.links]


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others in turn from 256."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


def _byte_level(content: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file, without special tokens."""
    file = json.loads(content)
    vocabulary, value = file["model"]["vocab"], _byte_values()
    special = {t["content"] for t in file["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in merges]
    if merged != sorted(merged) or file["normalizer"]:
        raise ValueError("the first tokenizer must keep texts as they are and number its tokens in the order of merges")
    ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Encodes texts by a byte-level BPE tokenizer and a sentencepiece model with byte fallback."""

    def __init__(self, first: str, second: bytes):
        self.first = _byte_level(first)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(c in p[1:] for p in pieces for c in "\n" + STOPS) or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the sentencepiece model joins characters across words, so long texts can't be cut")
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.zeros(self.first.n_vocab, "int64"), np.array([len(p) for p in self.pieces], "int64")]
        for token in self.first.token_byte_values():
            self.lengths[0][self.first.encode_single_token(token)] = len(token)
        # Each id as text, with what follows it inside a group and at the end of its part of the group.
        self.names = [f"{i}{mark}" for n, marks in zip(self.lengths, (",|", ",;")) for i in range(len(n)) for mark in marks]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Per text, its numbers of tokens, its groups and its links."""
        first = [self.first.encode_ordinary(" " + t) if t else [] for t in texts]
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text and b"".join(map(self.pieces.__getitem__, second[i])) != (" " + text).encode():
                first[i] = second[i] = []
        counts = [np.array([len(ids) for ids in side]) for side in (first, second)]
        a, b = (np.fromiter(itertools.chain.from_iterable(side), "int64", n.sum()) for side, n in zip((first, second), counts))

        # All texts in a row: each ends at the same byte for both, so no group reaches into the next.
        ends = [np.cumsum(n[ids]) for n, ids in zip(self.lengths, (a, b))]
        at = np.zeros((2, (int(ends[0][-1]) if len(a) else 0) + 1), bool)
        at[0, ends[0]] = at[1, ends[1]] = True
        closes_a, closes_b = at[1, ends[0]], at[0, ends[1]]
        links = a[closes_a] * SECOND + b[closes_b]

        # Tokens of both in the order of the groups' text: a token comes after the other side's earlier groups.
        last_a, last_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        names = np.empty(len(a) + len(b), "int64")
        names[np.arange(len(a)) + np.concatenate([[0], last_b])[group_a]] = 2 * a + closes_a
        names[np.arange(len(b)) + last_a[group_b]] = 2 * len(self.lengths[0]) + 2 * b + closes_b

        tokens_before = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        links_before = np.concatenate([[0], np.cumsum(closes_a)])[np.concatenate([[0], np.cumsum(counts[0])])]
        for i, (n_a, n_b) in enumerate(zip(*counts)):
            text = "".join(map(self.names.__getitem__, names[tokens_before[i] : tokens_before[i + 1]].tolist()))
            yield n_a, n_b, text[:-1], links[links_before[i] : links_before[i + 1]]

    def align_range(self, text: str, before: int, own: int) -> Fragment | None:
        """The fragment of `own` characters of a text that start `before` characters into it; None if bytes differ.

        The text around them reaches to places that no token crosses. Tokens belong to the range they end in.
        """
        # A line break is never joined to what follows, so it keeps off the space that the model puts before a text.
        tokens = self.first.encode_ordinary(text), self.second.encode("\n" + text)[2:]
        if b"".join(map(self.pieces.__getitem__, tokens[1])) != text.encode():
            return None
        low = len(text[:before].encode())
        high = low + len(text[before : before + own].encode())
        ends = [np.cumsum(n[ids]) for n, ids in zip(self.lengths, tokens)]
        inside = [slice(*np.searchsorted(e, [low, high], side="right")) for e in ends]
        return fragment(tuple(t[s] for t, s in zip(tokens, inside)), tuple(e[s] for e, s in zip(ends, inside)))


@functools.lru_cache(maxsize=1)
def aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Consecutive ranges of about `size` characters, each with text around it up to the next cuts."""
    # A range may begin inside a word, but not inside one that is longer than a range.
    starts = [(0, 0)]
    for at in range(size, len(text), size):
        before = [m.start() for m in _CUT.finditer(text, max(at - size, 1), at)]
        after = _CUT.search(text, at)
        if before and after and after.start() - at < size:
            starts.append((at, before[-1]))
    for (at, context), (end, _) in zip(starts, [*starts[1:], (len(text), 0)]):
        stop = _CUT.search(text, end) if end < len(text) else None
        yield text[context : stop.start() if stop else len(text)], at - context, end - at


_FRAGMENT = """row long, doc_id string, node long, valid boolean, closed boolean, head_a array<long>, head_b array<long>,
    groups string, links array<long>, tail_a array<long>, tail_b array<long>"""
_ALIGNED = "n_a long, n_b long, groups string, links array<long>, times array<long>"


def _as_row(part: Fragment) -> dict:
    sides = {f"{name}_{side}": list(ids) for name in ("head", "tail") for side, ids in zip("ab", getattr(part, name))}
    return {"closed": part.closed, "groups": ";".join(part.groups), "links": list(part.links), **sides}


def _as_fragment(r) -> Fragment:
    return Fragment(r.closed, (r.head_a, r.head_b), [r.groups] if len(r.links) else [], r.links, (r.tail_a, r.tail_b))


def _joined_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one text as one."""
    rows = rows.sort_values("node")
    part = functools.reduce(joined, map(_as_fragment, rows.itertuples()))
    first = rows.iloc[0]
    return pd.DataFrame([{"row": first["row"], "doc_id": first["doc_id"], "node": first["node"] // FAN_IN, "valid": rows["valid"].all(), **_as_row(part)}])


def _align_long(docs: DataFrame, files: tuple[str, bytes], size: int) -> DataFrame:
    """Groups and links of long texts, whose ranges are spread over tasks and joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                for node, (part, before, own) in enumerate(_ranges(" " + doc["text"], size)):
                    yield pa.RecordBatch.from_pylist([{**doc, "text": part, "node": node, "before": before, "own": own}])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = aligner(*files).align_range
        for batch in batches:
            for r in batch.itertuples():
                part = align(r.text, r.before, r.own)
                yield pd.DataFrame([{"row": r.row, "doc_id": r.doc_id, "node": r.node, "valid": part is not None, **_as_row(part or Fragment())}])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                groups, links = whole(_as_fragment(r)) if r.valid else ([], [])
                text = ";".join(groups)
                sides = [g.split("|") for g in text.split(";")] if text else []
                n_a, n_b = (sum(side[i].count(",") + 1 for side in sides) for i in (0, 1))
                distinct, times = np.unique(np.array(links, "int64"), return_counts=True)
                yield pd.DataFrame([{"row": r.row, "doc_id": r.doc_id, "n_a": n_a, "n_b": n_b, "groups": text, "links": distinct, "times": times}])

    ranges = docs.mapInArrow(cut, "row long, doc_id string, text string, node long, before long, own long")
    parts = stored(ranges.repartition("row", "node").mapInPandas(encode, _FRAGMENT), "fragments")
    last = parts.agg(F.max("node")).first()[0] or 0
    while last > 0:
        parts = parts.groupBy("row", F.expr(f"node div {FAN_IN}")).applyInPandas(_joined_rows, _FRAGMENT)
        parts = stored(parts, "fragments")
        last //= FAN_IN
    return parts.mapInPandas(finish, f"row long, doc_id string, {_ALIGNED}")


def align(docs: DataFrame, first_file: str, second_file: str, size: int = RANGE) -> DataFrame:
    """Per document of (doc_id, text): its tokens by both tokenizers in aligned groups, and which ids are linked how often.

    Each text is encoded with a space before it and without special tokens, whose strings
    are plain text. `groups` reads `a1,a2|b1;a3|b2,b3`. `links` holds the distinct links as
    numbers (see `SECOND`) and `times` how often each occurs. Texts that are null or empty,
    or that a tokenizer doesn't keep byte by byte, have no tokens, no groups and no links.
    Repeated rows are aligned each; the column `row` tells them apart. No documents give
    no rows. Texts of more than `size` characters are cut into ranges.
    """
    with open(second_file, "rb") as f:
        files = bpe.vocabulary(first_file), f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = aligner(*files).align
        for batch in batches:
            for piece in pieces(batch):
                n_a, n_b, groups, links = zip(*aligned(piece["text"].to_pylist()))
                distinct, times = zip(*[np.unique(x, return_counts=True) for x in links])
                offsets = pa.array(np.cumsum([0, *map(len, distinct)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (distinct, times)]
                columns = [piece["row"], piece["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(groups), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "groups", "links", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > size
    short = rows.where(~is_long).mapInArrow(encode, f"row long, doc_id string, {_ALIGNED}")
    # Long texts are numbered by a job of their own, so their numbers are kept apart by their sign.
    long = _align_long(rows.where(is_long).withColumn("row", -1 - F.col("row")), files, size)
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    return stored(short.unionByName(long).withColumn("doc_id", doc_id), "aligned-tokens")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every distinct `link` with its occurrences `n` in all texts, and whether its second id has no more frequent one."""
    links = aligned.select(F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    counts = links.groupBy("link").agg(F.sum("times").alias("n"))
    # At most one row per id of the first tokenizer meets in one group.
    best = F.max("n").over(Window.partitionBy(F.col("link") % SECOND))
    return counts.withColumn("is_best", F.col("n") == best)


def link_support(aligned: DataFrame) -> DataFrame:
    """Per `row` of aligned texts: its links, those that are the best known for their second id, and the sum of all links' counts."""
    counts = stored(link_counts(aligned), "link-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    n_best = F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0))
    sums = [F.sum("times").alias("n_links"), n_best.alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    return links.join(counts, "link").groupBy("row").agg(*sums)
