"""Token counts of documents without tokenizing them one by one.

Every distinct pre-token of the corpus is tokenized once, and only the number of its
pieces is kept. Documents then carry pre-token frequencies, which are multiplied by
those numbers and summed. A pre-token here is the text between single spaces, with
the space before it: byte-level tokenizers never join across that border.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm import bpe
from creditmart.llm.tables import stored

#: The most frequent pre-tokens, up to so many, are sent to every worker; the others are joined.
COMMON = 400_000
#: Bytes of the longest pre-token that is sent.
MAX_SENT_BYTES = 64
#: Distinct pre-tokens that a task counts before it passes them on.
BUFFER = 400_000


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(bpe.units(text or ""))
            if len(seen) > BUFFER:
                yield pd.DataFrame({"unit": list(seen.keys()), "n": list(seen.values())})
                seen = Counter()
    if seen:
        yield pd.DataFrame({"unit": list(seen.keys()), "n": list(seen.values())})


def unit_pieces(docs: DataFrame, content: str) -> DataFrame:
    """Each distinct pre-token of `docs` with its occurrences `n` and the number of its `pieces`."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = bpe.tokenizer(content).encode_batch_fast
        for batch in batches:
            yield batch.assign(pieces=[len(e) for e in encode(batch["unit"].to_list(), add_special_tokens=False)])

    units = docs.select("text").mapInPandas(_frequencies, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return units.mapInPandas(pieces, "unit string, n long, pieces long")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per document of (doc_id, text): n_bytes in UTF-8, n_tokens, and whether these exceed `limit`.

    The file is one of a byte-level tokenizer without normaliser. No tokens are added;
    strings of special tokens within a text count as the library reads them. Null
    text counts as empty: no bytes, no tokens. Repeated rows are counted each.
    """
    content = bpe.vocabulary(tokenizer_file)
    known = stored(unit_pieces(docs, content), "pre-tokens")

    # The lowest frequency class of which no more than COMMON pre-tokens are as frequent or more.
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = known.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("units")).orderBy(F.desc("level")).collect()
    lowest, total = 1 << 20, 0
    for row in sizes:
        total += row["units"]
        if total > COMMON:
            break
        lowest = row["level"]
    # Long pre-tokens, as in text without spaces, are joined too, so what is sent stays small.
    common = (level >= lowest) & (F.octet_length("unit") <= MAX_SENT_BYTES)
    table = known.where(common).select("unit", "pieces").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(dict(zip(table["unit"].to_pylist(), table["pieces"].to_pylist())))

    def count_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each document's tokens in common pre-tokens, and the frequencies of its other pre-tokens."""
        pieces = sent.value
        for batch in batches:
            counted, units, times = [], [], []
            for text in batch["text"]:
                frequencies = Counter(bpe.units(text or ""))
                rare = [u for u in frequencies if u not in pieces]
                units.append(rare)
                times.append([frequencies.pop(u) for u in rare])
                counted.append(sum(n * pieces[u] for u, n in frequencies.items()))
            yield batch[["row", "doc_id", "n_bytes"]].assign(counted=counted, units=units, times=times)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    # Ids travel as text, as pandas would turn whole numbers beside a null into floating-point ones.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), n_bytes.alias("n_bytes"), "text")
    counted = stored(
        rows.mapInPandas(count_common, "row long, doc_id string, n_bytes long, counted long, units array<string>, times array<long>"),
        "pre-token-frequencies",
    )
    rare = counted.select("row", F.inline(F.arrays_zip("units", "times"))).toDF("row", "unit", "times")
    rest = rare.join(known.where(~common).select("unit", "pieces"), "unit").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    n_tokens = F.col("counted") + F.coalesce("rest", F.lit(0))
    return (
        counted.select("row", "doc_id", "n_bytes", "counted")
        .join(rest, "row", "left")
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )
