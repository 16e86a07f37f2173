"""Ready-made jobs over a folder of corpus tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    alignment,
    chat_format,
    code_search,
    exact_dedup,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    resampling,
    token_counts,
    warc,
)
from creditmart.llm.tables import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 1, 2 and 3 in turn."""
    docs = _table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.n_words().alias("size")), "document-sizes")
    mixed = mixing.mix(sizes, mixing.weights_in_turn(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has as well."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is good, by a model fitted on the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, quality.train(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every twentieth vector, the ten nearest of all vectors by their sign bits."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    codes = stored(code_search.sign_codes(vectors), "sign-codes")
    found = code_search.nearest(codes, codes.where("id % 20 = 0"), k)
    return found.withColumnsRenamed({"query_id": "vec_id", "neighbour_id": "neighbour_vec_id"})


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and returns what a reader finds in them."""
    pages = _table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)))
    page_id = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(page_id), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page_id), "url"
    )


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the longer documents that a random draw takes for their likeness to the benchmark's texts."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common its links are in all documents."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, folder, "documents"), *files)
    n_groups = F.regexp_count("groups", F.lit(r"\|")).cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    texts = aligned.select("row", "doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"))
    support = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    joined = texts.join(alignment.link_support(aligned), "row", "left")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", *support, "groups_sha256")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Writes conversations as training texts and returns what a reader finds in them."""
    return chat_format.digests(stored(chat_format.format_conversations(conversations), "conversations"))
