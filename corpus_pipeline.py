"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of corpus tables). It works on all
documents that the stage before it kept. All but the last return the columns of
`documents`; the last returns where each piece of a document lies in the sequences.

Columns that a stage doesn't use pass through it untouched, whatever their names. Null
texts count as empty. Documents without doc_id are kept, as nothing can be said of
their order. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import line_dedup, mixing, near_duplicates, packing, quality
from creditmart.llm.tables import stored


def _held(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one column `others`, whose names thus clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("no column"), *others).alias("others"))


def _released(held: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of `docs` again."""
    return held.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones finds more likely good than not."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.with_scores(_held(docs, "doc_id", "text"), model)
    return _released(scored.where("score >= 0.5"), docs, "doc_id", "text")


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those go that have only white space left."""
    cleaned = line_dedup.drop_recurring_lines(_held(docs, "doc_id", "text").withColumn("before", F.length("text")))
    left = F.coalesce(F.length("text") == F.col("before"), F.lit(True)) | F.col("text").rlike(r"[^\s\p{Z}]")
    cleaned = _released(cleaned.where(left), docs, "doc_id", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; sources weigh 1, 2 and 3 in turn."""
    sized = _held(docs, "doc_id", "text", "source").withColumn("size", mixing.n_words())
    weights = mixing.weights_in_turn(stored(sized.select("source", "size"), "document-sizes"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _released(mixing.mix(sized, weights).select("doc_id", "text", "source", "others", copies), docs, "doc_id", "text", "source")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_recurring_lines),
    ("n-gram Jaccard join", one_of_similar),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
