"""Hashed 64-bit ids stay exact beside a missing one, and columns of the input keep their values."""

import os

from creditmart.llm import code_search, near_duplicates, packing, token_counts
from tests.llm.rows import prose

LARGE = 2**62 + 1
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def documents(spark):
    rows = [(LARGE, prose(30, 1), 7), (LARGE + 2, prose(30, 1), 8), (None, "no identifier", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, part int").coalesce(1)


def test_ids(spark):
    docs, ids = documents(spark), {LARGE, LARGE + 2, None}
    pieces = packing.token_pieces(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert {r["doc_id"] for r in packing.pack(pieces).collect()} == ids
    assert {r["doc_id"] for r in token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()} == ids
    assert {(r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()} == {(LARGE, LARGE), (LARGE + 2, LARGE), (None, None)}
    vectors = spark.createDataFrame([(LARGE, [1.0, -1.0]), (LARGE + 2, [1.0, 1.0]), (None, [1.0, 1.0])], "id long, vector array<double>").coalesce(1)
    codes = code_search.sign_codes(vectors)
    assert {(r["query_id"], r["neighbour_id"]) for r in code_search.nearest(codes, codes).collect()} == {(LARGE, LARGE + 2), (LARGE + 2, LARGE)}


def test_columns_named_like_the_packing_steps(spark):
    pieces = spark.createDataFrame([(1, 5, "a", 3, 4), (2, 6, "b", 3, 4)], "doc_id long, length long, part string, ordinal int, sequence_id int")
    assert sorted((r["doc_id"], r["part"], r["ordinal"]) for r in packing.pack(pieces).collect()) == [(1, "a", 3), (2, "b", 3)]


def test_long_pre_tokens_are_joined(spark, monkeypatch):
    docs = documents(spark)
    count = lambda: {tuple(r) for r in token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()}
    usual = count()
    monkeypatch.setattr(token_counts, "MAX_SENT_BYTES", 3)
    assert count() == usual
