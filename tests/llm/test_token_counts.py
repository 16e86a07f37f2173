import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from creditmart.llm import bpe, token_counts
from tests.llm.rows import documents, nothing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("common", [0, 400_000], ids=["joined", "sent"])
def test_counts_equal_those_of_the_library(spark, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    docs, encode = documents(spark), Tokenizer.from_file(FILE).encode
    expected = Counter()
    for r in docs.collect():
        n = len(encode(r.text or "", add_special_tokens=False).ids)
        expected[(r.doc_id, len((r.text or "").encode()), n, n > 1024)] += 1
    assert Counter(map(tuple, token_counts.count_tokens(docs, FILE).collect())) == expected


def test_parts_of_a_text_join_to_the_text():
    for text in ["", " ", "a", " a", "a ", "a  b", "a b c", "a\nb c", "  a b  c\t d", "a b c", "a 　b", "a b\n"]:
        assert "".join(bpe.units(text)) == text


def test_no_documents(spark):
    assert token_counts.count_tokens(nothing(spark), FILE).count() == 0
