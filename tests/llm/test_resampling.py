import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from creditmart.llm import radix_sort, resampling
from tests.llm.rows import documents, nothing, prose


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_scores_and_ranks_equal_those_of_a_plain_computation(spark):
    docs = documents(spark).withColumnRenamed("key", "rank")
    target = spark.createDataFrame([(prose(300, 1),), (None,), ("Ünïcode words 12 ab",)], "text string")
    rows = [(r["doc_id"], *runs(r["text"])) for r in docs.collect()]
    corpus = Counter(b for _, _, found in rows for b in found)
    wanted = Counter(b for r in target.collect() for b in runs(r["text"])[1])
    n, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (n + 10_000) / ((corpus[k] + 1) * (t + 10_000)))) for k in range(10_000)]
    expected = []
    for doc_id, n_words, found in rows:
        weight, score = sum(gain[b] for b in found), None
        if doc_id is not None:
            drawn = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        expected.append((doc_id, n_words, len(found), weight, score))
    candidates = sorted((-r[4], r[0]) for r in expected if r[1] >= 20 and r[0] is not None)
    drawn = candidates[: len(candidates) * 30 // 100]

    result = resampling.resample(docs, target, percent=30).collect()
    assert Counter(tuple(r)[:5] for r in result) == Counter(expected)
    ranked = sorted((r["rank"], r["doc_id"]) for r in result if r["rank"] is not None)
    assert ranked == [(i + 1, doc_id) for i, (_, doc_id) in enumerate(drawn)]


def test_no_documents_and_no_target(spark):
    assert resampling.resample(nothing(spark), documents(spark)).count() == 0
    assert resampling.resample(documents(spark), nothing(spark)).count() == documents(spark).count()


@pytest.mark.parametrize("widest", [50, 2**63 - 1])
def test_radix_sort_over_many_blocks(spark, widest):
    rng = random.Random(widest)
    rows = [(rng.randint(-widest - 1, widest), rng.randrange(-3, 3), str(i)) for i in range(700)]
    df = spark.createDataFrame(rows, "a long, b long, name string").repartition(7)
    ranked = radix_sort.with_rank(df, [("b", True), ("a", False)], block=100).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 701))
    assert [(r["a"], r["b"]) for r in ranked] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (-r[1], r[0]))
    assert {tuple(r)[:3] for r in ranked} == set(rows)
