import numpy as np
import pytest

from creditmart.llm import quality
from tests.conftest import data_dir
from tests.llm.rows import documents, nothing


def test_held_out_documents_are_told_apart(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    scored = quality.with_scores(docs, quality.train(docs, labels)).join(labels, "doc_id").where(quality.held_out())
    rows = [(r.score >= 0.5, r.quality) for r in scored.select("score", "quality").collect() if r.quality is not None]
    right = np.mean([a == bool(b) for a, b in rows])
    share = np.mean([b for _, b in rows])
    assert len(rows) > 50 and right > max(share, 1 - share) and right >= 0.85


def test_odd_texts_have_scores(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    docs = documents(spark)
    model = quality.train(docs, labels)
    rows = quality.with_scores(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.with_scores(nothing(spark), model).count() == 0
    assert 0 <= quality.score("text", quality.train(nothing(spark), labels)) <= 1


def test_whole_text_counts_whatever_the_slices(monkeypatch):
    model = quality.fit(["good text " * 5, "bad words " * 5], np.array([1.0, 0.0]), epochs=2)
    text = "good text " * 300 + "an odd ending"
    whole = quality.score(text, model)
    monkeypatch.setattr(quality, "CHUNKS", 7)
    assert quality.score(text, model) == pytest.approx(whole)
    assert quality.score(text, model) != quality.score(text[:-13], model)
