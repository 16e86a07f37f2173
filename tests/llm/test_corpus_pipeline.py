import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, nothing

FOOTER = "all rights reserved by the publisher"


def test_documents_with_short_lines_of_their_own_stay(spark):
    texts = [f"first\n{FOOTER}", f"O rose\nthou art sick\n{FOOTER}", f"春眠不觉晓\n处处闻啼鸟\n{FOOTER}", f" \n\u3000\n{FOOTER}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_recurring_lines(spark, docs, "").collect()}
    assert found == {0: (texts[0], len(texts[0])), 1: ("O rose\nthou art sick", 20), 2: ("春眠不觉晓\n处处闻啼鸟", 11)}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:4], ids=[name for name, _ in corpus_pipeline.STAGES[:4]])
def test_stages_keep_all_columns_of_odd_rows(spark, small_dir, name, stage):
    own = {"size": 1, "copy": "c", "score": 0.25, "n_dropped": 3, "others": "o", "before": 4}
    docs = documents(spark).withColumns({c: F.lit(v) for c, v in own.items()})
    found = stage(spark, docs, small_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == v for r in rows for c, v in own.items())
    assert stage(spark, nothing(spark), small_dir).count() == 0


def test_all_stages_in_turn(spark, small_dir):
    placed = corpus_pipeline.run(spark, small_dir)
    sequences = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sequences and all(r["n"] == r["end"] <= 2048 for r in sequences)
