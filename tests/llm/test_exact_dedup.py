import hashlib
from collections import Counter

import duckdb

from creditmart.llm import exact_dedup
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.llm.rows import documents, nothing


def test_largest_identifier_of_equal_texts_stays(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    size = Counter(t for _, t in rows)
    keep = {t: max((d for d, u in rows if u == t and d is not None), default=None) for t in size}
    expected = Counter((d, keep[t], size[t], d == keep[t], hashlib.sha256(t.encode()).hexdigest()) for d, t in rows)
    for fan_in in (2, 8):
        assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, fan_in=fan_in).collect())) == expected


def test_smallest_identifier_can_stay(spark):
    found = exact_dedup.exact_duplicates(documents(spark), keep="smallest").where("doc_id = 1").first()
    assert (found.keep_id, found.group_size, found.kept) == (0, 2, False)


def test_no_documents(spark):
    assert exact_dedup.exact_duplicates(nothing(spark)).count() == 0


def test_agrees_with_sql(spark):
    path = f"{data_dir('sf0.001')}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert_same_rows(exact_dedup.exact_duplicates(spark.read.parquet(path)), con.execute(exact_dedup.EXACT_DUPLICATES_SQL).df())
