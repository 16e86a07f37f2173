import numpy as np
import pytest

from creditmart.llm import code_search

VECTORS = "id long, vector array<float>"


@pytest.mark.parametrize("bits,k", [(64, 10), (20, 3)])
def test_neighbours_equal_those_of_comparing_with_all(spark, monkeypatch, bits, k):
    monkeypatch.setattr(code_search, "INDEX_CODES", 300)
    monkeypatch.setattr(code_search, "QUERY_CODES", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, bits)).astype("float32")
    vectors[100:400] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [])]
    codes = code_search.sign_codes(spark.createDataFrame(rows, VECTORS))
    found: dict = {}
    for r in code_search.nearest(codes, codes.where("id % 20 = 0"), k).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.distance, r.neighbour_id))

    signs, ids = np.vstack([vectors > 0, np.zeros((1, bits), bool)]), np.array([*range(1000), 5001])
    for query in range(0, 1000, 20):
        distances = (signs != signs[query]).sum(axis=1)
        best = sorted((int(d), int(i)) for d, i in zip(distances, ids) if i != query)[:k]
        assert sorted(found[query]) == [(n + 1, *x) for n, x in enumerate(best)]
    assert len(found) == 50


def test_few_or_no_rows(spark):
    codes = code_search.sign_codes(spark.createDataFrame([(0, [1.0, -1.0]), (1, [1.0, 1.0])], VECTORS))
    assert [tuple(r) for r in code_search.nearest(codes, codes.where("id = 0")).collect()] == [(0, 1, 1, 1)]
    none = code_search.sign_codes(spark.createDataFrame([], VECTORS))
    assert code_search.nearest(none, none).count() == 0
