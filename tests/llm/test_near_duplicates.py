import random
import re

import pytest

from creditmart.llm import near_duplicates
from creditmart.llm.components import components
from tests.llm.rows import documents, nothing, prose


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def expected(rows, words, percent):
    sets = [(d, shingles(t, words)) for d, t in rows if d is not None]
    links = [
        (a, b)
        for i, (a, x) in enumerate(sets)
        for b, y in sets[:i]
        if x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    roots = smallest_reachable({d for d, _ in sets}, links)
    return {(d, len(x), roots[d]) for d, x in sets}


def varied(n: int) -> list[tuple]:
    """Documents near and around the threshold: chains of growing changes to a few texts."""
    rng, rows = random.Random(5), []
    for i in range(n):
        text = prose(rng.choice([8, 12, 40, 150]), 100 + i % 12).split(" ")
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
        rows.append((1000 + i, " ".join(text[rng.choice([0, 0, 1, 3]) :]), "a"))
    return rows


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 60)])
def test_groups_equal_those_of_comparing_all_pairs(spark, words, percent):
    docs = documents(spark, varied(300))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = {tuple(r) for r in near_duplicates.near_duplicates(docs, words, percent).where("doc_id IS NOT NULL").collect()}
    assert found == expected(rows, words, percent)


def test_versions_far_from_the_common_original_still_meet(spark):
    """Most documents change little of one text; some change much of it, and a few of those change it alike."""
    rng, original, rows = random.Random(8), prose(200, 77).split(" "), []
    for branch in range(60):
        text = list(original)
        for _ in range(rng.choice([0, 1, 2, 6, 7, 9])):
            text[rng.randrange(len(text))] = f"b{branch}n{rng.randrange(10**6)}"
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            changed = list(text)
            changed[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == expected(rows, 5, 80)
    assert len({component for _, _, component in found}) > 10


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(nothing(spark)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 299), (299, 300)]
    edges = spark.createDataFrame(links, "a long, b long")
    tied = {r.node: r.component for r in components(edges).collect()}
    reachable = smallest_reachable({n for e in links if e[0] != e[1] for n in e}, links[:-3] + links[-2:])
    assert {n: c for n, c in tied.items() if n != 200} == reachable
