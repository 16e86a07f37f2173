import itertools
from collections import defaultdict

import numpy as np
import pytest

from creditmart.llm import mixing
from tests.llm.rows import documents, nothing, prose


def shared_out(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Targets by repeated sharing: what exceeds a source's room goes to the others by weight."""
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        found = {s: most * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


@pytest.mark.parametrize("extra", [[], [(900, prose(20_000, 7), "d"), (901, prose(3, 8), "e")]], ids=["even", "small sources"])
def test_sources_give_their_targets(spark, extra):
    docs = documents(spark, extra).withColumn("size", mixing.n_words())
    weighted = mixing.weights_in_turn(docs)
    weights = {r.source: r.weight for r in weighted.collect()}
    assert [weights[s] for s in sorted(filter(None, weights))] + [weights[None]] == list(itertools.islice(itertools.cycle([1, 2, 3]), len(weights)))

    rows = mixing.mix(docs, weighted).collect()
    assert len(rows) == docs.count()
    assert rows[0].asDict().keys() == {*docs.columns, "source_size", "target", "copies"}
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        sizes[r.source] += r.size
    goals = shared_out(sizes, weights)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goals[r.source])
    # One document of 60,000 words can't be cut, so sources come as close as their lengths allow.
    for source in sizes:
        rest = goals[source] % sizes[source] if sizes[source] else 0
        lengths = [r.size for r in rows if r.source == source]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
            if len(sums) > 200_000:
                break
        assert abs(taken[source] - goals[source]) <= min(abs(s - rest) for s in sums) + 1

    again = mixing.mix(docs.repartition(3), weighted).select("doc_id", "text", "copies").collect()
    order = lambda found: sorted(((str(r.doc_id), str(r.text)[:50], r.copies) for r in found))
    assert order(again) == order(rows)


def test_budget_is_met_as_closely_as_by_trying_every_choice():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.choice(np.arange(1, 40), 4, replace=False)
        counts = rng.integers(1, 4, 4)
        budget = float(rng.uniform(0, (lengths * counts).sum()))
        best = min(abs(np.dot(c, lengths) - budget) for c in itertools.product(*[range(n + 1) for n in counts]))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and abs((taken * lengths).sum() - budget) <= best + 0.5


def test_no_documents(spark):
    docs = nothing(spark).withColumn("size", mixing.n_words())
    assert mixing.mix(docs, mixing.weights_in_turn(docs)).count() == 0
