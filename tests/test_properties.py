"""Jobs whose answers are approximate or random, checked against exact brute-force answers."""

import math
from collections import Counter, defaultdict

import pytest

from creditmart.operators.months import month_range_slice
from creditmart.plans import queries
from creditmart.schemas import FEEDS
from creditmart.sources.feeds import read_feed


@pytest.fixture(scope="module")
def small(small_dir):
    return small_dir


def _within_rank(values, v, q, tolerance=0.01):
    n = len(values)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and (q - tolerance) * n <= at_or_below <= (q + tolerance) * n + 1


def _acceptable(values, v, q):
    """Within the rank bound when some input value is; otherwise (heavy ties, few values) the least
    value with at least q of the values at or below it."""
    if any(_within_rank(values, u, q) for u in set(values)):
        return _within_rank(values, v, q)
    n = len(values)
    return v == min(u for u in values if sum(1 for x in values if x <= u) >= q * n)


def test_distinct_customers_close_to_exact(spark, small):
    got = {(r["feed"], r["snapshot_date"]): r for r in queries.approx_distinct_customers_by_month(spark, small).collect()}
    for feed, (table, _) in FEEDS.items():
        rows = month_range_slice(read_feed(spark, small, feed)).select("snapshot_date", "Customer_ID").collect()
        counts = Counter(r[0] for r in rows)
        distinct = defaultdict(set)
        for month, key in rows:
            if key is not None:
                distinct[month].add(key)
        for month, n in counts.items():
            r = got[(table, month)]
            exact = len(distinct[month])
            assert r["rows"] == n
            if exact < 100:
                assert r["distinct_customers"] == exact
            else:
                assert abs(r["distinct_customers"] - exact) <= 0.05 * exact
