import datetime as dt
import random
from urllib.parse import urlsplit

from creditmart.llm import url_filters

ENTRIES = "domain string, category string, listed boolean, changed_at timestamp"
CAPTURES = "url string, fetched_at timestamp, category int, host string, row int"


def day(n):
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_entries_in_force(spark):
    rng = random.Random(2)
    domains = ["example.org", "a.example.org", "example.net", "org", "b.example.net", None]
    entries = [(rng.choice(domains), rng.choice(["x", "y", None]), rng.random() < 0.6, day(rng.choice([*range(50), None]))) for _ in range(120)]
    urls = ["https://a.example.org/p?q=1", "http://EXAMPLE.net:80", "https://user@b.example.net./", "https://notexample.org/", "mailto:x", "", None, "https://c.a.example.org#f"]
    captures = [(rng.choice(urls), day(rng.choice([*range(60), None])), 1, "h", 5) for _ in range(400)]

    def blocked(url, at):
        host = (urlsplit(url or "").hostname or "").rstrip(".")
        found = []
        for domain, category, listed, since in entries:
            if not listed or None in (domain, since, at) or not (host == domain or host.endswith("." + domain)) or since > at:
                continue
            later = [x for x in entries if x[0] == domain and x[1] == category and x[3] and since < x[3] <= at]
            if not later:
                found.append((len(domain), since, category or "", domain))
        return max(found, default=None)

    judged = url_filters.judge(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES))
    assert set(judged.columns) == {"url", "fetched_at", "host", "row", "blocked", "listed_domain", "category", "listed_from"}
    rows = judged.collect()
    assert len(rows) == len(captures) and 0 < sum(r.blocked for r in rows) < len(rows)
    for r in rows:
        entry = blocked(r.url, r.fetched_at)
        assert r.blocked == (entry is not None)
        if entry:
            assert (r.listed_domain, r.listed_from, r.category) == (entry[3], entry[1], entry[2])


def test_empty_tables(spark):
    captures = spark.createDataFrame([("https://example.org", day(1), 1, "h", 5)], CAPTURES)
    nothing = spark.createDataFrame([], ENTRIES)
    assert url_filters.judge(captures, nothing).first().blocked is False
    assert url_filters.judge(captures.limit(0), nothing).count() == 0
