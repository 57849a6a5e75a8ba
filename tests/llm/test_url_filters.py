"""URL filter lists as of the fetch time, against a search of all entries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from creditlens.llm.url_filters import filter_captures

PAGES = "page_id long, url string, fetched_at timestamp, lists string"
ENTRIES = "list_name string, domain string, changed_at timestamp, listed boolean, host string"


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def expected(host, fetched_at, entries):
    found = set()
    for name in {entry[0] for entry in entries}:
        for domain in {entry[1] for entry in entries}:
            if host == domain or host.endswith("." + domain):
                past = [(at, not listed) for n, d, at, listed, _ in entries if (n, d) == (name, domain) and at <= fetched_at]
                if past and not max(past)[1]:
                    found.add(name)
    return sorted(found)


def test_lists_as_of_the_fetch_time(spark):
    rng = random.Random(6)
    hosts = ["a.example", "b.a.example", "xa.example", "other.test", "deep.b.a.example"]
    entries = [(rng.choice("pq"), rng.choice(hosts), day(rng.randrange(12)), rng.random() < 0.6, "") for _ in range(40)]
    urls = [(k, rng.choice(hosts), day(rng.randrange(-1, 14))) for k in range(300)]
    pages = [(k, f"https://user@{host.upper()}:80/x?y=http://z.test/", at, "") for k, host, at in urls]
    odd = [(400, None, day(3), ""), (401, "no address", day(3), ""), (402, "http://a.example", None, ""), *pages[:2]]
    nulls = [(None, "a.example", day(1), True, ""), ("p", None, day(1), True, ""), ("r", "a.example", None, True, "")]
    got = filter_captures(spark.createDataFrame(pages + odd, PAGES), spark.createDataFrame(entries + nulls, ENTRIES)).collect()
    assert len(got) == len(pages) + len(odd)
    where = {k: (host, at) for k, host, at in urls}
    for row in got:
        assert row.lists == (expected(*where[row.page_id], entries) if row.page_id in where else [])
        assert row.blocked == bool(row.lists)


def test_empty_tables(spark):
    pages, entries = spark.createDataFrame([], PAGES), spark.createDataFrame([], ENTRIES)
    assert filter_captures(pages, entries).collect() == []
    one = spark.createDataFrame([(1, "http://a.example/", day(1), "")], PAGES)
    assert filter_captures(one, entries).first().blocked is False
