"""List membership at fetch time, against an evaluation change by change."""

from __future__ import annotations

import datetime as dt
import random

from coverlens.llm.url_filters import filter_captures, url_host


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_lists_as_of_the_fetch(spark):
    # Invented hosts and list changes.
    rng = random.Random(3)
    hosts = ["a.example.com", "b.a.example.com", "example.com", "example.org", "notexample.com"]
    changes = [(rng.choice("xyz"), rng.choice(hosts), rng.choice(["add", "remove"]), day(rng.randint(0, 30))) for _ in range(80)]
    changes += [(None, "example.com", "add", day(0)), ("x", None, "add", day(0)), ("x", "example.org", "note", day(0)), ("x", "example.org", "add", None)]
    pages = [(i, f"https://user@{rng.choice(hosts).upper()}:8080/p?q={i}", day(rng.randint(0, 30)), "old") for i in range(200)]
    pages += [(200, None, day(3), None), (201, "/relative", day(3), None), (202, "https://example.com", None, None), pages[0]]

    def active(name: str, domain: str, when: dt.datetime) -> bool:
        past = [(at, action == "add") for n, d, action, at in changes if (n, d) == (name, domain) and at and at <= when and action != "note"]
        return bool(past) and min(past, key=lambda c: (-c[0].timestamp(), c[1]))[1]

    docs = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, listed string")
    entries = spark.createDataFrame(changes, "list_name string, domain string, action string, changed_at timestamp")
    found = filter_captures(docs, entries).collect()
    assert len(found) == len(pages)
    for r in found:
        host = r["host"] or ""
        above = {host[i:] for i in range(len(host)) if i == 0 or host[i - 1] == "."}
        want = sorted({n for n in "xyz" for d in hosts if d in above and r["fetched_at"] and active(n, d, r["fetched_at"])})
        assert (r["lists"], r["listed"]) == (want, bool(want)), r
    assert filter_captures(docs.limit(0), entries).collect() == []
    assert not any(r["listed"] for r in filter_captures(docs, entries.limit(0)).collect())


def test_hosts_of_addresses(spark):
    urls = ["http://[2001:DB8::1]:80/a", "http://u@[::1]", "http://10.0.0.1:8080/", "https://A.example.:443?x", "http://[broken/x", "mailto:a@example.com"]
    hosts = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_host()).collect()]
    assert hosts[:4] == ["[2001:db8::1]", "[::1]", "10.0.0.1", "a.example"] and hosts[5] is None
