"""List entries as of fetch time, against a direct search; all hosts are made up."""

import random
from datetime import datetime, timedelta

from premia.llm import url_lists

DAY0 = datetime(2024, 1, 1)
CAPTURES = "page_id long, url string, fetched_at timestamp"
ENTRIES = "domain string, listed boolean, entered_at timestamp, host string"


def direct(captures, entries):
    states = {}
    for domain, listed, at, _ in entries:
        if domain and at:
            name = domain.lower().strip().removeprefix("*.").strip(".")
            states.setdefault(name, {}).setdefault(at, []).append(bool(listed))
    out = {}
    for page, url, at in captures:
        host = (url.split("://")[1].split("/")[0].split("@")[-1].split(":")[0].lower().strip(".")
                if url and "://" in url else "")
        parts, found = host.split("."), None
        for i in range(len(parts)):
            past = [t for t in states.get(".".join(parts[i:]), {}) if at and t <= at]
            if past and all(states[".".join(parts[i:])][max(past)]):
                found = ".".join(parts[i:])
                break
        out[page] = found
    return out


def test_matches_a_direct_search(spark):
    rng = random.Random(5)
    names = ["a.example", "b.example", "x.a.example", "example", "y.x.a.example", "c.test"]
    at = lambda: DAY0 + timedelta(hours=rng.randint(0, 60))
    entries = [(rng.choice(names), rng.random() < 0.6, at(), "own") for _ in range(40)]
    entries += [(None, True, DAY0, ""), ("c.test", True, None, ""), (" *.B.Example. ", True, DAY0, "")]
    captures = [(i, f"https://u@{rng.choice(names).upper()}:80/p?q=http://c.test", at())
                for i in range(400)]
    captures += [(1000, None, DAY0), (1001, "nonsense", DAY0), (1002, "http://b.example", None),
                 (1003, "http://b.example.", DAY0), (1004, "ftp:///x", DAY0)]
    got = url_lists.listed_at_fetch(spark.createDataFrame(captures, CAPTURES),
                                    spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == len(captures)
    expected = direct(captures, entries)
    assert {r.page_id: r.blocked_by for r in got} == expected
    assert all(r.blocked == (r.blocked_by is not None) for r in got)
    assert len({d for d in expected.values() if d}) >= 4


def test_nothing_to_filter(spark):
    none, entries = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert url_lists.listed_at_fetch(none, entries).count() == 0
    one = spark.createDataFrame([(1, "http://a.example", DAY0)], CAPTURES)
    assert [r.blocked for r in url_lists.listed_at_fetch(one, entries).collect()] == [False]


def test_captures_that_share_an_id_or_have_none(spark):
    captures = [(page, f"http://{host}.example", DAY0) for page in (7, None) for host in ("good", "bad", "bad")]
    entries = spark.createDataFrame([("bad.example", True, DAY0, "")], ENTRIES)
    got = url_lists.listed_at_fetch(spark.createDataFrame(captures, CAPTURES), entries).collect()
    assert sorted((r.page_id or 0, r.host, r.blocked) for r in got) == [
        (page, host, host[0] == "b") for page in (0, 7) for host in ("bad.example", "bad.example", "good.example")]
