"""Verdicts on urls against a plain search through the list, on made-up urls."""

from __future__ import annotations

import random

from matchsheet.llm import url_filters


def plain_verdict(url, rules, blocked):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host = rest.split("/")[0]
        path = rest[len(host):]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)

    def fits(entry):
        site, slash, rest = entry.partition("/")
        return bool(site) and (host == site or host.endswith("." + site)) and path.startswith(slash + rest)

    fitting = [(len(r), len(r.split("/")[0]), r, a) for r, a in rules if fits(r)]
    if fitting:
        return host, path, *max(fitting)[2:]
    return host, path, None, "block" if any(map(fits, blocked)) else "allow"


def verdicts(spark, urls, rules, blocked):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([(u,) for u in blocked], "url string")
    judged = url_filters.judge_urls(pages, spark.createDataFrame(rules, "rule string, action string"), listed)
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    return {r["page_id"]: tuple(r)[2:] for r in judged.collect()}


def test_verdicts_equal_a_plain_search(spark):
    pick = random.Random(8)
    labels, folders = ["a", "b", "shop", "com", "org", "é"], ["/", "/a", "/a/", "/en/", "/en/a", "//", ""]
    site = lambda most: ".".join(pick.choice(labels) for _ in range(1 + pick.randrange(most)))
    rules = [(r, pick.choice(["allow", "block"])) for r in sorted({site(2) + pick.choice(folders) for _ in range(40)})]
    blocked = [site(3) + pick.choice(folders) for _ in range(90)] + ["", None, "/no-host"]
    urls = [pick.choice(["http://", "HTTPS://", "ftp:/", ""]) + site(4).upper() + pick.choice(folders) + pick.choice(["", "a?x=://b/", "#/en/"])
            for _ in range(600)] + [None, "", "://", "http://?a", "http://é.com/" + "a/" * 40000] + ["http://x.com/same"] * 400
    got = verdicts(spark, urls, rules, blocked)
    assert got == {i: plain_verdict(u, rules, [b for b in blocked if b]) for i, u in enumerate(urls)}
    assert {r[3] for r in got.values()} == {"allow", "block"} and any(r[2] is None and r[3] == "block" for r in got.values())


def test_full_filter_passes_everything_on_to_the_join(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "MOST_BLOCKS", 1)
    blocked = [f"site{i}.org/" for i in range(0, 4000, 2)]
    got = verdicts(spark, [f"http://www.site{i}.org/x" for i in range(4000)], [], blocked)
    assert all(r[3] == ("allow" if i % 2 else "block") for i, r in got.items())


def test_empty_tables(spark):
    assert verdicts(spark, [], [("com/", "block")], []) == {}
    assert verdicts(spark, ["http://a.com/b"], [], []) == {0: ("a.com", "/b", None, "allow")}
