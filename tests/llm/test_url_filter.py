"""The address filter against plain Python. All addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest

from orchard.llm import url_filter

SCHEMA = "page_id long, url string, html string, verdict string, trust string"
URLS = [
    None, "", "no address", "http://", "http://org", "HTTP://A.Example.ORG/ES/", "http://a.example.org/es/1?x", "https://example.org/en/1#y",
    "https://example.org/en/2", "http://badexample.org/es/", "http://x.com/fr/a?://b.org/", "http://x.com/de/", "http://x.com/fr", "http://x.com?/fr/",
    "http://com/de/", "http://y.net/en/\nnext", "s://u@h.org:80/p", "http://" + "a." * 3000 + "org/long", "http://É.org/É",
]


def fitting(host: str, path: str):
    fits = [(len(h + p), v == "block", h + p, v) for v, h, p in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def test_rules(spark):
    rows = [(i, u, None, "x", "y") for i, u in enumerate(URLS)]
    found = url_filter.judge_pages(spark.createDataFrame(rows + rows[8:9], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[r["page_id"]] or "")
        host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
        rule, verdict = fitting(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")
    assert url_filter.judge_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def spread(links, seeds, steps):
    """Scores by the definition, one host at a time."""
    out = {}
    for (a, _), n in links.items():
        out[a] = out.get(a, 0) + n
    score = {h: 0.15 * s for h, s in seeds.items()}
    for _ in range(steps):
        new = {h: 0.15 * s for h, s in seeds.items()}
        for (a, b), n in links.items():
            if a in score:
                new[b] = new.get(b, 0) + 0.85 * score[a] * n / out[a]
        score = new
    return score


def test_hosts_are_judged_by_their_links(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/">see</a>' for h in hosts)
    pages = [
        ("http://good.org/", link("friend.net", "friend.net", "good.org")), ("http://bad.com/de/", ""), ("http://farm.net/", link("bad.com")),
        ("http://farm.net/2", "write to someone@bad.com."), ("http://friend.net/", None), ("http://alone.info/", link("nowhere.info")), ("http://sub.farm.net/", ""),
    ]
    rows = [(i, u, h, "", "") for i, (u, h) in enumerate(pages)]
    found = {r["host"]: r for r in url_filter.judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {h: r["verdict"] for h, r in found.items()} == {
        "good.org": "allow", "bad.com": "block", "farm.net": "block", "friend.net": "allow", "alone.info": "allow", "sub.farm.net": "block"}
    links = {("good.org", "friend.net"): 1, ("farm.net", "bad.com"): 2, ("alone.info", "nowhere.info"): 1, ("sub.farm.net", "farm.net"): 1, ("farm.net", "sub.farm.net"): 1}
    trust = spread(links, {"good.org": 1.0}, url_filter.STEPS)
    distrust = spread({(b, a): n for (a, b), n in links.items()}, {"bad.com": 1.0}, url_filter.STEPS)
    for host, r in found.items():
        assert (r["trust"], r["distrust"]) == (pytest.approx(trust.get(host, 0), abs=1e-9), pytest.approx(distrust.get(host, 0), abs=1e-9))
