"""Verdicts on addresses and their aliases, on made-up pages."""

import random

from gamepulse.llm.url_filter import judged_urls, linked_urls

RULES = [("org", "/", "allow"), ("bad.org", "/", "block"), ("bad.org", "/good/", "allow"), ("com", "/x", "block")]


def verdicts(spark, pages, links=None, rules=RULES):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    links = None if links is None else spark.createDataFrame(links, "url string, target string")
    found = judged_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string"), links).collect()
    assert len(found) == len(pages)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_the_longest_rule_decides(spark):
    pages = [(1, "https://Sub.Bad.ORG/a?b#c", ""), (2, "http://bad.org/good/1", ""), (3, "http://notbad.org", None), (4, "x://a.com/xy/", ""),
             (5, None, "<p>"), (6, "bad.org/", ""), (7, "http://a.net?u=://bad.org/", ""), (8, "http://bad.org.uk/", "")]
    assert verdicts(spark, pages) == {
        1: ("sub.bad.org", "/a", "bad.org/", "block"), 2: ("bad.org", "/good/1", "bad.org/good/", "allow"), 3: ("notbad.org", "", None, "allow"),
        4: ("a.com", "/xy/", "com/x", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("a.net", "", None, "allow"),
        8: ("bad.org.uk", "/", None, "allow")}


def test_links_in_pages_are_read_and_completed(spark):
    html = ['<link rel="canonical" href="/b?x=1&amp;y=2">', "<LINK href='//c.net/d' rel=canonical>", '<meta http-equiv="Refresh" content="0; URL=e.html">',
            '<link rel="stylesheet" href="/s.css"><meta name="url" content="url=/no">', '<link rel=canonical href=https://f.net/>']
    pages = spark.createDataFrame([(i, f"https://a.net/p/q?z", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert {r.target for r in linked_urls(pages).collect()} == {"https://a.net/b?x=1&y=2", "https://c.net/d", "https://a.net/p/e.html", "https://f.net/"}


def test_aliases_share_verdicts_and_allowing_comes_first(spark):
    at = lambda name: f"https://{name}.net/"
    links = [(at("a"), at("b")), (at("b"), at("c")), (at("c"), "http://bad.org/1"), (at("d"), "http://bad.org/1?utm_source=feed#top"),
             (at("e"), "http://bad.org/2"), (at("e"), "http://fine.org/"), (at("f"), at("g"))]
    pages = [(i, at(name), None) for i, name in enumerate("abcdefgh")] + [(10, "http://bad.org/2/", None), (11, "https://A.net#x", None)]
    found = {i: v[3] for i, v in verdicts(spark, pages, links).items()}
    assert found == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 10: "block", 11: "block"}


def test_verdicts_equal_a_walk_over_all_links(spark):
    rng = random.Random(1)
    urls = [f"https://{'bad.org' if i % 17 == 0 else 'ok.org' if i % 29 == 0 else 'n.net'}/{i}" for i in range(300)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(170)] + [(urls[i], urls[40]) for i in range(200, 260)]
    group = {u: {u} for u in urls}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]
    for i, (_, _, rule, verdict) in verdicts(spark, [(i, u, None) for i, u in enumerate(urls)], links, [("bad.org", "/", "block"), ("ok.org", "/", "allow")]).items():
        around = " ".join(group[urls[i]])
        wanted = "block" if rule == "bad.org/" or (rule is None and "bad.org" in around and "ok.org" not in around) else "allow"
        assert verdict == wanted


def test_no_pages_and_no_rules(spark):
    assert verdicts(spark, []) == {}
    assert verdicts(spark, [(1, "http://a.org/", None)], rules=[])[1][3] == "allow"
