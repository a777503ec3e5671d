import re
from collections import defaultdict

import pytest

from adpulse.llm.url_filter import host_links, judge_pages, spread

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/es/", "block")]


def rule_table(spark, rules=RULES):
    return spark.createDataFrame(rules, "rule string, verdict string")


def page_table(spark, rows):
    """The extra columns have names that the filter also uses."""
    data = [(i, url, html, "x", "y") for i, (url, html) in enumerate(rows)]
    return spark.createDataFrame(data, "page_id long, url string, html string, host string, rules string")


def judged(spark, pages, rules=RULES):
    found = judge_pages(pages, rule_table(spark, rules), host_links(pages)).collect()
    return {r["row"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}


def decided(host, path, rules=RULES):
    """The longest rule that fits, by looking at each rule."""
    fits = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith(slash + rest):
            fits.append((len(rule), verdict, rule))
    return max(fits, default=(0, None, None))[1:]


def test_longest_rule_decides(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "b.net", "net", "b.org", "É.com"]
    paths = ["", "/", "/en", "/en/", "/EN/1", "/en/1?x=/es/", "/es/#a", "?/en/", "/es/2\n3"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no-scheme.com/en/", "://", "a://example.com/en/b://c.net/es/", "http://example.com/en/" + "x" * 50_000]
    pages = page_table(spark, [(u, None) for u in urls])
    got = judged(spark, pages)
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        host, path = re.fullmatch("([^/?#]*)([^?#]*).*", rest, re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        verdict, rule = decided(host, path)
        assert got[i][:3] == (host, path, rule), url
        assert verdict in (None, got[i][3])


def test_links_are_hosts_that_other_hosts_name(spark):
    html = """<a href="/local"><a HREF = 'https://B.org/x'><img src=//c.org?q><a href="http://a.org/self"><a href='https://b.org'>http://text.org"""
    pages = page_table(spark, [("http://a.org/1", html), ("http://A.org/2", '<a href="http://b.org">'), (None, html), ("http://d.org", None)])
    assert sorted(map(tuple, host_links(pages).collect())) == [("a.org", "b.org", 2), ("a.org", "c.org", 1)]


def scores(links, seeds, damping=0.85, rounds=6):
    """The same sums over a dictionary."""
    total = defaultdict(lambda: [0.0, 0.0])
    for way, (verdict, giver, taker) in enumerate((("allow", 0, 1), ("block", 1, 0))):
        given = defaultdict(int)
        for link in links:
            given[link[giver]] += link[2]
        now = {h: 1.0 for h, v in seeds if v == verdict}
        for _ in range(rounds + 1):
            following = defaultdict(float)
            for h, s in now.items():
                total[h][way] += s
            for link in links:
                following[link[taker]] += damping * now.get(link[giver], 0) * link[2] / given[link[giver]]
            now = following
    return total


def test_scores_equal_sums_over_a_dictionary(spark):
    links = [(f"h{i}", f"h{(i * k + k) % 12}", 1 + (i * k) % 5) for i in range(12) for k in (1, 2, 5) if i != (i * k + k) % 12]
    links = [(a, b, n) for (a, b), n in {(a, b): n for a, b, n in links}.items()]
    seeds = [("h0", "allow"), ("h3", "allow"), ("h5", "block"), ("alone", "block")]
    got = spread(spark.createDataFrame(links, "source string, target string, pages long"), spark.createDataFrame(seeds, "host string, verdict string"), tolerance=0, rounds=6)
    want = scores(links, seeds)
    got = {r["host"]: (r["trust"], r["distrust"]) for r in got.collect()}
    for host, both in want.items():
        if max(both) > 0:
            assert got[host] == pytest.approx(both, abs=1e-6)


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    link = '<a href="https://{}/">'.format
    rows = [(f"http://bad{i}.net/es/{i}", None) for i in range(4)] + [("http://good.com/1", link("friend.org"))]
    rows += [("http://farm.org/1", "".join(link(f"bad{i}.net") for i in range(4))), ("http://friend.org/1", link("plain.org")), ("http://plain.org/", None)]
    got = judged(spark, page_table(spark, rows * 3))
    verdicts = {host: verdict for host, _, _, verdict in got.values()}
    assert verdicts == {"bad0.net": "block", "bad1.net": "block", "bad2.net": "block", "bad3.net": "block", "good.com": "allow",
                        "farm.org": "block", "friend.org": "allow", "plain.org": "allow"}


def test_paths_of_a_mostly_blocked_host(spark):
    rows = [("http://a.net/es/1", None)] * 3 + [("http://a.net/de/1", None)] + [("http://b.net/es/1", None)] + [("http://b.net/de/1", None)] * 2
    got = judged(spark, page_table(spark, rows))
    assert [got[i][2:] for i in (0, 3, 4, 5)] == [("net/es/", "block"), (None, "block"), ("net/es/", "block"), (None, "allow")]


def test_empty_tables(spark):
    pages = page_table(spark, [("http://a.com/", None)])
    assert judged(spark, pages.limit(0)) == {}
    assert judged(spark, pages, [("x/", "block")])[0] == ("a.com", "/", None, "allow")
    assert judge_pages(pages, rule_table(spark).limit(0), host_links(pages)).first()["verdict"] == "allow"
