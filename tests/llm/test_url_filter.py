"""Rules on odd urls, and trust and distrust that follow links."""

from turnolog.llm import url_filter as u


def page(i, url, *links):
    return i, url, "".join(f'<a href="{x}">x</a>' for x in links)


def test_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/#x/y": ("example.net", "/fr/", "net/", "block"),
        "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://m.example.com/de/a://b": ("m.example.com", "/de/a://b", "example.com/de/", "block"),
        "x://some.org/fr/?a#b": ("some.org", "/fr/", "org/fr/", "allow"),
        "x://some.org/FR/": ("some.org", "/FR/", None, "allow"),
        "x://none.net": ("none.net", "", None, "block"),
        "x://quiet.com?://z/": ("quiet.com", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow")}
    rows = [(i, url, None) for i, url in enumerate(cases)] + [(99, "http://none.net/", None)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in u.judged(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert u.judged(docs.limit(0)).collect() == []


def test_links_spread_trust_and_distrust(spark):
    rows = [page(1, "http://spam.net/", "http://other.net/"), page(2, "http://Farm.com/", "http://spam.net/a", "HTTP://SPAM.net"),
            page(3, "http://far.com/", "http://farm.com/"), page(4, "http://good.org/fr/", "http://friend.com/x", "/local"),
            page(5, "http://friend.com/", "http://spam.net/"), page(6, "http://alone.com/", "http://alone.com/")]
    out = u.judged(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.host: r.verdict for r in out.collect()} == {
        "spam.net": "block", "farm.com": "block", "far.com": "block", "good.org": "allow", "friend.com": "allow", "alone.com": "allow"}


def test_blocked_hosts_without_pages_and_long_chains(spark):
    # h30 links to a blocked host that was never crawled, and each other host to the next one.
    rows = [page(i, f"http://h{i}.com/", f"http://h{i + 1}.com/" if i < 30 else "http://never-crawled.net/x") for i in range(1, 31)]
    rows += [(99, "http://h1.com/" + "x" * 100_000, None), rows[0]]
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows], "page_id long, url string, html string, `Trust me` string, HOST int")
    out = u.judged(docs).collect()
    assert len(out) == 32 and {r.verdict for r in out} == {"block"}


def test_ranks_match_a_plain_power_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3), ("c", "e", 1)]
    seeds = {"trust": ["a"], "distrust": ["e", "b"]}
    found = {r.host: (r.trust, r.distrust) for r in u.spread(
        spark.createDataFrame(links, "source string, target string, n long"),
        spark.createDataFrame([(h, k) for k, hosts in seeds.items() for h in hosts], "host string, kind string"), tolerance=1e-9).collect()}
    for place, (kind, hosts) in enumerate(seeds.items()):
        edges = [(s, t, n) if kind == "trust" else (t, s, n) for s, t, n in links]
        start = {h: 1 / len(hosts) for h in hosts}
        ranks = dict(start)
        for _ in range(300):
            new = {h: 0.15 * r for h, r in start.items()}
            for s, t, n in edges:
                new[t] = new.get(t, 0) + 0.85 * ranks.get(s, 0) * n / sum(m for x, _, m in edges if x == s)
            ranks = new
        for host in "abcde":
            assert abs(found.get(host, (0, 0))[place] - ranks.get(host, 0)) < 1e-8
