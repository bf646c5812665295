"""URLs judged by listed addresses, against a loop over the list."""

import random

from atelier.llm.urls import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain(url, rules):
    url = url or ""
    if "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=None)
    return host, path, best and best[1], best[2] if best else "allow"


URLS = [
    None, "", "no scheme", "http://", "://", "https://Example.ORG/es/x?q#f", "http://a.b.example.org/en/12", "http://notexample.org/es/",
    "http://example.org", "http://example.org?x=/es/", "http://example.org#/es/", "ftp://x.com/de/://y.org/", "http://org/", "http://com/fr",
    "http://ÉX.com/fr/é\nz", "http://example.org:80/es/", "http://a.org/" + "x" * 5000,
]


def test_rules_fit_as_listed(spark):
    rows = [(i, u, "mine", "kept") for i, u in enumerate(URLS)] + [(5, URLS[5], "again", "again")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    out = judge_urls(pages, spark.createDataFrame(RULES, "address string, verdict string")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == plain(URLS[r.page_id], RULES), URLS[r.page_id]


def test_a_long_list_with_false_positives(spark):
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abc") for _ in range(3))
    rules = sorted({(f"{name()}.{rng.choice(['com', 'org'])}/{name()[:rng.randrange(4)]}", rng.choice(["allow", "block"])) for _ in range(60)})
    rules = list(dict(rules).items())
    urls = [f"http://{name()}.{name()}.{rng.choice(['com', 'org', 'net'])}/{name()}" for _ in range(2000)]
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "address string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_list_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    none = spark.createDataFrame([], "address string, verdict string")
    assert judge_urls(pages, none).first().verdict == "allow"
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "address string, verdict string")).count() == 0
