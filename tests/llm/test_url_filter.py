"""Hosts, paths and rules against plain string code; learned verdicts on made-up hosts."""

from rillet.llm.url_filter import RULES, judged

URLS = [None, "", "no scheme/en/", "http://", "HTTP://WWW.Example.COM/en/1?x=/y#z", "a://b://c/d",
        "https://example.com/en/", "https://example.com/en", "https://m.example.com/en/2#t",
        "http://badexample.com/en/2", "http://shop.net/es/7", "http://shop.net/fr/x?y", "http://shop.net/de/x",
        "http://net", "http://x.org?q=1/es/", "//example.com/en/", "http://ÄB.com/\nnew"]


def plainly(url):
    host = path = ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0])
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(0, None, "x"), (None, URLS[4], "x")]
    got = judged(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = plainly(URLS[r.page_id if r.page_id is not None else 4])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (RULES[rule] if rule else r.verdict) and r.verdict in ("allow", "block")


def test_unruled_urls_follow_templates_of_ruled_ones(spark):
    rules = {"a.com/ads/": "block", "a.com/": "allow", "b.com/": "allow"}
    urls = [f"http://{h}/{s}/item{k}" for h in ("a.com", "b.com", "c.org") for k in range(60)
            for s in (("ads", "news") if h != "b.com" else ("news",))]
    urls += [f"http://c.org/user/{chr(97 + k % 26)}{chr(97 + k // 26)}q" for k in range(100)]
    got = judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for r in got:
        assert r.verdict == ("block" if r.path.startswith("/ads/") else "allow")
    assert judged(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
