import re

from feeledger.llm import url_rules

# Made-up urls, with odd ones.
URLS = ["http://com/", "https://Example.com/en/a?x#y", "https://www.example.com/en/1", "http://a.www.example.com/en/",
        "http://m.example.com/de/1", "http://x.net/es/9", "http://net/fr/", "http://x.net/en", "http://xnet/fr/",
        "http://x.com", "http://x.com?q=/en/", "http://badexample.com/en/", "ftp://example.com:80/en/", "no scheme", "",
        None, "a://b://example.com/en/", "http://example.com./en/", "http:///en/", "http://comx.org/", "http://é.com/é",
        "http://x.example.com/en/\nz", "http://WWW.EXAMPLE.COM/EN/"]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("m.example.com", "", "block"), (None, "/", "block")]


def by_hand(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in RULES
            if h and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_fitting_rule_wins(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) * 2, "page_id long, url string") \
        .selectExpr("*", "'x' AS host", "'y' AS verdict")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules, parts=3).select("row.page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *by_hand(u))) for i, u in list(enumerate(URLS)) * 2)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(URLS)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
