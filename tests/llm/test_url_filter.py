"""URL rules against a version that tries every rule on every address."""

import itertools
import re

from cardledger.llm import url_filter

SITE_RULES = [
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
    ("a*b.org/", "block"), ("shop.example.com/x*/y", "allow"), ("odd.org/a\\Eb/", "block"), ("*/", "allow"),
]
GENERAL_RULES = ["/login/", "/*.zip", "ads-*/", "/search?", "/*?q=", "/Straße/"]
HOSTS = ["example.net", "www.Example.NET", "example.com", "shop.example.com", "notexample.net", "org", "x.org", "a-b.org", "ab.org:80", "ads-1.test", "odd.org", "straße.test", ""]
PATHS = ["", "/", "/en/1", "/EN/1", "/de/", "/fr/a.zip", "/login/", "/x1/y2", "/xy", "/search?q=1", "?q=/en/", "#/de/", "/a\\Eb/", "/Straße/", "/en\n/login/", "/a/b.zip?c"]


def fits(rule, host, rest):
    of_host, of_path = rule.split("/", 1)
    glob = lambda part, star: star.join(re.escape(p) for p in part.split("*"))
    start = r"(?:[^/?#]*\.)?" + glob(of_host, "[^/?#]*") if of_host else "[^/?#]*"
    return re.match(start + glob("/" + of_path, ".*"), host + rest, re.S) is not None


def judged(url, site_rules):
    scheme, found, after = (url or "").partition("://")
    host = re.match("[^/?#]*", after)[0] if found else ""
    rest = after[len(host):] if found else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    path = re.match("[^?#]*", rest)[0]
    sites = [(len(r), r, v) for r, v in site_rules if fits(r, host, rest)]
    general = [(len(r), r) for r in GENERAL_RULES if fits(r, host, rest)]
    if sites:
        return host, path, max(sites)[1], None, max(sites)[2]
    return (host, path, None, max(general)[1], "block") if general else (host, path, None, None, "allow")


def test_rules(spark):
    urls = [f"https://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "no scheme/en/", "://", "http://a://net/", "http://" + "a." * 20_000 + "net/", "http://example.net/en/1"]
    # Without the rule for all sites, general rules get their turn.
    for site_rules in (SITE_RULES, SITE_RULES[:-1]):
        pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
        pages = pages.unionByName(pages.where("page_id = 0"))
        got = url_filter.judge_urls(pages, url_filter.rule_table(spark, site_rules, GENERAL_RULES)).orderBy("page_id").collect()
        want = [(i, u, *judged(u, site_rules)) for i, u in enumerate(urls)]
        assert [tuple(r) for r in got] == [want[0], *want]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = url_filter.rule_table(spark, [("net/", "block")])
    assert url_filter.judge_urls(pages, rules).count() == 0
    one = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(one, rules.where("false")).collect()] == ["allow"]
