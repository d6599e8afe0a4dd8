"""The URL filter against plain Python on odd URLs, and on small made-up hosts whose verdicts are worked out by hand."""

from estatetrack.llm import url_filter

URLS = [
    None, "", "no scheme", "://", "http://A.Example.COM/en/1?x=/y#z", "http://www.example.com/en/2", "https://deep.www.example.com/en/",
    "http://example.com", "http://example.com/EN/3", "http://notexample.com/en/4", "http://b.net/es/5", "http://b.net/es", "http://net/fr/#a",
    "http://b.org?q=http://b.net/es/", "http://é.Ö.com/\n/x", "ftp://c.org/a//b/" + "long/" * 5000, "http://b.org://x/y",
]


def _plain(url):
    """Host, path and rule by string methods."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path, fitting = slash + path, []
    for rule in url_filter.RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append(rule)
    return host, path, max(fitting, key=len, default=None)


def test_rules_equal_string_methods(spark):
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(URLS)] + [(1, "", "z")], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        host, path, rule = _plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == url_filter.RULES.get(rule, "allow")


def test_templates_take_over_what_rules_say_of_a_host(spark):
    def pages(host, section, n):
        return [(f"http://{host}/{section}/{i}",) for i in range(n)]

    rows = (pages("a.net", "es", 40) + pages("a.net", "fr", 40) + pages("a.net", "en", 40)  # all ruled sections are blocked
            + pages("b.net", "es", 3) + pages("b.net", "en", 40)  # too few ruled pages to tell
            + pages("c.org", "en", 40))  # none
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string").selectExpr("1L AS page_id", "url")).where("rule is null")
    verdicts = {(r.host, r.verdict) for r in found.collect()}
    assert verdicts == {("a.net", "block"), ("b.net", "allow"), ("c.org", "allow")}


def test_branches_that_differ_keep_templates_of_their_own(spark):
    shapes = spark.createDataFrame(
        [("h", ["good", "0"], 500, 100, 0), ("h", ["bad", "0"], 500, 100, 100), ("h", ["bad", "new"], 300, 0, 0), ("h", ["rare", "0"], 1, 0, 0)],
        "host string, shape array<string>, n long, ruled long, blocked long")
    assert {tuple(r["shape"]) for r in url_filter.rejected_shapes(shapes).collect()} == {("bad", "0"), ("bad", "new")}


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
