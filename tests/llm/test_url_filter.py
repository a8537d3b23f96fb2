from kirana.llm.url_filter import judge_urls, split_url

RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block"}


def test_parts():
    assert split_url("http://A.É.org:80?x=/y") == ("a.É.org:80", "")
    assert split_url("x://b/c/d#e?f") == ("b", "/c/d")
    assert split_url("no scheme/at all") == ("", "") == split_url(None)


def test_rules_and_vocabulary(spark):
    cases = [
        ("https://www.example.org/es/1", "example.org/es/", "block"), ("https://example.org/esx", "org/", "allow"),
        ("https://notexample.org/es/", "org/", "allow"), ("https://org/", "org/", "allow"), ("https://a.org", None, "allow"),
        ("http://casino.net/", None, "block"), ("http://mycasinos.net/", None, "allow"),
        ("http://free.net/win-bonus", None, "block"), ("http://free.net/free", None, "allow"),
        (None, None, "allow"), ("", None, "allow"), ("casino", None, "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id int, url string, host string")
    rows = sorted(judge_urls(pages, RULES).collect())
    assert [(r.rule, r.verdict) for r in rows] == [c[1:] for c in cases]
    assert judge_urls(pages.limit(0)).count() == 0
