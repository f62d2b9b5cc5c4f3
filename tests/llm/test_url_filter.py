from tidewatch.llm import url_filter

PAGES = "page_id long, url string, host int, verdict string"


def judged(spark, urls):
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    rows = spark.createDataFrame([(i, url, 0, "old") for i, url in enumerate(urls)], PAGES)
    return {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(rows, rules).collect()}


def test_longest_rule_wins(spark):
    urls = [
        "https://A.Example.ORG/es/1?q=/x", "http://example.org/en/17#top", "http://example.org/en/2", "http://org/", "http://myexample.org/es/1", "http://x.org",
        "http://a.com/de/", "http://a.com/fr/x://y", None, "", "no url", "://", "http://a.com/de/", "http://a.net/\nb?c",
    ]
    found = judged(spark, urls)
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][1:] == ("/en/17", "example.org/en/1", "block")
    assert found[2][2:] == found[3][2:] == found[4][2:] == ("org/", "allow")
    assert found[5][:3] == ("x.org", "", None)
    assert found[6] == found[12] == ("a.com", "/de/", "com/de/", "block")
    assert found[7] == ("a.com", "/fr/x://y", "com/fr/", "allow")
    assert [found[i] for i in (8, 9, 10, 11)] == [("", "", None, "allow")] * 4
    assert found[13][:3] == ("a.net", "/\nb", None)


def test_mined_combinations_judge_the_rest(spark):
    urls = [f"http://cheap{i}.com/de/pills/{i}" for i in range(40)] + [f"http://site{i}.org/news/{i}" for i in range(60)]
    found = judged(spark, [*urls, "http://new.net/de/pills/7", "http://new.net/news/7"])
    assert found[100][2:] == (None, "block")
    assert found[101][2:] == (None, "allow")


def test_empty_table(spark):
    assert judged(spark, []) == {}
