"""Parsing, rule choice, and what the trees learn from labelled URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.llm.url_filter import filter_urls


def test_hosts_paths_and_rules(spark):
    # Made-up URLs with what each must give.
    cases = [
        ("http://EXAMPLE.org/es/1", "example.org", "/es/1", "example.org/es/"),
        ("http://a.example.org/en/12?x=1", "a.example.org", "/en/12", "example.org/en/1"),
        ("http://example.org/en/2#t", "example.org", "/en/2", "org/"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("http://x.com/de/1", "x.com", "/de/1", "com/de/"),
        ("http://x.com/fr/?q=http://y.org/", "x.com", "/fr/", "com/fr/"),
        ("http://x.org", "x.org", "", None), ("http://x.org?a", "x.org", "", None),
        ("x.org/de/", "", "", None), (None, "", "", None), ("", "", "", None), ("://", "", "", None),
        ("http://É.Org/ü", "É.org", "/ü", "org/"), ("http://net/" + "a" * 50_000, "net", "/" + "a" * 50_000, None),
    ]
    rows = [(i, c[0], "own") for i, c in enumerate(cases)] + [(0, cases[0][0], "own"), (None, "http://z.net/", "own")]
    got = filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string")).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for i, (_, host, path, rule) in enumerate(cases):
        assert (by_id[i].host, by_id[i].path, by_id[i].rule) == (host, path, rule)
        assert by_id[i].verdict in ("allow", "block")
    assert [by_id[i].verdict for i in range(6)] == ["block", "block", "allow", "allow", "block", "allow"]


def test_model_learns_from_labelled_urls(spark):
    rules = [("block", "ads.test/"), ("allow", "news.test/")]
    rows = [(i, f"http://ads.test/{i * 7919}{i * 104729}?a={i}&b=2&c=3") for i in range(200)]
    rows += [(200 + i, f"http://news.test/story/page{'abcdefgh'[i % 8]}") for i in range(200)]
    rows += [(1000, "http://other.test/99812730019?x=1&y=2&z=3"), (1001, "http://other.test/story/paged")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert (got[1000].verdict, got[1001].verdict) == ("block", "allow")
    assert got[1000].rule is None and got[1000].blocked_score > 0.5 > got[1001].blocked_score


def test_copies_of_one_url_do_not_fill_the_sample(spark):
    rules = [("block", "ads.test/"), ("allow", "news.test/")]
    urls = [f"http://ads.test/{i * 7919}{i * 104729}?a={i}&b=2&c=3" for i in range(200)]
    urls += [f"http://news.test/story/page{'abcdefgh'[i % 8]}{'abcdefgh'[i // 8 % 8]}" for i in range(64)]
    first = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first().url
    urls += [first] * 500 + ["http://other.test/99812730019?x=1&y=2&z=3", "http://other.test/story/paged"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, rules, max_training_urls=150).collect()}
    assert (got[len(urls) - 2], got[len(urls) - 1]) == ("block", "allow")


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "page_id bigint, url string")
    assert filter_urls(empty).collect() == []
    one = spark.createDataFrame([(1, "http://a.net/"), (2, "http://x.com/de/")], "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in filter_urls(one).collect()} == {1: "block", 2: "block"}
