import re

import pytest

from conftest import assert_same_rows, data_root
from paddock.llm import url_filter
from paddock.llm.url_filter import SITE_RULES, Rule, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://example.org", "http://EXAMPLE.org/es/1?q=/de/", "https://a.b.example.org/en/12",
    "https://example.org/en/2", "https://badexample.org/es/1", "http://x.com/fr/", "http://x.com/de/a#b", "http://x.com/de",
    "http://com/de/1", "ftp://shop.net/a?x=http://y.com/de/", "http://x.com/fr/é\n/de/", "http://x.com/fr/", "a://b.org/c://d.com/de/",
]


def by_trying_every_rule(url, rules, default):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else default


@pytest.mark.parametrize("rules", [SITE_RULES, (Rule("block", "a-b.net", "/x.y/"), Rule("block", "net", "/"))])
def test_judged_as_by_trying_every_rule(spark, rules):
    urls = [*URLS, "http://a-b.net/x.y/1", "http://a-b.net/xzy/1", "http://c.a-b.net/x.y/"]
    pages = spark.createDataFrame([(i % 15 or None, u, "h", "r") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, rule string")
    got = sorted(map(tuple, judge_urls(pages, rules, "block").collect()), key=repr)
    assert got == sorted(((i % 15 or None, *by_trying_every_rule(u, rules, "block")) for i, u in enumerate(urls)), key=repr)


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_rule_without_path_is_refused(spark):
    with pytest.raises(ValueError):
        judge_urls(spark.createDataFrame([], "page_id long, url string"), [Rule("block", "org", "")])


def test_whole_table_matches_sql(spark, sf001):
    import duckdb
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{data_root()}/sf0.01/pages.parquet'")
    assert_same_rows(url_filter.run_url_verdicts(spark, sf001), con.sql(url_filter.URL_VERDICTS_SQL).df())
