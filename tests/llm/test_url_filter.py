import random
import re

from pyspark.sql import functions as F

from panelcast.llm import url_filter
from tests.llm.rows import lower

URLS = [
    "https://en.example.org/es/1", "HTTP://EXAMPLE.org/es/", "http://badexample.org/es/x", "http://example.org/en/12?x=1#y", "http://a.com/fr/",
    "http://com/de/x", "ftp://x.com/de", None, "", "no scheme", "//half/path", "://", "a://b://c/d", "http://h?a://b/c", "http://h#f",
    "http://ÉCOLE.org/", "http://x.net\n/y?z", "http://org", "http://org/" + "a" * 100_000]


def expected(url):
    parts = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    fits = [r for r in url_filter.RULES for domain, start in [r.split("/", 1)]
            if (host == domain or host.endswith(f".{domain}")) and path.startswith(f"/{start}")]
    return host, path, max(fits, key=len, default=None)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_hosts_paths_and_rules(spark):
    model = url_filter.train(pages(spark, URLS).select("url", F.lit(None).cast("boolean").alias("blocked")))
    got = url_filter.judge(pages(spark, URLS).selectExpr("*", "'own' AS verdict", "'own' AS suffix"), url_filter.RULES, model).collect()
    for r in got:
        assert (r.host, r.path, r.rule) == expected(r.url)
        assert r.verdict == url_filter.RULES.get(r.rule, "allow") and r.suffix == "own"
    assert len(got) == len(URLS)


def test_trees_learn_lexical_signs(spark):
    """Made-up spam has digits, depth and parameters; held-out pages are judged right."""
    def urls(seed, n):
        rnd = random.Random(seed)
        word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
        good = [(f"http://{word()}.net/{word()}", False) for _ in range(n)]
        bad = [(f"http://{word()}.net/{rnd.randrange(10**9)}/{rnd.randrange(10**9)}/{word()}?a={rnd.random()}&b=2", True) for _ in range(n)]
        return good + bad

    model = url_filter.train(spark.createDataFrame(urls(1, 200), "url string, blocked boolean"), trees=5)
    test = urls(2, 50)
    got = url_filter.judge(pages(spark, [u for u, _ in test]).selectExpr("*", "1 AS features", "2 AS length"), {}, model)
    right = sum((r.verdict == "block") == test[r.page_id][1] and 0 <= r.block_score <= 1 for r in got.collect())
    assert right >= 98
    assert url_filter.judge(pages(spark, URLS), url_filter.RULES, model).count() == len(URLS)
    assert url_filter.judge(pages(spark, URLS).limit(0), url_filter.RULES, model).count() == 0


def test_suffix_rates_cover_all_labelled_urls(spark):
    """Many made-up hosts, far more than the sample holds."""
    urls = spark.range(6000).selectExpr("concat('http://www.h', id % 2000, '.net/', id) AS url", "id % 2000 < 500 AS blocked")
    model = url_filter.train(urls, sample=300, trees=2)
    rows = {r.suffix: r for r in model.suffixes.collect()}
    assert len(rows) == 2000 and {r.n for r in rows.values()} == {3}
    assert model.blocked_share == 1501 / 6002
    assert rows["h7.net"].rate > model.blocked_share > rows["h1999.net"].rate
    seen = url_filter.lexical_features(pages(spark, ["http://h7.net/", "http://new.org/"]), "url", model.suffixes, model.blocked_share, "f")
    assert {r.page_id: r.f.suffix_rate for r in seen.collect()} == {0: rows["h7.net"].rate, 1: model.blocked_share}


def test_a_sample_without_a_choice_leaves_the_common_verdict(spark):
    """Copies of one URL are sampled together, so the sample can be empty."""
    rows = spark.range(1000).selectExpr("'http://a.net/' AS url", "id > 0 AS blocked")
    model = url_filter.train(rows, sample=1)
    assert {r.verdict for r in url_filter.judge(pages(spark, URLS), {}, model).collect()} == {"block"}


def test_one_kind_of_label_decides_for_all(spark):
    model = url_filter.train(spark.createDataFrame([("http://a.net/", True)] * 3, "url string, blocked boolean"))
    assert {r.verdict for r in url_filter.judge(pages(spark, URLS), {}, model).collect()} == {"block"}
