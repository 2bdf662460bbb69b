import re

from latelens.llm.urls import RULES, judge_urls

URLS = [None, "", "no address", "http://", "https://a.example.NET/en/1", "https://example.net/en", "https://x.net",
        "https://x.net/", "ftp://x.net?q=/a", "http://badexample.net/en/", "http://www.example.com/de/5?x#y",
        "http://example.com/DE/5", "http://fr.org/fr/", "http://ÉX.org/fr/a b", "a://b://c/d", "http://net/x",
        "http://best-casino.test/en/1", "http://cityhistory.test/en/1", "http://u@h:80/p\nq#r", "http://org/fr/x", "x" * 50_000,
        "http://long.test/" + "de/x" * 250_000]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id long, url string, host string, rule int")
    got = {r.page_id: r for r in judge_urls(df).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_the_model_tells_held_out_addresses(spark):
    blocked = ["casino-bonus.test/en/1", "www.spam-pills.test/de/77", "free-bets.test/fr/3", "m.ads-click.test/x"]
    allowed = ["oldhistory.test/en/1", "www.weatherbook.test/de/77", "m.museums.test/fr/3", "blog.therapy.test/x"]
    df = spark.createDataFrame([(i, "http://" + u) for i, u in enumerate(blocked + allowed)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(df).orderBy("page_id").collect()] == ["block"] * 4 + ["allow"] * 4


def test_own_labels_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "http://a.test/x"), (1, "http://a.test/x")], "page_id long, url string")
    one_kind = spark.createDataFrame([("http://b.test/", "block"), (None, None)], "url string, verdict string")
    assert [r.verdict for r in judge_urls(df, labelled=one_kind).collect()] == ["allow", "allow"]
    assert judge_urls(df.limit(0)).collect() == []
