from __future__ import annotations

from urllib.parse import urlsplit

from flowcase.llm.jobs import URL_RULES
from flowcase.llm.url_filter import LABELLED_URLS, filter_urls, train_url_model
from tests.llm.texts import with_clashing


def test_rules_hosts_and_model(spark):
    urls = [
        "https://WWW.Example.com/en/1?q=://x", "http://a.example.com/en/2", "http://a.example.com/fr/2", "https://b.net/fr/x#top",
        "https://net/es/", "https://b.net/fr", "no scheme", None, "https://cheap-casino.example.org/en/5", "https://garden.example.org/en/5",
        "https://notnet/es/1", "ftp://x.org?q=/es/", "://",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"https://{u}", y) for u, y in LABELLED_URLS], "url string, label int")
    got = {r.page_id: r for r in filter_urls(with_clashing(pages), labelled, URL_RULES).collect()}
    assert [got[i].rule for i in range(6)] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/", "net/es/", None]
    assert [got[i].verdict for i in range(5)] == ["allow", "block", "allow", "block", "block"]
    assert (got[8].verdict, got[9].verdict, got[10].rule) == ("block", "allow", None)
    for i in (0, 1, 2, 3, 4, 5, 8, 11):
        parts = urlsplit(urls[i])
        assert (got[i].host, got[i].path) == (parts.netloc.lower(), parts.path)
    assert (got[6].host, got[7].host, got[12].path) == ("", "", "")
    assert filter_urls(pages.limit(0), labelled, URL_RULES).count() == 0
    assert filter_urls(pages, labelled.limit(0), URL_RULES).count() == len(urls)


def test_held_out_accuracy():
    rows = [(u.partition("/")[0], "/" + u.partition("/")[2], y) for u, y in LABELLED_URLS]
    right = 0
    for fold in range(5):
        model = train_url_model([r for i, r in enumerate(rows) if i % 5 != fold])
        right += sum((model.score(h, p) > 0) == y for i, (h, p, y) in enumerate(rows) if i % 5 == fold)
    assert right >= 0.75 * len(rows)
