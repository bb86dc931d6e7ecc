"""Main text of small sites: marked articles, repeated runs in plain elements, copies and odd pages."""

from __future__ import annotations

import random

import pytest

from flowcase.llm.main_text import extract_main_text
from tests.llm.texts import prose

SCHEMA = "page_id long, url string, html string, host string, repeated string"


def texts(spark, pages, parts=4):
    rows = [(i, url, html, "x", "x") for i, (url, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())
    return [got[i].text for i in range(len(pages))]


def test_article_keeps_all_but_marked_boilerplate(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body class='has-sidebar'>"
        "<nav><ul><li>Home</li></ul></nav><div class='ad'>Buy now.</div><article><h1>A &amp; B</h1><p><b>One\n  two&nbsp;three.<br>"
        "<p>Four <i>fi</i>ve.</p><aside>Read on</aside><div id='cookie-notice'>We use cookies</div><form>Mail</form>"
        "<section class='comments'><p>First!</p></section></article><footer>&copy; us</footer>"
    )
    assert texts(spark, [("http://a.example/1", page)] * 3) == ["A & B\nOne two three.\nFour five."] * 3


@pytest.mark.parametrize("parts", [1, 7])
def test_runs_shared_by_pages_of_a_site_go_where_no_article_is_marked(spark, parts):
    rng = random.Random(3)
    head, foot = prose(rng, 12), prose(rng, 9)
    own = [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    site = [("http://a.example/x", f"<div>{head}</div><div>{text}</div><div>{foot}</div>") for text in own]
    other = [("http://b.example/x", f"<div>{head}</div><div>{own[0]}</div>")]
    assert texts(spark, site + other, parts) == [*own, f"{head}\n{own[0]}"]


def test_whole_copies_and_repeated_article_text_stay(spark):
    text = prose(random.Random(4), 40)
    plain, marked = ("http://a.example/1", f"<p>{text}</p>"), ("http://c.example/1", f"<main><p>{text}</p></main><p>Next</p>")
    assert texts(spark, [plain, plain, marked, marked]) == [text] * 4


def test_odd_pages(spark):
    long = prose(random.Random(5), 60_000)
    pages = [None, "", "<", "just text & more", "<p>a</p></div></p><p>b", "<!-- x -->", "<nav>only a menu</nav>", f"<article>{long}"]
    got = texts(spark, [(None, p) for p in pages])
    assert got == ["", "", "<", "just text & more", "a\nb", "", "", long]


def test_repeated_rows_count_as_one_page(spark):
    text = prose(random.Random(6), 20)
    df = spark.createDataFrame([(1, "http://a.example", f"<p>{text}</p>", "x", "x")] * 3, SCHEMA)
    assert [r.text for r in extract_main_text(df).collect()] == [text] * 3
    assert extract_main_text(df.where("false")).count() == 0
