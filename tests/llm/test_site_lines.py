from __future__ import annotations

from collections import defaultdict

from flowcase.llm.site_lines import drop_boilerplate
from tests.llm.texts import SCHEMA, with_clashing


def slow(rows, share, least):
    pages, held = defaultdict(set), defaultdict(set)
    for _, text, _, site, _ in rows:
        if text is not None:
            pages[site].add(text)
            for line in text.split("\n"):
                if line.strip(" "):
                    held[site, line].add(text)
    return {
        (doc, text if text is None else "\n".join(
            x for x in text.split("\n") if not (len(held[site, x]) >= least and len(held[site, x]) > share * len(pages[site]))
        ))
        for doc, text, _, site, _ in rows
    }


def test_matches_brute_force(spark):
    rows = []
    for i in range(90):
        site = ("a", "b", None)[i % 3]
        lines = [f"line {i}", "cookies" if i % 2 else "menu", "", "rare" if i % 30 == 0 else f"x{i}"]
        rows.append((i, "\n".join(lines), "en", site, 0))
    rows += [(100 + i, "copied page\nof one site", "en", "a", 0) for i in range(50)]
    rows += [(200, None, "en", "a", 0), (201, "", "en", "a", 0), (202, "menu", "en", "b", 0), (203, "menu\n\n", "en", "new", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = drop_boilerplate(with_clashing(docs), share=0.1, least_pages=5)
    assert {(r.doc_id, r.text) for r in got.collect()} == slow(rows, 0.1, 5)
    assert got.columns[:-1] == with_clashing(docs).columns
    assert got.where("doc_id = 1").first().n_dropped == 1
    assert drop_boilerplate(docs.limit(0)).count() == 0
    assert drop_boilerplate(docs.union(docs)).count() == 2 * len(rows)


def test_lines_on_a_few_hundredths_of_the_pages_go(spark):
    every = {"all": 1, "tenth": 10, "twentieth": 20, "fortieth": 40, "hundredth": 100}
    rows = [(i, "\n".join([f"page {i}", *(x for x, n in every.items() if i % n == 0)]), "en", "a", 0) for i in range(800)]
    rows += [(1000 + i, f"small {i}\n" + "seldom" * (i < 4), "en", "b", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    left = {line for r in drop_boilerplate(docs).collect() for line in r.text.split("\n") if not line.startswith(("page", "small"))}
    assert left == {"hundredth", "seldom", ""}


def test_blank_lines_of_any_kind_stay_and_a_second_run_works(spark):
    rows = [(i, f"own {i}\r\n\r\n \t\nmenu\r\nend {i}", "en", "a", 0) for i in range(40)]
    once = drop_boilerplate(with_clashing(spark.createDataFrame(rows, SCHEMA)))
    again = drop_boilerplate(once.withColumnRenamed("lang", "row").withColumnRenamed("key", "left"))
    for got, dropped in ((once, 1), (again, 0)):
        assert {(r.doc_id, r.text, r.n_dropped) for r in got.collect()} == {(i, f"own {i}\r\n\r\n \t\nend {i}", dropped) for i in range(40)}
    assert again.columns.count("n_dropped") == 1
