from __future__ import annotations

import random

import numpy as np

from flowcase.llm.jobs import graded_labels
from flowcase.llm.quality_model import grade_documents, train_grades
from flowcase.llm.quality_rules import quality_verdicts
from tests.conftest import data_root
from tests.llm.texts import documents, prose, with_clashing


def slow_counts(text: str) -> tuple[int, int, int, int, int]:
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup_lines, len(covered)


def test_counts_match_their_definition_and_outliers_go(spark):
    rng = random.Random(9)
    texts: list[str | None] = [prose(rng, rng.randint(60, 300)) for _ in range(260)]
    junk = [" ".join(w + "#$%" for w in prose(rng, 150).split()) for _ in range(8)]
    twice = prose(rng, 40)
    odd = [None, "", "few words", f"{twice}\n{twice}\n{twice}", "é b  c " * 9, "\n".join(["same line"] * 15 + [prose(rng, 90)])]
    rows = texts + junk + odd
    got = {r.doc_id: r for r in quality_verdicts(with_clashing(documents(spark, rows))).collect()}
    for i, text in enumerate(rows):
        r = got[i]
        counts = slow_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)
    assert sum(got[i].kept for i in range(260)) >= 255
    assert not any(got[i].kept for i in range(260, 268))
    docs = documents(spark, texts[:3])
    assert quality_verdicts(docs.limit(0)).count() == 0
    assert quality_verdicts(docs.union(docs)).count() == 6


def test_texts_half_of_symbols_or_much_repeated_go(spark):
    rng = random.Random(10)
    good = [prose(rng, rng.randint(60, 400)) for _ in range(260)]
    good += [" & ".join(prose(rng, 50).split(" ", 3)) for _ in range(5)]
    # Made-up junk: a bar after every second word, and a passage of a seventh of the text that comes twice.
    bars = [" ".join(w + " |" * (i % 2) for i, w in enumerate(prose(rng, n).split())) for n in (30, 60, 200, 600)]
    twice = prose(rng, 280)
    repeated = f"{twice} {prose(rng, 1400)} {twice}"
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, [*good, *bars, repeated])).collect()}
    assert sum(got[i].kept for i in range(len(good))) >= len(good) - 3
    assert not any(got[i].kept or got[i].base_failed for i in range(len(good), len(got)))


def test_grades_on_held_out_documents(spark):
    root = str(data_root() / "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rated = graded_labels(spark, root, docs)
    model = train_grades(rated.where("doc_id % 4 > 0"))
    held = rated.where("doc_id % 4 = 0")
    got = grade_documents(held, model).join(held.select("doc_id", "grade"), "doc_id").toPandas()
    assert (np.diff(model.thresholds) > 0).all()
    assert (got.kept == (got.grade == 2)).mean() > 0.95
    assert got[got.grade == 0].kept.mean() < 0.05


def test_grades_of_odd_tables(spark):
    docs = documents(spark, ["good words here", None, "", "bad words here"])
    rated = spark.createDataFrame([(0, "good words here", 2), (1, "bad", 0), (2, "fair", 1), (3, "x", None)], "doc_id long, text string, grade int")
    model = train_grades(rated)
    assert {r.doc_id for r in grade_documents(with_clashing(docs), model).collect()} == {0, 1, 2, 3}
    assert grade_documents(docs.limit(0), model).count() == 0
    assert grade_documents(docs, train_grades(rated.limit(0))).count() == 4
