from __future__ import annotations

import random

from flowcase.llm.benchmark_overlap import benchmark_leaks
from tests.llm.texts import documents, prose, with_clashing

QUESTION = (
    "On a sunny morning the farmer Tom picked 12 apples and gave them to Ann. "
    "Later that day Tom sold 30 kg of pears, so how many apples did Ann get from Tom in the end?"
)


def test_verbatim_and_reworded_passages(spark):
    rng = random.Random(8)
    changed = QUESTION.replace("Tom", "Bob").replace("Ann", "Eve").replace("12", "17").replace("30", "45").replace("kg", "lb")
    mixed = changed.replace("how many apples did Eve", "how many apples did Joe")
    item = prose(rng, 40)
    texts = [
        f"{prose(rng, 30)} {QUESTION} {prose(rng, 30)}", f"Intro. {changed} End.", f"Intro. {mixed} End.", prose(rng, 300),
        "", None, f"{prose(rng, 9)}.\n{item}", " ".join(item.split()[:10]), "12 13 14 15 16 17 18 19 20 21 22 23",
    ]
    bench = spark.createDataFrame([(1, QUESTION), (2, item), (3, "too short"), (4, None)], "item_id long, text string")
    docs = with_clashing(documents(spark, texts))
    got = {(r.doc_id, r.item_id): r.reworded for r in benchmark_leaks(docs, bench.union(bench)).collect()}
    assert got == {(0, 1): False, (1, 1): True, (6, 2): False}
    assert benchmark_leaks(docs.limit(0), bench).count() == 0
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert benchmark_leaks(docs.union(docs), bench).count() == 3


def test_each_occurrence_is_judged_by_itself(spark):
    rng = random.Random(9)
    names = [("Bob", "Eve", "17"), ("Joe", "Sue", "19")]
    first, second = (QUESTION.replace("Tom", a).replace("Ann", b).replace("12", n) for a, b, n in names)
    slip = QUESTION.replace("did Ann get", "did Eve get")
    texts = [
        f"{QUESTION} {prose(rng, 20)} {first}", f"{first} {second}", f"{prose(rng, 20)}. {slip}",
        f"{first} {second.replace('did Sue get', 'did Eve get')}", first.replace("did Eve get", "did Sue get"),
    ]
    bench = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    got = {r.doc_id: (r.reworded, r.coverage) for r in benchmark_leaks(documents(spark, texts), bench).collect()}
    assert got.keys() == {0, 1, 2, 3}
    assert got[0] == (False, 1) and got[1] == (True, 1) and got[3] == (True, 1)
    assert not got[2][0] and 0.5 < got[2][1] < 1


def test_short_items_after_headings(spark):
    items = [
        "Janet buys nine green apples at the old market today.", "Peter sold all his old tools last week.",
        "Which metal melts at room temperature?", "Who wrote Romeo and Juliet?", "What now?",
    ]
    texts = [f"Some heading\n{item}" for item in items] + [f"It ended. {item}" for item in items]
    texts += ["It ended. Maria sold all his old tools last week.", "Who wrote Hansel and Gretel?", "Which metal melts at night?"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.reworded) for r in benchmark_leaks(documents(spark, texts), bench).collect()}
    assert got == {(i + k, i, False) for i in range(4) for k in (0, 5)} | {(10, 1, True)}
