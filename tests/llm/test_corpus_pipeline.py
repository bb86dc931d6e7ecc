"""Each stage of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as P
from tests.llm.texts import SCHEMA, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, noise that is rated low, copies, a shared menu line and a leaked benchmark item."""
    rng = random.Random(8)
    item = prose(rng, 40)
    texts = [f"Menu of the site\n{prose(rng, 120)}" for _ in range(150)] + [" ".join(rng.choices("%$ || ## buy".split(), k=90)) for _ in range(50)]
    texts += [texts[0], texts[0], f"{prose(rng, 60)} {item} {prose(rng, 60)}", None]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


def test_stages_keep_their_columns_and_drop_what_they_look_for(spark, corpus):
    docs, folder = corpus
    stages = dict(P.STAGES)
    kept = {name: stages[name](spark, docs, folder) for name in ("quality", "lines", "near_duplicates", "benchmark")}
    assert all(df.columns == docs.columns for df in kept.values())
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    everything = set(range(204))
    assert ids["quality"] >= set(range(150)) and not ids["quality"] & set(range(150, 200))
    assert ids["lines"] == everything
    assert not kept["lines"].where("text like 'Menu%' or n_chars <> length(text)").count()
    assert {0} <= ids["near_duplicates"] and not {200, 201} & ids["near_duplicates"]
    assert everything - ids["benchmark"] == {202}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_whole_run_returns_the_tokens_of_what_is_left(spark, corpus):
    rows = P.run(spark, corpus[1]).collect()
    assert {r.doc_id for r in rows} >= set(range(150)) and not {200, 201, 202} & {r.doc_id for r in rows}
    assert all(r.round_trip for r in rows)
