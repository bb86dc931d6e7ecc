"""Small made-up tables of documents for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Columns whose names the operators use for their own work.
CLASHING = ("node", "key", "block", "component", "anchor", "start", "n", "size", "shard", "total", "lines", "at", "copy")


def documents(spark, texts, source="s"):
    """Documents numbered from 0 and spread over several partitions."""
    rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def with_clashing(docs):
    from pyspark.sql import functions as F

    return docs.withColumns({c: F.lit("x") for c in CLASHING})


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences of syllables."""
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    made = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(made))
