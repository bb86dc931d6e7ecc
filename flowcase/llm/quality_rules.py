"""Quality rules: fixed bounds, then robust outliers among text statistics.

Each text gets a few counts and, from them, a vector of transformed
statistics.  Per language and source, the centre and covariance of the most
concentrated three quarters of the vectors are estimated (the minimum
covariance determinant, by concentration steps), and texts whose squared
Mahalanobis distance is too large are rejected.  Every step is a partial
aggregate over all rows, so a source with much of the corpus is no single
task.
"""

from __future__ import annotations

import string
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.llm.text_batches import attach, map_texts
from flowcase.session import land

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
BLANKS = " \t\n\v\f\r"

# Least spread of each statistic: smaller differences say nothing about quality.
# In order: log word length, log symbols per hundred words, shares of repeated
# lines, of repeated words and of capitals.
# With these and TAIL, about ten symbols per hundred words are too many where
# others have none, and so is a fifth of the words in repeats.
FLOORS = (0.1, 0.45, 0.05, 0.04, 0.05)

# Groups with fewer texts use the estimate of their language.
GROUP_ROWS = 200

# Share of a group's texts in its concentrated core, and the bound that only
# this share of ordinary texts passes.
CORE = 0.75
TAIL = 1e-4
STEPS = 3

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_window_words(words: list[str], size: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``size`` words that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    starts = defaultdict(list)
    for i, w in enumerate(windows):
        starts[w].append(i)
    covered = np.zeros(len(words) + 1, int)
    for found in starts.values():
        if len(found) > 1:
            np.add.at(covered, found, 1)
            np.add.at(covered, np.array(found) + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str) -> tuple[list[int], list[float]]:
    """The counts of a text and its transformed statistics."""
    words = text.encode("utf-8", "surrogatepass").split()  # ASCII white space only
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS[1:-1]))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_window_words(words)
    capitals = sum(map(text.count, string.ascii_uppercase))
    # Added counts keep short texts from looking extreme by chance.
    stats = [
        float(np.log((chars + 500) / (n + 100))),
        float(np.log1p(100 * symbols / (n + 50))),
        dup_lines / (len(lines) + 10),
        repeated / (n + 50),
        capitals / (chars + 200),
    ]
    return [n, chars, symbols, dup_lines, repeated], stats


def _distance(dims: int) -> Column:
    gap = [F.col("stats")[i] - F.col("centre")[i] for i in range(dims)]
    terms = [
        gap[i] * gap[j] * F.col("precision")[i * dims + j] * (1 if i == j else 2) for i in range(dims) for j in range(i, dims)
    ]
    return sum(terms[1:], terms[0])


def _shapes(moments: DataFrame, dims: int) -> DataFrame:
    """Per group, the centre and inverse covariance from counts, sums and sums of products."""

    def solve(batches):
        for batch in batches:
            centres, precisions = [], []
            for n, sums, products in zip(*(batch[k].to_pylist() for k in ("n", "sums", "products")), strict=True):
                mean = np.array(sums) / n
                cov = np.zeros((dims, dims))
                cov[np.triu_indices(dims)] = products
                cov = np.triu(cov) + np.triu(cov, 1).T
                cov = 1.9 * (cov / n - np.outer(mean, mean)) + np.diag(np.square(FLOORS))  # a core is narrower than its group
                centres.append(mean.tolist())
                precisions.append(np.linalg.inv(cov).ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["pool"], pa.array(centres, pa.list_(pa.float64())), pa.array(precisions, pa.list_(pa.float64()))],
                ["lang", "pool", "centre", "precision"],
            )

    return moments.mapInArrow(solve, "lang string, pool string, centre array<double>, precision array<double>")


def robust_shapes(stats: DataFrame, steps: int = STEPS, core: float = CORE) -> DataFrame:
    """Centre and precision per ``(lang, pool)`` of the texts that lie closest together.

    The first centre is the median with the least spreads.  Each step then
    takes the ``core`` share of texts nearest to the last centre, cut at a
    step of a fixed distance scale, and fits centre and covariance to them,
    which never raises the covariance determinant.
    """
    dims = len(FLOORS)
    first = F.array(*[F.lit(float(1 / f**2 if i == j else 0)) for i, f in enumerate(FLOORS) for j in range(dims)])
    shapes = stats.groupBy("lang", "pool").agg(
        F.array(*[F.percentile_approx(F.col("stats")[i], 0.5, 1000) for i in range(dims)]).alias("centre")
    ).withColumn("precision", first)
    for _ in range(steps):
        placed = attach(stats, shapes, ["lang", "pool"], F.col("doc_id")).withColumn("_d", _distance(dims))
        placed = placed.withColumn("_step", F.floor(F.log2(F.col("_d") + 1e-3) * 8).cast("int"))
        counts = placed.groupBy("lang", "pool", "_step").agg(F.count(F.lit(1)).alias("_n"))
        group = Window.partitionBy("lang", "pool")
        before = F.coalesce(F.sum("_n").over(group.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        cuts = counts.withColumn("_in", before < core * F.sum("_n").over(group)).where("_in")
        cuts = cuts.groupBy("lang", "pool").agg(F.max("_step").alias("_last"))
        near = attach(placed, cuts, ["lang", "pool"], F.col("doc_id")).where(F.col("_step") <= F.col("_last"))
        s = [F.col("stats")[i] for i in range(dims)]
        moments = near.groupBy("lang", "pool").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(x) for x in s]).alias("sums"),
            F.array(*[F.sum(s[i] * s[j]) for i in range(dims) for j in range(i, dims)]).alias("products"),
        )
        shapes = land(_shapes(moments, dims), "shapes")
    return shapes


def distance_bound(dims: int = len(FLOORS), tail: float = TAIL) -> float:
    """Upper quantile of the chi-square distribution (Wilson-Hilferty)."""
    z, c = NormalDist().inv_cdf(1 - tail), 2 / (9 * dims)
    return dims * (1 - c + z * c**0.5) ** 3


def quality_verdicts(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Judge every text: ``doc_id``, its counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with under 20 words or over 30 % of its words
    in repeated windows.  Of the rest, outliers of their language and source
    are not kept; sources with under ``group_rows`` texts are judged with
    their language.  A null text has no words.  Null languages and sources
    are groups of their own, repeated rows get equal results, other columns
    are ignored, and an empty table gives an empty result.
    """

    def count(columns: list[list]) -> list[list]:
        ids, langs, sources, texts = columns
        found = [text_counts(t) for t in texts]
        counts = zip(*(c for c, _ in found), strict=True) if found else [[]] * 5
        return [ids, langs, sources, *map(list, counts), [s for _, s in found]]

    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")))
    rows = land(
        map_texts(texts, count, f"doc_id long, lang string, source string, {COUNTS}, stats array<double>"), "text_counts"
    )
    rows = rows.withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    judged = rows.where(~F.col("base_failed"))
    sizes = judged.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_size"))
    own = F.when(F.col("_size") >= group_rows, F.concat(F.lit("="), F.coalesce("source", F.lit("")))).otherwise("")
    rows = land(
        attach(rows, sizes, ["lang", "source"], F.col("doc_id")).withColumn("pool", own).drop("_size"), "pooled_counts"
    )
    shapes = robust_shapes(rows.where(~F.col("base_failed")).select("doc_id", "lang", "pool", "stats"))
    placed = attach(rows, shapes, ["lang", "pool"], F.col("doc_id")).withColumn("distance", _distance(len(FLOORS)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= distance_bound(), F.lit(True))
    return placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", kept.alias("kept"),
    )
