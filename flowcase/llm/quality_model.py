"""Document quality by ordinal regression on graded ratings.

Each grade shares one weight per hashed text feature; ordered thresholds cut
the score into grades (a cumulative-link model with a logistic link).  A
document gets its expected grade and the probability of the top grade, which
selection compares with a bound.  The model is fitted on a bounded sample of
rated documents and applied to every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts, utf8

# Rated documents used for fitting, the first by hash of their id.
TRAIN_ROWS = 8_000

DIMS = 1 << 18

# A feature gets a weight if it stands in so many documents, and with grades so many standard errors off the mean.
LEAST_DOCS = 5
LEAST_SIGNAL = 8.0

SYMBOLS = (b"#", b"$", b"%", b"&", b"*", b"|", b"<", b">")

# Words remembered by a worker; the memory is emptied when full.
MEMO_WORDS = 500_000


def _bucket(feature: bytes) -> int:
    return xxhash.xxh32_intdigest(feature) % DIMS


def word_buckets(word: bytes) -> tuple[int, ...]:
    """Buckets of a word: the word itself, how it begins and how it ends, in lower case."""
    text = word.decode("utf-8", "replace").lower()
    core = text.strip(".,;:!?\"'()[]")
    return _bucket(core.encode()), _bucket(b"^" + core[:4].encode()), _bucket(b"$" + text[-2:].encode())


def shape_buckets(text: bytes, words: list[bytes]) -> list[int]:
    """Buckets of a text's length and, in tenths of its words, of its symbols, exclamation marks and stuttered words."""
    counts = (sum(map(text.count, SYMBOLS)), text.count(b"!"), sum(map(eq, words, words[1:])))
    shares = [min(-(-10 * c // (len(words) + 1)), 10) for c in counts]
    return [_bucket(b"#%d %d" % (k, s)) for k, s in enumerate([len(words).bit_length(), *shares])]


class WordFeatures(dict):
    """Buckets per word, filled on demand; with ``known``, only those in it."""

    def __init__(self, known: dict[int, float] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = word_buckets(word)
        found = self[word] = found if self.known is None else tuple(b for b in found if b in self.known)
        return found

    def of(self, text: bytes) -> set[int]:
        """Features of a whole text."""
        words = text.split()
        return {*shape_buckets(text, words), *chain.from_iterable(map(self.__getitem__, set(words)))}


@dataclass(frozen=True)
class GradeModel:
    """Shared feature weights and ascending thresholds between grades 0, 1, 2, ..."""

    weights: dict[int, float]
    thresholds: np.ndarray


def grade_probabilities(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each threshold k, one row per score."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds[None, :], -40, 40)))


def _thresholds(cut: np.ndarray) -> np.ndarray:
    """A first value and the logarithms of the gaps after it, so that the thresholds stay in order."""
    return np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])]))


def telling_features(rows: np.ndarray, buckets: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Buckets whose documents have grades well off the mean at some threshold."""
    count = np.bincount(buckets, minlength=DIMS)
    mean = above.mean(axis=0)
    spread = np.sqrt(np.maximum(count, 1)[:, None] * (mean * (1 - mean))[None, :]) + 1e-9
    gap = np.stack([np.bincount(buckets, (above[:, k] - mean[k])[rows], DIMS) for k in range(above.shape[1])], axis=1)
    return np.flatnonzero((count >= LEAST_DOCS) & (np.abs(gap / spread).max(axis=1) >= LEAST_SIGNAL))


def fit_grades(
    sizes: np.ndarray, buckets: np.ndarray, grades: np.ndarray, levels: int, steps: int = 300, decay: float = 1e-5
) -> GradeModel:
    """Maximum likelihood by Adam steps; ``buckets`` holds the features of all texts, ``sizes`` of them for each."""
    n = len(grades)
    cut = np.concatenate([[-1.0], np.zeros(max(levels - 2, 0))])
    if n == 0:
        return GradeModel({}, _thresholds(cut))
    rows = np.repeat(np.arange(n), sizes)
    above = (grades[:, None] > np.arange(levels - 1)[None, :]).astype(float)
    known = telling_features(rows, buckets, above)
    used = np.isin(buckets, known)
    rows, columns = rows[used], np.searchsorted(known, buckets[used])
    w = np.zeros(len(known))
    moments = [np.zeros_like(x) for x in (w, w, cut, cut)]
    each = np.arange(n)
    for step in range(1, steps + 1):
        p = grade_probabilities(np.bincount(rows, w[columns], n), _thresholds(cut))
        # The chance of a grade is that of lying above its lower threshold but not above its upper one.
        lower = np.concatenate([np.ones((n, 1)), p], axis=1)[each, grades]
        upper = np.concatenate([p, np.zeros((n, 1))], axis=1)[each, grades]
        chance = np.maximum(lower - upper, 1e-12) * n
        low_slope, up_slope = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        by_threshold = np.bincount(grades, low_slope, levels)[1:] - np.bincount(grades, up_slope, levels)[:-1]
        cut_slope = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(cut[1:])])
        w_slope = np.bincount(columns, (up_slope - low_slope)[rows], len(w)) + decay * w
        for value, slope, m in ((w, w_slope, 0), (cut, cut_slope, 2)):
            moments[m] = 0.9 * moments[m] + 0.1 * slope
            moments[m + 1] = 0.999 * moments[m + 1] + 0.001 * slope**2
            value -= 0.05 * (moments[m] / (1 - 0.9**step)) / (np.sqrt(moments[m + 1] / (1 - 0.999**step)) + 1e-8)
    return GradeModel(dict(zip(known.tolist(), w.tolist(), strict=True)), _thresholds(cut))


def train_grades(rated: DataFrame, levels: int = 3, rows: int = TRAIN_ROWS) -> GradeModel:
    """Fit on ``rated`` (doc_id, text, grade from 0), at most ``rows`` of them; unrated rows are left out."""
    known = rated.where(F.col("grade").between(0, levels - 1)).select("doc_id", "text", F.col("grade").cast("int"))
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = known.join(F.broadcast(ids), "doc_id", "left_semi")

    def features(columns: list[list]) -> list[list]:
        words = WordFeatures()
        return [[list(words.of(t)) for t in columns[0]], columns[1]]

    found = map_texts(sample.select(utf8(), "grade"), features, "buckets array<int>, grade int").toArrow()
    lists = found["buckets"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    return fit_grades(sizes, lists.flatten().to_numpy(), found["grade"].to_numpy(), levels)


def grade_documents(docs: DataFrame, model: GradeModel, keep_from: float = 0.5) -> DataFrame:
    """Grade every document: ``doc_id, expected_grade, top_probability, kept``.

    ``kept`` holds where the top grade's probability reaches ``keep_from``.
    Null and empty texts have no words and get the score of their length.
    Repeated rows get equal results, other columns are ignored, and an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    memo: list[WordFeatures] = []

    def grade(columns: list[list]) -> list[list]:
        weights, thresholds = shared.value
        if not memo:
            memo.append(WordFeatures(weights))
        scores = [sum(weights.get(b, 0.0) for b in memo[0].of(text)) for text in columns[1]]
        p = grade_probabilities(np.array(scores), thresholds)
        top = p[:, -1]
        return [columns[0], p.sum(axis=1).tolist(), top.tolist(), (top >= keep_from).tolist()]

    return map_texts(
        docs.select("doc_id", utf8()), grade, "doc_id long, expected_grade double, top_probability double, kept boolean"
    )
