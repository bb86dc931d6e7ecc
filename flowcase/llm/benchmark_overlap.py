"""Benchmark passages in documents, also with other numbers, names and units.

Words are brought into a template: numbers, names and units become typed
placeholders.  Windows of template words are joined by hash with those of the
benchmark.  Where a window holds placeholders, the values that stood there are
compared: a re-parameterised question puts the same new value wherever the
same old one stood.  Each occurrence in a document is judged by itself, so that
a second variant of a question does not hide the first.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts, utf8
from flowcase.session import land

WINDOW_WORDS = 8

# Words of a window that must be no placeholders.
LEAST_PLAIN = 4

# Matching windows that make a passage: 13 words in a row, or the whole item where it is shorter.
LEAST_WINDOWS = 6

# Words that may be put in or left out between two windows of one occurrence.
SHIFT_SLACK = 3

# Common units of measurement, currency and time.
UNITS = frozenset(
    b"mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    b"kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter "
    b"liters litre litres gallon gallons cup cups s sec min h hr second seconds minute minutes hour hours day days week "
    b"weeks month months year years dollar dollars cent cents euro euros usd eur gbp percent degree degrees celsius "
    b"fahrenheit mph kph km/h m/s watt watts volt volts joule joules".split()
)
NUMBER_WORDS = frozenset(
    b"zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    b"eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
NUMBER = re.compile(rb"[$\xc2\xa3\xe2\x82\xac]*[+-]?\d[\d.,:/]*%?")

EDGES = b".,;:!?\"'()[]"
PLACEHOLDERS = {b"<number>": 1, b"<unit>": 2, b"<name>": 3}
UNKNOWN = 4

# Most distinct benchmark words that are sent to every task; with more, all words of the documents are hashed.
KNOWN_WORDS = 500_000

# Bits of a window hash that choose its place in the filter sent to every task, which thus has a fixed size.
FILTER_BITS = 24


def ends_sentence(word: bytes) -> bool:
    return word.rstrip(b"\"')]").endswith((b".", b"!", b"?", b":"))


def word_code(word: bytes) -> int:
    """The template code of a word, times four, plus 2 for a capital and 1 for a sentence's end."""
    core = word.strip(EDGES)
    plain = core.lower()
    if NUMBER.fullmatch(core) or plain in NUMBER_WORDS:
        code = PLACEHOLDERS[b"<number>"]
    elif plain in UNITS:
        code = PLACEHOLDERS[b"<unit>"]
    else:
        code = xxhash.xxh64_intdigest(plain) >> 3 | 1 << 60
    return code << 2 | core.decode("utf-8", "replace").istitle() << 1 | ends_sentence(word)


class WordCodes(dict):
    """Code per word, filled on demand and emptied when full.

    With ``known``, the plain words of the benchmark, other words that can be
    no placeholder share one code and are not remembered.
    """

    def __init__(self, known: frozenset[bytes] | None = None):
        super().__init__()
        self.known = None if known is None else known | UNITS | NUMBER_WORDS

    def __missing__(self, word: bytes) -> int:
        if self.known is not None:
            core = word.strip(EDGES)
            if b"a" <= core[:1] <= b"z" and core.lower() not in self.known:
                return UNKNOWN << 2 | ends_sentence(word)
        if len(self) >= 200_000:
            self.clear()
        code = self[word] = word_code(word)
        return code


def template(words: list[bytes], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The template codes of a text's words, and which words begin a sentence with a capital.

    A capitalised word is a name unless it begins a sentence.
    """
    raw = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    code = raw >> np.uint64(2)
    begins = np.append(True, (raw[:-1] & np.uint64(1)) == 1)[: len(words)]
    capital = ((raw & np.uint64(2)) != 0) & (code > 3)
    return np.where(capital & ~begins, np.uint64(PLACEHOLDERS[b"<name>"]), code), capital & begins


def _hashes(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of windows, given word by word, and their numbers of plain words."""
    hashes, plain = np.zeros(len(columns[0]), np.uint64), np.zeros(len(columns[0]), np.int8)
    for code in columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + code
        hashes ^= hashes >> np.uint64(29)
        plain += code > 3
    return hashes * np.uint64(0xBF58476D1CE4E5B9), plain


def template_windows(code: np.ndarray, opens: np.ndarray, size: int, least: int) -> tuple[np.ndarray, ...]:
    """Place, hash, number of plain words and reading of the windows with ``least`` plain words.

    Whether a capitalised first word is a name depends on what stands before
    it, so windows whose first word is marked in ``opens`` come a second time,
    read with a name there.
    """
    count = max(len(code) - size + 1, 0)
    columns = [code[k : k + count] for k in range(size)]
    hashes, plain = _hashes(columns)
    at = np.flatnonzero(plain >= least)
    again = at[opens[at]]
    named, fewer = _hashes([np.full(len(again), PLACEHOLDERS[b"<name>"], np.uint64), *(c[again] for c in columns[1:])])
    return np.append(at, again), np.append(hashes[at], named), np.append(plain[at], fewer), np.arange(len(at) + len(again)) >= len(at)


def known_words(benchmark: DataFrame) -> frozenset[bytes] | None:
    """The plain words of the benchmark, or none if there are too many to send around."""

    def plain(columns: list[list]) -> list[list]:
        return [list({w.strip(EDGES).lower() for text in columns[0] for w in text.split()})]

    words = land(map_texts(benchmark.select(utf8()), plain, "word binary").distinct(), "benchmark_words")
    return frozenset(words.toArrow()["word"].to_pylist()) if words.count() <= KNOWN_WORDS else None


def _windows(table: DataFrame, key: str, wanted=None) -> DataFrame:
    """Template windows as ``key, at, window, size, named, slots``.

    ``named`` marks a window read with a name as its first word.  Without ``wanted`` the texts are benchmark items; one of fewer than
    ``WINDOW_WORDS`` words is a single window.  For documents, ``wanted``
    holds a filter by window hash, which the windows must pass, the words that
    it knows and the sizes of its windows.
    """
    codes: list[WordCodes] = []

    def cut(columns: list[list]) -> list[list]:
        if not codes:
            codes.append(WordCodes(wanted.value[1] if wanted else None))
        out: list[list] = [[], [], [], [], [], []]
        for row, text in zip(*columns, strict=True):
            words = text.split()
            code, opens = template(words, codes[0])
            if not wanted:
                opens[1:] = False  # what stands before the other words is part of the item
            for size in wanted.value[2] if wanted else [min(len(words), WINDOW_WORDS)]:
                if size < LEAST_PLAIN:
                    continue
                # A first word that is a name in the document may be a plain one in the item.
                least = 0 if size < WINDOW_WORDS else LEAST_PLAIN - bool(wanted)
                windows = template_windows(code, opens, size, least)
                if wanted:
                    keep = wanted.value[0][(windows[1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    windows = [column[keep] for column in windows]
                for i, window, n, name in zip(*(column.tolist() for column in windows), strict=True):
                    slots = [words[i + k].strip(EDGES).lower().decode() for k in range(size) if code[i + k] <= 3 or name and not k]
                    if size < WINDOW_WORDS and n < LEAST_PLAIN:  # too few plain words for a template: the values must be equal
                        rest = 64 - FILTER_BITS
                        window = window >> rest << rest | xxhash.xxh64_intdigest(" ".join(slots)) >> FILTER_BITS
                    window -= window >> 63 << 64
                    for column, value in zip(out, (row, i, window, size, name, slots), strict=True):
                        column.append(value)
        return out

    return map_texts(table.select(key, utf8()), cut, f"{key} long, at long, window long, size int, named boolean, slots array<string>")


def _best_match(hits: list[dict], total: int) -> tuple[int, bool] | None:
    """The most windows of an item that belong together in a document, and whether their values are changed.

    ``hits`` are the matching windows with their places ``at`` and ``item_at``
    and their values ``new`` and ``old``; the item has ``total`` windows.
    Windows belong together if each old value has one new value.  That is
    tried for all windows, for those with unchanged values, and for each
    occurrence: the windows at nearly the same shift between both places.
    """

    def judged(part: list[dict]) -> tuple[int, bool] | None:
        values: dict[str, str] = {}
        if any(values.setdefault(old, new) != new for h in part for old, new in zip(h["old"], h["new"], strict=True)):
            return None
        count = len({h["item_at"] for h in part})
        return (count, any(old != new for old, new in values.items())) if count >= min(LEAST_WINDOWS, total) else None

    if len({h["item_at"] for h in hits}) < min(LEAST_WINDOWS, total):
        return None
    if whole := judged(hits):
        return whole
    shifts: dict[int, list[dict]] = {}
    for h in hits:
        shifts.setdefault(h["at"] - h["item_at"], []).append(h)
    parts = [[h for h in hits if h["old"] == h["new"]]]
    for shift in shifts:
        # Where a window matches several places of the item, the one nearest to the shift counts.
        nearest: dict[int, int] = {}
        near = sorted(range(-SHIFT_SLACK, SHIFT_SLACK + 1), key=abs)
        parts += [shifts[shift], [h for d in near for h in shifts.get(shift + d, ()) if nearest.setdefault(h["at"], d) == d]]
    return max(filter(None, map(judged, parts)), key=lambda m: (m[0], not m[1]), default=None)


def best_match(hits: list[dict], total: int) -> tuple[int, bool] | None:
    """The best match; another first word than the item's counts as a changed name only if nothing matches without it."""
    steady = [h for h in hits if not h["named"] or h["old"][0] == h["new"][0]]
    return _best_match(steady, total) or _best_match(hits, total)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id, item_id, n_windows, coverage, reworded``.

    A document leaks an item if at least ``LEAST_WINDOWS`` of the item's
    windows, or all if there are fewer, stand in it with unchanged values or
    with consistently changed ones.  Of several occurrences the fullest
    counts, an unchanged one first.  ``coverage`` is the share of the item's
    windows and ``reworded`` says whether other values fill the placeholders.
    Items of fewer than ``WINDOW_WORDS`` words match as a whole, and with
    fewer than ``LEAST_PLAIN`` plain words only unchanged.  Items of fewer than
    ``LEAST_PLAIN`` words are ordinary phrases and match nothing, like null and
    empty texts.  Repeated rows count once; other columns are ignored; an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    items = land(_windows(benchmark.where("item_id is not null"), "item_id").distinct(), "benchmark_windows")
    places = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("p"), "size").distinct().toArrow()
    passes = np.zeros(1 << FILTER_BITS, bool)
    passes[places["p"].to_numpy()] = True
    wanted = spark.sparkContext.broadcast((passes, known_words(benchmark), places["size"].unique().to_pylist()))
    found = _windows(docs.where("doc_id is not null"), "doc_id", wanted).drop("size", "named")

    totals = items.groupBy("item_id").agg(F.count_distinct("at").alias("total"))
    pairs = found.join(items.select("item_id", "window", "named", F.col("at").alias("item_at"), F.col("slots").alias("old")), "window")
    hit = F.struct("at", "item_at", "named", "old", F.col("slots").alias("new"))
    matched = pairs.groupBy("doc_id", "item_id").agg(F.collect_set(hit).alias("hits")).join(totals, "item_id")

    def judge(columns: list[list]) -> list[list]:
        out: list[list] = [[], [], [], [], []]
        for doc, item, total, hits in zip(*columns, strict=True):
            if match := best_match(hits, total):
                for column, value in zip(out, (doc, item, match[0], match[0] / total, match[1]), strict=True):
                    column.append(value)
        return out

    return map_texts(
        matched.select("doc_id", "item_id", "total", "hits"), judge,
        "doc_id long, item_id long, n_windows long, coverage double, reworded boolean",
    )
