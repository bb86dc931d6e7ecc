"""Page filter by URL: fixed rules first, then logistic regression on hashed character n-grams.

The model is trained on a small table of labelled URLs.  A host or path is
cut into all its character n-grams, hashed into ``dims`` buckets.  Training
takes gradient steps over that small table; scoring runs in
Python workers over all pages.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts

# Labelled URLs read for training at most.
TRAIN_ROWS = 20_000

# Score from which a page is blocked: six to four odds, since an unknown name says little either way.
BLOCK_FROM = float(np.log(0.6 / 0.4))

# A small made-up table of labelled URLs: 1 for pages to block.
LABELLED_URLS = [
    ("casino-jackpot.example.com/en/slots", 1), ("www.best-casino.example.org/win", 1),
    ("win-casino.example.net/en/12", 1), ("poker-bets.example.com/fr/9", 1),
    ("online-bets.example.org/en/77", 1), ("free-spins.example.net/de/4", 1),
    ("cheap-meds.example.com/en/31", 1), ("pills-online.example.net/en/5", 1),
    ("buy-pills.example.org/es/88", 1), ("blog.cheap-viagra.example.com/en/2", 1),
    ("adult-video.example.com/en/18", 1), ("m.adult-chat.example.org/fr/6", 1),
    ("xxx-adult.example.net/en/3", 1), ("ads-click.example.com/en/640", 1),
    ("tracker-ads.example.net/en/7", 1), ("www.ad-track.example.org/de/21", 1),
    ("link-farm.example.com/en/90", 1), ("spam-links.example.org/en/14", 1),
    ("seo-spam.example.net/es/55", 1), ("free-money.example.com/en/10", 1),
    ("crypto-win.example.org/en/303", 1), ("m.free-download.example.net/en/8", 1),
    ("www.riverside.example.com/en/412", 0), ("blog.gardening.example.org/en/58", 0),
    ("news.harbour.example.net/fr/733", 0), ("m.library.example.com/de/120", 0),
    ("theatre.example.org/en/9", 0), ("www.history.example.net/en/645", 0),
    ("weather.example.com/es/31", 0), ("mountain.example.org/en/77", 0),
    ("blog.therapist.example.com/en/300", 0), ("www.nation.example.org/fr/18", 0),
    ("station.example.net/de/52", 0), ("m.thorn.example.com/en/901", 0),
    ("kitchen.example.net/es/404", 0), ("www.bridge.example.com/en/36", 0),
    ("blog.translation.example.org/fr/5", 0), ("other.example.net/en/610", 0),
    ("m.reading.example.org/de/88", 0), ("university.example.com/en/12", 0),
    ("www.science.example.net/en/250", 0), ("blog.railway.example.com/es/61", 0),
    ("museum.example.org/fr/47", 0), ("long-distance.example.net/en/71", 0),
    ("www.north-shore.example.com/de/3", 0), ("open-source.example.org/en/29", 0),
]


@dataclass(frozen=True)
class UrlModel:
    """Weights of hashed n-grams; the score is the log odds of a page to block."""

    weights: np.ndarray
    bias: float
    sizes: tuple[int, ...]

    def score(self, host: str, path: str) -> float:
        return float(self.weights[ngram_buckets(host, path, self.sizes, len(self.weights))].mean() + self.bias)


def ngram_buckets(host: str, path: str, sizes: tuple[int, ...], dims: int) -> np.ndarray:
    """Buckets of all character n-grams of host and path, each part marked and kept apart."""
    found = [0]
    for part in ("h^" + host + "$", "p^" + path + "$"):
        kind = part[0].encode()
        raw = part[1:].encode()
        found += [zlib.crc32(kind + raw[i : i + n]) % dims for n in sizes for i in range(len(raw) - n + 1)]
    return np.array(found)


def train_url_model(
    labelled: list[tuple[str, str, int]], dims: int = 1 << 16, sizes: tuple[int, ...] = (3, 4, 5), steps: int = 1_500,
    rate: float = 40.0, decay: float = 1e-5,
) -> UrlModel:
    """Fit the regression to ``(host, path, label)`` rows by plain gradient descent, classes weighted equally."""
    grams = [ngram_buckets(h, p, sizes, dims) for h, p, _ in labelled]
    y = np.array([label for _, _, label in labelled], float)
    rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    cols = np.concatenate(grams) if grams else np.array([], int)
    share = 1.0 / np.array([len(g) for g in grams], float)[rows] if grams else np.array([])
    balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, b = np.zeros(dims), 0.0
    for _ in range(steps if grams else 0):
        z = np.bincount(rows, w[cols] * share, len(y)) + b
        gap = (1 / (1 + np.exp(-z)) - y) * balance
        w -= rate * (np.bincount(cols, gap[rows] * share, dims) + decay * w)
        b -= gap.sum()
    return UrlModel(w, b, sizes)


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty where there is no ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.substr(text, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)})


def rule_for(rules: list[tuple[str, str]]) -> F.Column:
    """The longest rule (``host/path prefix``) that fits a host or one of its parent domains, as (rule, verdict)."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, _, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = on_host & F.col("path").startswith("/" + path)
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, score, verdict``.

    ``labelled`` has ``url`` and ``label`` (1: block); at most ``TRAIN_ROWS``
    of its rows, the first by hash, are read.  A missing url has empty host
    and path and is judged like any other.  Repeated pages get equal rows;
    an empty table gives an empty result; other columns are ignored.
    """
    seen = split_url(labelled.where(F.col("label").isNotNull())).select("host", "path", F.col("label").cast("int"))
    train = seen.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(TRAIN_ROWS).collect()
    fitted = train_url_model([tuple(r) for r in train])
    shared = pages.sparkSession.sparkContext.broadcast((fitted.weights, fitted.bias, fitted.sizes))

    def score(columns: list[list]) -> list[list]:
        ids, hosts, paths, rules, verdicts = columns
        model = UrlModel(*shared.value)
        scores = [model.score(h, p) for h, p in zip(hosts, paths, strict=True)]
        final = [v or ("block" if s >= BLOCK_FROM else "allow") for v, s in zip(verdicts, scores, strict=True)]
        return [ids, hosts, paths, rules, scores, final]

    parts = split_url(pages.select("page_id", "url")).withColumn("_r", rule_for(rules))
    parts = parts.select("page_id", "host", "path", "_r.rule", "_r.verdict")
    return map_texts(parts, score, "page_id long, host string, path string, rule string, score double, verdict string")
