"""The main text of web pages: what is left once the boilerplate of their site is gone.

The words of a site's pages outside their articles are read as one stream.  Its
suffixes, each cut off after ``LEAST_WORDS`` words, are put into order over
the cluster.  A run of words that stands on several pages then has equal
neighbours, also where it fills several tasks.  The words it covers are
boilerplate, and the others are unique runs.

The markup is asked last.  It vouches for the text of an article, even if
another page repeats it, and it rejects unique runs in elements that are
menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts
from flowcase.session import land

# Shortest run of words that counts as repeated.
LEAST_WORDS = 8

# Elements that hold an article, elements beside one, and elements without text to read.
ARTICLE_TAGS = frozenset({"article", "main"})
BESIDE_TAGS = frozenset({"nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select"})
SILENT_TAGS = frozenset({"head", "script", "style", "noscript", "template", "svg", "textarea", "iframe", "object"})

# Elements without an end tag, and elements that end the text block before them.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)

# Words in a class, id or role that mark an element as lying beside the article.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related search share "
    "sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)

SUFFIX_ORDER = ("host", "suffix", "page_id")

_NAME = re.compile(r"[a-z]+")

ARTICLE, OPEN, BESIDE, SILENT = range(4)


class _Reader(HTMLParser):
    """Text blocks in page order, each with the kind of the element around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = []
        self.kind = OPEN
        self.parts: list[str] = []

    def finish_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((self.kind, words))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self.finish_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        kind = self.kind
        if tag in SILENT_TAGS:
            kind = SILENT
        elif tag == "body":
            kind = OPEN  # ends a head that was left open
        elif kind < BESIDE:
            if tag in BESIDE_TAGS or self._beside(tag, attrs):
                kind = BESIDE
            elif tag in ARTICLE_TAGS:
                kind = ARTICLE
        if kind != self.kind:
            self.finish_block()
        self.open.append((tag, self.kind))
        self.kind = kind

    @staticmethod
    def _beside(tag: str, attrs) -> bool:
        if tag in ("html", "body", "main"):
            return False
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        return any(not BESIDE_NAMES.isdisjoint(_NAME.findall(n)) for n in named.split() if not n.startswith(("no-", "has-", "with-")))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.finish_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if self.open[at][1] != self.kind:
                    self.finish_block()
                self.kind = self.open[at][1]
                del self.open[at:]
                return

    def handle_data(self, data):
        if self.kind != SILENT:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[int, list[str]]]:
    """The words of each text block with the kind of its place."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish_block()
    return reader.blocks


def beside_words(blocks: list[tuple[int, list[str]]]) -> list[str]:
    """The page's part of the site's stream: its words outside articles."""
    return [w for kind, words in blocks if kind != ARTICLE for w in words]


def suffix_starts(words: list[str]) -> dict[str, int]:
    """Every suffix, cut off after ``LEAST_WORDS`` words, with the first place where it stands."""
    starts: dict[str, int] = {}
    for at in range(len(words) - LEAST_WORDS + 1):
        starts.setdefault(" ".join(words[at : at + LEAST_WORDS]), at)
    return starts


def unique_words(block: list[str], covered: np.ndarray) -> str:
    """The block without its covered runs; a short run that does not fill the block only met its neighbour's by chance."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))).reshape(-1, 2)
    gone = [range(a, b) for a, b in edges.tolist() if b - a >= LEAST_WORDS or b - a == len(block)]
    if not gone:
        return " ".join(block)
    dropped = {at for run in gone for at in run}
    return " ".join(w for at, w in enumerate(block) if at not in dropped)


def unique_text(html: str, repeated: list[int]) -> str:
    """The page's text without the repeated runs that begin at ``repeated`` and without what the markup rejects."""
    blocks = page_blocks(html)
    words = beside_words(blocks)
    covered = np.zeros(len(words), bool)
    known = {" ".join(words[at : at + LEAST_WORDS]) for at in repeated}
    for at in range(len(words) - LEAST_WORDS + 1) if known else ():
        if " ".join(words[at : at + LEAST_WORDS]) in known:
            covered[at : at + LEAST_WORDS] = True
    has_article = any(kind == ARTICLE for kind, _ in blocks)
    kept, copied, at = [], [], 0
    for kind, block in blocks:
        if kind == ARTICLE:
            kept.append(" ".join(block))
            continue
        if kind == OPEN and not has_article:
            kept.append(unique_words(block, covered[at : at + len(block)]))
            copied.append(" ".join(block))
        at += len(block)
    return "\n".join(filter(None, kept)) or "\n".join(copied)


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes in order that another page shares, and the first and last one of a task, which its neighbours may share."""
    held: pa.Table | None = None  # the last row so far, and whether the one before it equals it
    before, first = False, True

    def found(table: pa.Table, shared: np.ndarray, edge: np.ndarray) -> list[pa.RecordBatch]:
        table = table.append_column("shared", pa.array(shared)).append_column("edge", pa.array(edge))
        return table.filter(pa.array(shared | edge)).to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held else table
        host, suffix, page = (pc.equal(table[k][1:], table[k][:-1]).to_numpy().astype(bool) for k in SUFFIX_ORDER)
        same, copy = host & suffix, host & suffix & page
        if copy.any():  # a page that is stored several times
            table = table.filter(pa.array(np.concatenate([[True], ~copy])))
            same = same[~copy]
        shared = np.concatenate([[before], same]) | np.concatenate([same, [False]])
        edge = np.zeros(len(shared), bool)
        edge[0] = first
        if len(shared) > 1:
            yield from found(table[:-1], shared[:-1], edge[:-1])
            before, first = bool(same[-1]), False
        held = table[-1:]
    if held:
        yield from found(held, np.array([before]), np.array([True]))


def _repeated_starts(pages: DataFrame) -> DataFrame:
    """``page_id, repeated``: where suffixes begin that stand on another page of the same site too."""

    def suffixes(columns: list[list]) -> list[list]:
        out: list[list] = [[], [], [], []]
        for page, host, html in zip(*columns, strict=True):
            for suffix, at in suffix_starts(beside_words(page_blocks(html))).items():
                for column, value in zip(out, (host, suffix, page, at), strict=True):
                    column.append(value)
        return out

    schema = "host string, suffix string, page_id long, start int"
    ranged = map_texts(pages.select("page_id", "host", "html"), suffixes, schema).repartitionByRange(*SUFFIX_ORDER)
    found = land(
        ranged.sortWithinPartitions(*SUFFIX_ORDER).mapInArrow(_equal_neighbours, f"{schema}, shared boolean, edge boolean"),
        "repeated_suffixes",
    )
    # Two rows a task at most, so this table is as small as the number of tasks.
    met = found.where("edge").groupBy("host", "suffix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    border = found.where("edge and not shared").join(F.broadcast(met), ["host", "suffix"], "left_semi")
    every = found.where("shared").select("page_id", "start").union(border.select("page_id", "start"))
    return every.groupBy(F.col("page_id").alias("_page")).agg(F.collect_set("start").alias("repeated"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    A page with an ``article`` or ``main`` element keeps the whole text in it,
    less menus, adverts, comments and the like.  Other pages keep the runs of
    words that no other page of the site shares; a page that shares everything
    is a copy and keeps all its text outside marked boilerplate.  Blocks are
    joined by line ends, and white space inside a block becomes one space.

    Null and empty pages have an empty text.  Pages without an address form one
    site.  A page stored several times counts as one page and is returned each
    time.  Other columns are ignored; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    known = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    joined = known.join(_repeated_starts(known), F.col("page_id") == F.col("_page"), "left")

    def read(columns: list[list]) -> list[list]:
        texts = [unique_text(html, at) for html, at in zip(*columns[2:], strict=True)]
        return [columns[0], columns[1], texts, list(map(len, texts))]

    wanted = joined.select("page_id", "url", "html", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))
    return map_texts(wanted, read, "page_id long, url string, text string, n_chars long")
