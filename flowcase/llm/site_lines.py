"""Boilerplate lines: lines that stand on many of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import attach

# A line is boilerplate on a site if over this share of its pages hold it, and at least so many pages.
# Notices of a site's sections stand on a few hundredths of its pages; text of its own hardly ever repeats that often.
BOILERPLATE_SHARE = 0.02
LEAST_PAGES = 5


def _key(text: Column) -> Column:
    """A 128-bit key of a text."""
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit("line"), text).alias("y"))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Keys of the boilerplate lines of each site: ``site, lines``.

    Equal texts on a site are one page.  Pages are told apart before they are
    counted, by aggregates that start in each task, so that neither a large
    site nor a line on very many pages is one task's work.
    """
    pages = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text").where("text is not null")
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    lines = lines.where(F.col("line").rlike(r"\S")).select("site", "page", _key(F.col("line")).alias("line")).distinct()
    found = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least_pages)
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    common = attach(found, totals, ["site"], F.col("line")).where(F.col("found") > share * F.col("total"))
    # A site has at most (lines of a page / share) such lines, however large it is.
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, site: str = "source", share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """All documents with the boilerplate lines of their site taken out of ``text``, and their number as ``n_dropped``.

    Every document stays, also one that has no line left.  Null texts stay
    null; blank lines are never boilerplate; a null site is a site of its
    own.  A column ``n_dropped`` is replaced.  Repeated rows count as one page and stay repeated.  Other columns
    are passed on; an empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("text", "n_dropped")]
    # The other columns travel in one, so that none can clash with those used here.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{site}`").alias("site"), "text")
    marked = attach(packed, boilerplate_lines(docs, site, share, least_pages), ["site"], F.xxhash64("text"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~F.array_contains("lines", _key(x)))
    marked = marked.withColumn("left", F.when(F.col("lines").isNotNull() & F.col("text").isNotNull(), left))
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n"))
    dropped = F.when(F.col("left").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("left"))
    kept = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_dropped"]
    return marked.select(*kept, dropped.alias("n_dropped"))
