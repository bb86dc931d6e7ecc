"""The process catalogue: portal pages to registry rows, and registry maintenance.

Portal pages are stored HTML.  Extraction uses targeted patterns
(``regexp_extract_all``) on the JVM; only HTML entity decoding of titles runs
as a vectorised pandas helper, because Spark has no built-in for it.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcase.functions import issue as I
from flowcase.functions.text import title_filename, tree_group
from flowcase.operators.numbering import number_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Portal address that a search result's item id is appended to.
ITEM_BASE_URL = "https://models.portal.example/#/item/"
# Item ids of processes (folders and other items have other prefixes).
PROCESS_PREFIX = "c.process"

ITEM_ID_PATTERN = r"<div\b[^>]*?\bdata-item-id\s*=\s*\"([^\"]*)\""
TITLE_PATTERN = r"(?s)<h1\b[^>]*\bclass\s*=\s*\"(?:[^\"]*\s)?pageTitle(?:\s[^\"]*)?\"[^>]*>(.*?)</h1>"
ACTIVE_SPAN_PATTERN = r"(?s)<span\b[^>]*\bclass\s*=\s*\"(?:[^\"]*\s)?active(?:\s[^\"]*)?\"[^>]*>(.*?)</span>"
TAG_PATTERN = r"<[^>]*>"

# Stands between breadcrumb texts that are decoded together; no page holds it.
SPAN_SEPARATOR = "\x01"

WORKBOOK_SUFFIX = r"\.xls$"


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric)."""
    return s.map(lambda x: html.unescape(x) if isinstance(x, str) and "&" in x else x)


def search_result_urls(pages: DataFrame, base_url: str = ITEM_BASE_URL, prefix: str = PROCESS_PREFIX) -> DataFrame:
    """Process URLs of search-result items, per page in document order, repeats kept."""
    ids = F.regexp_extract_all(F.col("html"), F.lit(ITEM_ID_PATTERN), 1)
    wanted = F.filter(ids, lambda i: i.startswith(prefix))
    return pages.select("page_id", F.posexplode(wanted).alias("p", "item_id")).select(
        "page_id", (F.col("p") + 1).cast("int").alias("pos"), F.concat(F.lit(base_url), F.col("item_id")).alias("url")
    )


def process_page_fields(pages: DataFrame) -> DataFrame:
    """Title, file name and tree group of every page that has a ``pageTitle`` heading."""
    has_title = F.col("html").rlike(TITLE_PATTERN)
    raw_title = F.regexp_extract(F.col("html"), TITLE_PATTERN, 1)
    spans = F.transform(
        F.regexp_extract_all(F.col("html"), F.lit(ACTIVE_SPAN_PATTERN), 1),
        lambda s: F.regexp_replace(s, TAG_PATTERN, ""),
    )
    spans = F.split(html_unescape(F.array_join(spans, SPAN_SEPARATOR)), SPAN_SEPARATOR)
    titled = pages.where(has_title).select(
        "page_id", "url", html_unescape(F.regexp_replace(raw_title, TAG_PATTERN, "")).alias("title"), "html"
    )
    return titled.select(
        "page_id",
        "url",
        "title",
        title_filename("title").alias("filename"),
        tree_group(spans).alias("tree"),
    )


def new_registry_rows(
    pages: DataFrame, registry: DataFrame, base_url: str = ITEM_BASE_URL, prefix: str = PROCESS_PREFIX,
    download_dir: str = "downloads",
) -> DataFrame:
    """Registry rows for process URLs found in search pages and not yet catalogued.

    Candidates keep page and position order; a URL already in the registry or
    seen earlier is skipped; a URL needs a stored page with a title.  ``path``
    is null when the file name is already catalogued or taken by an earlier
    new row (the workbook was downloaded for another URL).  ``seq`` continues
    the registry's sequence in candidate order.
    """
    candidates = (
        search_result_urls(pages, base_url, prefix)
        .groupBy("url")
        .agg(F.min(F.struct("page_id", "pos")).alias("first"))
        .join(registry.select("url").distinct(), "url", "left_anti")
    )
    fields = (
        process_page_fields(pages)
        .groupBy("url")
        .agg(F.min_by(F.struct("filename", "tree"), F.col("page_id")).alias("f"))
    )
    rows = candidates.join(fields, "url").select(
        "url", F.col("first.page_id").alias("c_page"), F.col("first.pos").alias("c_pos"),
        F.col("f.filename").alias("filename"), F.col("f.tree").alias("tree"),
    )
    numbered = number_rows(rows, ["c_page", "c_pos"], "rank")
    max_seq = registry.agg(F.max("seq")).first()[0] or 0
    known = registry.select("filename").distinct().withColumn("known", F.lit(True))
    firsts = numbered.groupBy("filename").agg(F.min("rank").alias("first_rank"))
    out = numbered.join(known, "filename", "left").join(
        firsts.withColumnRenamed("filename", "f_name"),
        numbered["filename"].eqNullSafe(F.col("f_name")),
    )
    path = F.when(
        F.col("known").isNull() & (F.col("rank") == F.col("first_rank")),
        F.concat(F.lit(download_dir), F.lit("/"), F.col("filename")),
    )
    return out.select(
        (F.lit(max_seq) + F.col("rank")).cast("long").alias("seq"),
        "url",
        "filename",
        F.lit(None).cast("string").alias("issue_key"),
        path.alias("path"),
        "tree",
    )


def registry_append(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Old rows first, then the new rows; nothing is de-duplicated."""
    cols = ["seq", "url", "filename", "issue_key", "path", "tree"]
    return registry.select(*cols).unionByName(new_rows.select(*cols))


def created_pairs(registry: DataFrame, current: DataFrame) -> DataFrame:
    """``(path, issue_key)``: current Test issues whose location ends in a registry file stem.

    The location's last segment is matched to the file name without
    ``.xls``, which makes the suffix match an equi-join; the least key wins
    per path.
    """
    tests = current.where(I.issue_type() == "Test").select(
        "issue_key", F.regexp_extract(I.text(I.LOCATION), r"/([^/]*)$", 1).alias("stem"),
        I.text(I.LOCATION).alias("location"),
    ).where(F.col("location").contains("/"))
    stems = registry.where(F.col("path").isNotNull()).select(
        "path", F.regexp_replace("filename", WORKBOOK_SUFFIX, "").alias("stem")
    ).distinct()
    least = tests.groupBy("stem").agg(F.min("issue_key").alias("new_key"))
    return stems.join(least, "stem").groupBy("path").agg(F.min("new_key").alias("new_key"))


def register_issue_keys(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Write each path's new key onto its first registry row when that row has no key yet."""
    first = registry.where(F.col("path").isNotNull()).groupBy("path").agg(F.min("seq").alias("first_seq"))
    joined = registry.join(first, "path", "left").join(pairs, "path", "left")
    empty = F.col("issue_key").isNull() | (F.col("issue_key") == "")
    write = (F.col("seq") == F.col("first_seq")) & F.col("new_key").isNotNull() & empty
    return joined.select(
        "seq",
        "url",
        "filename",
        F.when(F.coalesce(write, F.lit(False)), F.col("new_key")).otherwise(F.col("issue_key")).alias("issue_key"),
        "path",
        "tree",
    )


def creation_backlog(registry: DataFrame) -> DataFrame:
    """Registry rows, rows with an issue key, and rows still waiting for a test case."""
    with_key = F.count(F.when(F.col("issue_key").isNotNull() & (F.col("issue_key") != ""), 1))
    return registry.agg(F.count(F.lit(1)).alias("total"), with_key.alias("with_key")).select(
        "total", "with_key", (F.col("total") - F.col("with_key")).alias("remaining")
    )


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """URLs stored more than once, and file names shared by several URLs."""
    urls = registry.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("filename").alias("n_distinct")
    ).where(F.col("n_rows") > 1)
    names = registry.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("url").alias("n_distinct")
    ).where(F.col("n_distinct") > 1)
    return urls.select(F.lit("url").alias("kind"), F.col("url").alias("value"), "n_rows", "n_distinct").unionByName(
        names.select(F.lit("filename").alias("kind"), F.col("filename").alias("value"), "n_rows", "n_distinct")
    )
