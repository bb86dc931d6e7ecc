"""Text clean-up expressions for descriptions, titles, paths and breadcrumbs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracker wiki markup tags such as {color:red} or {noformat}: an opening brace,
# then any run of characters other than a, e, i, u and parentheses, then a
# closing brace.  The match is greedy, so text between two tags that holds none
# of those characters goes too, while a tag such as {code} stays because it
# holds an 'e'.
MARKUP_PATTERN = r"\{[^(aeiu)]*\}"

# Characters a catalogued process title keeps in its workbook file name.
FILENAME_DROP_PATTERN = r"[^A-Za-z0-9_ ]"

# Extension given to a workbook downloaded for a catalogued process.
WORKBOOK_EXTENSION = ".xls"

# A breadcrumb span that names a tree group starts with an upper-case letter
# and a dot, as in "B. Payments".
TREE_SPAN_PATTERN = r"^\p{Lu}\."

# Tree group used when no breadcrumb span names one.
DEFAULT_TREE = "other"


def strip_markup(col: Column | str, pattern: str = MARKUP_PATTERN) -> Column:
    """Delete every leftmost greedy match of ``pattern`` (wiki markup tags)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, pattern, "")


def title_filename(col: Column | str) -> Column:
    """File name for a process title: ASCII letters, digits, ``_`` and spaces, plus ``.xls``.

    The result is not trimmed, so removed characters can leave double spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.regexp_replace(c, FILENAME_DROP_PATTERN, ""), F.lit(WORKBOOK_EXTENSION))


def file_name(col: Column | str) -> Column:
    """Last path component, accepting both ``/`` and ``\\`` as separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/\\]*)$", 1)


def file_stem(col: Column | str) -> Column:
    """Last path component without its final extension."""
    return F.regexp_replace(file_name(col), r"\.[^.]*$", "")


def tree_group(spans: Column | str) -> Column:
    """Tree group from breadcrumb texts: the last span like ``B. Payments``, ``/`` removed.

    Falls back to ``other`` when no span qualifies.
    """
    c = F.col(spans) if isinstance(spans, str) else spans
    named = F.filter(c, lambda s: s.rlike(TREE_SPAN_PATTERN))
    last = F.try_element_at(named, F.lit(-1))
    return F.coalesce(F.replace(last, F.lit("/"), F.lit("")), F.lit(DEFAULT_TREE))
