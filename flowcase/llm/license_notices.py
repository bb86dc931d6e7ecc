"""License notices and license texts in documents, by winnowed fingerprints and banded alignment.

Each notice is cut into short word strings, of which winnowing keeps a few in
an inverted index.  Strings of a document that stand in the index give
candidate places, and there the notice is aligned with the document's words
within a band.  A notice is reported with the share of its words that match.
Whole license texts are looked up by paragraph, and neighbouring paragraphs
are reported together with their share of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from importlib.resources import files

import xxhash
from pyspark.sql import DataFrame

from flowcase.llm.text_batches import map_texts, utf8

GRAM_WORDS = 3
WINNOW_GRAMS = 2
BAND = 6
LEAST_COVERAGE = 0.8

# Shorter paragraphs of a license text, such as headings, go with the next one.
PARAGRAPH_WORDS = 8

# From this length on a matching paragraph has two fingerprints or more.
LONG_WORDS = 30

# Words that may stand between paragraphs of one license text, beside left-out ones.
GAP_WORDS = 50

# Wording of common public license notices.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-text": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL": "Licensed under the GNU Lesser General Public License",
    "LGPL-text": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation",
    "AGPL": "Licensed under the GNU Affero General Public License",
    "AGPL-text": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
    "the Free Software Foundation",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "MPL-2.0-text": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Released under the BSD License.",
    "ISC": "Released under the ISC License.",
    "CC0-1.0": "Released under CC0 1.0 Universal.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-rights-reserved": "All rights reserved.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-text": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

# Letters in lower case, ASCII punctuation as blanks; every byte keeps its place.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def winnow(words: list[bytes], size: int = GRAM_WORDS, window: int = WINNOW_GRAMS) -> dict[int, tuple[bytes, ...]]:
    """Word strings by their place: from each window of neighbours the one with the least hash, the last of equals."""
    grams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(g)) for g in grams]
    kept = {}
    for i in range(max(len(grams) - window, 0) + bool(grams)):
        near = range(i, min(i + window, len(grams)))
        best = min(near, key=lambda k: (hashes[k], -k))
        kept[best] = grams[best]
    return kept


def paragraphs(text: str) -> list[list[bytes]]:
    """The words of a license text by paragraph."""
    parts: list[list[bytes]] = [[]]
    for part in re.split(r"\n\s*\n", text):
        if len(parts[-1]) >= PARAGRAPH_WORDS:
            parts.append([])
        parts[-1] += plain_words(part.encode())
    if len(parts) > 1 and len(parts[-1]) < PARAGRAPH_WORDS:
        parts[-2] += parts.pop()
    return parts


def license_texts() -> dict[str, list[list[bytes]]]:
    """The paragraphs of the license texts that come with the package."""
    found = sorted((files("flowcase.llm") / "licenses").iterdir(), key=lambda f: f.name)
    return {f.name.removesuffix(".txt") + "-full": paragraphs(f.read_text("utf-8")) for f in found if f.name.endswith(".txt")}


@dataclass
class NoticeIndex:
    """Inverted index from the fingerprints of notices to notice, paragraph and place."""

    notices: dict[str, list[list[bytes]]]
    places: dict[tuple[bytes, ...], list[tuple[str, int, int]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        for name, parts in self.notices.items():
            for part, words in enumerate(parts):
                for at, gram in winnow(words).items():
                    self.places[gram].append((name, part, at))

    def candidates(self, words: list[bytes]) -> dict[tuple[str, int], dict[int, int]]:
        """For each paragraph, the shifts between its words and the document's, with the fingerprints that match there."""
        shifts: dict[tuple[str, int], dict[int, int]] = defaultdict(lambda: defaultdict(int))
        grams = [words[k:] for k in range(GRAM_WORDS)]
        if self.places.keys().isdisjoint(zip(*grams, strict=False)):
            return shifts
        for at, gram in enumerate(zip(*grams, strict=False)):
            if gram in self.places:
                for name, part, place in self.places[gram]:
                    shifts[name, part][at - place] += 1
        return shifts


def align(notice: list[bytes], words: list[bytes], shift: int, band: int = BAND, low: int = 0) -> tuple[int, int, int]:
    """Most words of ``notice`` matched in order within ``band`` of a shift, with the first and last place in ``words``.

    No place before ``low`` counts.  Of equally full matches the tightest does, then the first.
    """
    none = (0, -1, -1)
    above = [none] * (2 * band + 2)
    for i, word in enumerate(notice):
        row = []
        for k in range(2 * band + 1):
            j = i + shift + k - band
            best = max(above[k + 1], row[-1] if row else none)
            if low <= j < len(words) and words[j] == word:
                count, first, _ = above[k]
                best = max(best, (count + 1, first if count else j, j))
            row.append(best)
        above = [*row, none]
    return max(above, key=lambda cell: (cell[0], cell[1] - cell[2]))


def join_paragraphs(hits: list[tuple[int, int, int, int]], parts: list[list[bytes]]) -> list[tuple[int, int, int]]:
    """Matched words, first and last place of the fullest row of paragraphs that ends at each hit.

    ``hits`` are the ``first, last, part, count`` of the matching paragraphs.
    """
    before = [0]  # words of the text before each paragraph
    for words in parts:
        before.append(before[-1] + len(words))
    hits, rows = sorted(hits), []
    for i, (first, last, part, count) in enumerate(hits):
        best = (0, first)
        for k in range(i - 1, -1, -1):
            if first - hits[k][0] > 2 * before[-1] + GAP_WORDS:
                break
            left_out = before[part] - before[hits[k][2] + 1]
            # The last word of a paragraph may be matched in the band behind it.
            if part > hits[k][2] and -2 * BAND <= first - hits[k][1] <= GAP_WORDS + left_out:
                best = max(best, (rows[k][0], rows[k][1]))
        rows.append((best[0] + count, best[1], last))
    return rows


def find_notices(text: bytes, index: NoticeIndex, least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int]]:
    """Notices in a text: name, coverage, and the bytes from the first to the last matched word.

    Where notices overlap, the one with the most matched words counts, then the one with the highest coverage.
    """
    words = plain_words(text)
    hits = defaultdict(list)
    for (name, part), shifts in index.candidates(words).items():
        notice, missed, taken = index.notices[name][part], None, -1
        for shift in sorted(shifts):
            if shift + BAND <= taken or (missed is not None and shift - missed <= BAND):
                continue  # inside the match before, or in a band that was searched in vain
            if len(notice) >= LONG_WORDS and sum(shifts.get(shift + d, 0) for d in range(-BAND, BAND + 1)) < 2:
                continue
            count, first, end = align(notice, words, shift, low=taken + 1)
            if count >= least * len(notice):
                hits[name].append((first, end, part, count))
                missed, taken = None, end
            else:
                missed = shift
    if not hits:
        return []
    found = []
    for name, places in hits.items():
        parts = index.notices[name]
        total = sum(map(len, parts))
        found += [(count, count / total, name, first, end) for count, first, end in join_paragraphs(list(set(places)), parts)]
    best: list[tuple[int, int, str, float]] = []  # in page order, none overlapping another
    for _, share, name, first, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        at = bisect_left(best, (first,))
        if (at == 0 or best[at - 1][1] < first) and (at == len(best) or end < best[at][0]):
            best.insert(at, (first, end, name, share))
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_PLAIN))]
    return [(name, share, spans[a][0], spans[b][1]) for a, b, name, share in best]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """License notices of all documents: ``doc_id, license, coverage, start_byte, end_byte``, one row for each place.

    A notice counts from a ``least`` share of matched words, and so does each
    paragraph of a license text, whose ``coverage`` is that of the whole text.
    Without ``notices`` the common ones and whole texts are looked up.  Null and empty
    texts hold none.  Repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.
    """
    known = {name: [plain_words(text.encode())] for name, text in (notices or NOTICES).items()}
    index = NoticeIndex(known if notices else known | license_texts())

    def scan(columns: list[list]) -> list[list]:
        rows = [(doc, *hit) for doc, text in zip(*columns, strict=True) for hit in find_notices(text, index, least)]
        return [list(c) for c in zip(*rows, strict=True)] if rows else [[] for _ in range(5)]

    return map_texts(docs.select("doc_id", utf8()), scan, "doc_id long, license string, coverage double, start_byte long, end_byte long")
