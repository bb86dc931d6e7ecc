"""Scanning a folder of process-model workbooks (``.xlsx``) into one cell table.

Spark has no spreadsheet source, so files are read with the ``binaryFile``
source (its ``length`` filter keeps tiny, broken downloads out of the scan)
and each workbook is decoded inside a ``mapInPandas`` task with the standard
library's zip and XML readers.  One workbook is one task's unit of work; the
folder's files spread across all tasks.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "process_id string, sheet string, row_no int, cells array<string>, error string"

# Rows handed to Spark at a time.
PART_ROWS = 5_000

MIN_BYTES = 100

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


class Workbook:
    """One sheet of an ``.xlsx`` file, read row by row."""

    def __init__(self, content: bytes, sheet: int | str = 0):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(self.archive.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{{{_NS['r']}}}id")) for s in book.iter(f"{{{_NS['m']}}}sheet")]
        if isinstance(sheet, str):
            sheets, sheet = [s for s in sheets if s[0] == sheet], 0
        if sheet >= len(sheets):
            raise ValueError("the workbook has no such sheet")
        self.name, rid = sheets[sheet]
        rels = ET.fromstring(self.archive.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship") if r.get("Id") == rid).lstrip("/")
        self.member = target if target.startswith("xl/") else f"xl/{target}"
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in self.archive.namelist():
            self.shared = [_text(si) for si in self._elements("xl/sharedStrings.xml", "si")]

    def _elements(self, member: str, tag: str) -> Iterator[ET.Element]:
        """The elements of one name, each freed once the next is asked for."""
        with self.archive.open(member) as xml:
            parents: list[ET.Element] = []
            for event, element in ET.iterparse(xml, ("start", "end")):
                if event == "start":
                    parents.append(element)
                    continue
                parents.pop()
                if element.tag == f"{{{_NS['m']}}}{tag}":
                    yield element
                    parents[-1].remove(element)

    def _value(self, cell: ET.Element) -> str | None:
        kind, v = cell.get("t"), cell.find("m:v", _NS)
        if kind == "inlineStr":
            return _text(cell) or None
        if v is None:
            return None
        return (self.shared[int(v.text)] if kind == "s" else v.text) or None

    def filled_rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """The number and the filled cells, by column, of each row that has any."""
        for row in self._elements(self.member, "row"):
            cells = {}
            for cell in row.iter(f"{{{_NS['m']}}}c"):
                place, value = _REF.match(cell.get("r", "")), self._value(cell)
                if place and value is not None:
                    cells[_column_index(place.group(1))] = value
            if cells:
                yield int(row.get("r")) - 1, cells

    def rows(self) -> Iterator[list[str | None]]:
        """Every row up to the last filled one, padded to the widest.

        The sheet is read twice, first for its width; a damaged one fails
        before its first row is returned.
        """
        width = max((max(cells) + 1 for _, cells in self.filled_rows()), default=0)
        at = 0
        for number, cells in self.filled_rows():
            yield from ([None] * width for _ in range(at, number))
            yield [cells.get(c) for c in range(width)]
            at = number + 1


def decode_xlsx(content: bytes, sheet: int | str = 0) -> tuple[str, list[list[str | None]]]:
    """One sheet of a workbook as ``(sheet name, rows)``."""
    book = Workbook(content, sheet)
    return book.name, list(book.rows())


def _cells_of(path: str, content: bytes, sheet: int | str) -> Iterator[tuple]:
    pid = re.sub(r"^file:(//)?", "", path)
    try:
        book = Workbook(content, sheet)
        for at, row in enumerate(book.rows()):
            yield pid, book.name, at, row, None
    except Exception as error:  # whatever is wrong with one file must not end the scan of the others
        yield pid, None, None, None, f"{type(error).__name__}: {error}"


def _decoder(sheet: int | str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = _cells_of(path, bytes(content), sheet)
                while part := list(islice(rows, PART_ROWS)):
                    yield pd.DataFrame(part, columns=["process_id", "sheet", "row_no", "cells", "error"]).astype({"row_no": "Int32"})

    return run


def workbook_cells(
    spark: SparkSession, path: str, sheet: int | str = 0, min_bytes: int = MIN_BYTES, pattern: str = "*.xlsx"
) -> DataFrame:
    """Every workbook under ``path`` (recursively) as ``(process_id, sheet, row_no, cells, error)``.

    A file that can't be read gives one row with nothing but its path and the
    ``error``, which is null elsewhere.  Files smaller than ``min_bytes`` are skipped; ``sheet`` is a position or a name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .where(F.col("length") >= min_bytes)
        .select("path", "content")
    )
    return files.mapInPandas(_decoder(sheet), CELL_SCHEMA)
