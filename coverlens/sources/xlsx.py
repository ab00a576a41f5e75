"""Reading uploaded Excel workbooks into rows of cell texts."""

from __future__ import annotations

import io
import os
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage
from coverlens.sources.files import output_root
from coverlens.sources.tables import read_table

DAMAGED = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, IndexError, EOFError, NotImplementedError, RuntimeError)


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements called ``name`` of a part of the workbook, one at a time, in any namespace."""
    with book.open(part) as source:
        for _, element in ET.iterparse(source):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _text(element: ET.Element) -> str:
    """All pieces of a formatted text, without reading aids."""
    if element.tag.rpartition("}")[2] == "t":
        return element.text or ""
    return "".join(_text(child) for child in element if not child.tag.endswith("}rPh"))


def _column(reference: str) -> int:
    """The number of a cell's column from its reference: 0 for A7, 26 for AA7."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _number(value: str) -> str:
    exact = Decimal(repr(float(value)))
    return str(int(exact)) if exact == exact.to_integral_value() else format(exact, "f")


def _cell(cell: ET.Element, shared: list[str]) -> str | None:
    """A cell's text; null if it is empty. Formulas give their stored result."""
    kind, parts = cell.get("t", "n"), {child.tag.rpartition("}")[2]: child for child in cell}
    if kind == "inlineStr":
        return (_text(parts["is"]) if "is" in parts else "") or None
    value = parts["v"].text if "v" in parts else None
    if not value:
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "TRUE" if value.strip() == "1" else "FALSE"
    return _number(value) if kind == "n" else value


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Sheet name, row number from 1 and cell texts from column A on, of each row that has a text.

    Raises one of ``DAMAGED`` if the file is no whole workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        targets, relation = {}, "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
        for link in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
            targets[link.get("Id")] = posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
        texts = next((t for t in targets.values() if t.lower().endswith("sharedstrings.xml")), None)
        shared = [_text(item) for item in _elements(book, texts, "si")] if texts else []
        sheets = [(s.get("name"), targets[s.get(relation) or next(v for k, v in s.items() if k.endswith("}id"))]) for s in _elements(book, "xl/workbook.xml", "sheet")]
        for name, part in sheets:
            number = 0
            for row in _elements(book, part, "row"):
                number = int(row.get("r", number + 1))
                cells: list[str | None] = []
                for cell in row:
                    place = _column(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (place - len(cells)) + [_cell(cell, shared)]
                while cells and cells[-1] is None:
                    cells.pop()
                if cells:
                    yield name, number, cells


def workbooks_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The rows of all sheets of the workbooks attached to headcount returns.

    ``cells`` holds the texts from column A to the last filled cell, exactly as stored; numbers are
    written without needless decimals. A file that is cut short gives no rows: it is set aside with its
    name in ``<root>/curated/damaged_workbooks``. Each file is read in one task, a row at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, name, content in zip(*batch.columns):
                try:
                    rows = list(workbook_rows(content.as_py())) or [("", 0, None)]
                except DAMAGED:
                    rows = [(None, None, None)]
                sheets, numbers, cells = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array([id_.as_py()] * len(rows), pa.int64()), pa.array([name.as_py()] * len(rows), pa.string()),
                    pa.array(sheets, pa.string()), pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string())),
                ], ["id", "file_name", "sheet", "row_num", "cells"])

    files = read_table(spark, base, "headcount_returns").where(F.col("content").isNotNull()).select("id", "file_name", "content")
    rows = cut_lineage(files.mapInArrow(read, "id long, file_name string, sheet string, row_num int, cells array<string>"))
    damaged = rows.where(F.col("row_num").isNull()).select("id", "file_name")
    damaged.write.mode("overwrite").parquet(os.path.join(output_root(spark, base, out), "curated", "damaged_workbooks"))
    return rows.where(F.col("row_num") > 0)
