"""Inspection-status workbooks: raw sheet rows to a typed export table.

Two steps, both distributed:

* ``read_workbook_rows`` turns a folder of ``.xlsx`` files into raw rows
  ``(file_name, row_number, cells)``. Spark's ``binaryFile`` source hands each
  file to an executor, where ``mapInPandas`` unzips it and streams the first
  sheet's XML; one task per file, nothing passes through the driver.
* ``parse_status_rows`` reads the header on row 6 of every file and turns
  each later non-blank row into the 16 typed export columns, with Spark SQL
  expressions only.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.schemas import PARSED_STATUS, SHEET_ROWS, STATUS_FIELDS, STATUS_HEADERS

HEADER_ROW = 6
# Day zero of spreadsheet date serials: serial 1 is 1899-12-31.
SERIAL_EPOCH = "1899-12-30"


# ---------------------------------------------------------------- typed parsing


def _whole_number(raw: Column) -> Column:
    """'123' or '123.0' → 123; any other text → null."""
    digits = F.regexp_extract(raw, r"^(-?[0-9]+)(\.0+)?$", 1)
    return F.when(digits != "", digits).try_cast("long")


def _date(raw: Column) -> Column:
    """ISO 'YYYY-MM-DD' text, or a whole-number day serial counted from 1899-12-30."""
    iso = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")))
    serial = _whole_number(raw)
    by_serial = F.when(serial.between(-693593, 2958465), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int")))
    return F.coalesce(iso.cast("date"), by_serial)


def _typed(raw: Column, spark_type: str) -> Column:
    if spark_type == "bigint":
        return _whole_number(raw)
    if spark_type == "int":
        return _whole_number(raw).try_cast("int")
    if spark_type == "date":
        return _date(raw)
    return raw


def parse_status_rows(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Raw workbook rows → one typed export row per non-blank row below the header.

    A cell belongs to the header name at its list position; cells past the
    end are null and empty strings are null. Headers missing from a file
    leave their column null. Rows above the header are ignored.
    """
    rows = rows.dropDuplicates(["file_name", "row_number"])
    headers = rows.where(F.col("row_number") == header_row).select(
        "file_name", F.col("cells").alias("_header")
    )
    blank = F.forall("cells", lambda x: x.isNull() | (x == ""))
    data = rows.where((F.col("row_number") > header_row) & ~blank)
    joined = data.join(headers, "file_name", "left")
    out = [F.col("file_name"), F.col("row_number")]
    types = {name: t.simpleString() for name, t in STATUS_FIELDS}
    for header, name in STATUS_HEADERS:
        pos = F.coalesce(F.array_position("_header", F.lit(header)), F.lit(0)).cast("int")
        cell = F.when(pos > 0, F.try_element_at("cells", pos))
        cell = F.when(cell != "", cell)
        out.append(_typed(cell, types[name]).alias(name))
    return joined.select(*out).select(*[F.col(f.name).cast(f.dataType) for f in PARSED_STATUS.fields])


# ---------------------------------------------------------------- xlsx decoding

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """The text of a string element, without the phonetic readings that some workbooks add."""
    read_aloud = {t for reading in elem.iter(f"{_NS}rPh") for t in reading.iter(f"{_NS}t")}
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t") if t not in read_aloud)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    from xml.etree import ElementTree as ET

    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_NS}sheets/{_NS}sheet")
    rid = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def workbook_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the first sheet of one ``.xlsx`` file.

    Shared and inline strings become their text; numbers keep the text they
    are stored as (dates are day serials); trailing empty cells are cut.
    """
    from xml.etree import ElementTree as ET

    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for _, elem in ET.iterparse(zf.open("xl/sharedStrings.xml")):
            if elem.tag == f"{_NS}si":
                shared.append(_text_of(elem))
                elem.clear()
    with zf.open(_first_sheet_path(zf)) as sheet:
        for _, elem in ET.iterparse(sheet):
            if elem.tag != f"{_NS}row":
                continue
            cells: list[str | None] = []
            for c in elem.iter(f"{_NS}c"):
                kind = c.get("t")
                v = c.find(f"{_NS}v")
                if kind == "s":
                    text = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_ = c.find(f"{_NS}is")
                    text = _text_of(is_) if is_ is not None else None
                else:
                    text = v.text if v is not None else None
                idx = _column_index(c.get("r")) if c.get("r") else len(cells)
                while len(cells) < idx:
                    cells.append(None)
                cells.append(text)
            while cells and cells[-1] in (None, ""):
                cells.pop()
            yield int(elem.get("r")), cells
            elem.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = [(path, r, cells) for r, cells in workbook_rows(content)]
            yield pd.DataFrame(out, columns=["file_name", "row_number", "cells"])


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw rows of the first sheet of every workbook under ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decode, SHEET_ROWS)
