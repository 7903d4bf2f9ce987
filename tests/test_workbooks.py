"""The workbook reader decodes .xlsx files on the executors into raw rows,
and the parser turns them into typed export rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import duckdb
import pytest

from table_rows import rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.plans import sql_statement
from vendorwatch.schemas import CANONICAL_COLUMNS
from vendorwatch.sources.workbooks import parse_status_rows, read_workbook_rows

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, value, shared):
    if isinstance(value, str):
        if value not in shared:
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def _write_xlsx(path, rows):
    """A minimal one-sheet workbook; ``rows`` maps row number to {column letter: value}."""
    shared: list[str] = []
    body = "".join(
        f'<row r="{r}">' + "".join(_cell(f"{col}{r}", v, shared) for col, v in sorted(cells.items())) + "</row>"
        for r, cells in sorted(rows.items())
    )
    sheet = f'<worksheet xmlns="{NS}"><sheetData>{body}</sheetData></worksheet>'
    strings = f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    book = f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = (
        f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/sheet1.xml"/></Relationships>'
    )
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", strings)


def test_workbook_rows_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vw-books-")
    # Made-up export: a banner row, the header on row 6, two data rows and a blank one.
    header = {"A": "Inspection Number", "B": "Supplier Name", "C": "Date", "D": "Result", "F": "Part Number"}
    _write_xlsx(
        os.path.join(folder, "export.xlsx"),
        {
            1: {"A": "Inspection status report"},
            6: header,
            7: {"A": 101, "B": " Acme ", "C": 45000, "D": "PASS", "F": "123.0"},
            8: {"A": "102.0", "C": "2024-03-05", "D": "FAIL"},
            9: {"B": ""},
        },
    )
    raw = read_workbook_rows(spark, folder)
    got = {r["row_number"]: r["cells"] for r in raw.collect()}
    assert got[6] == ["Inspection Number", "Supplier Name", "Date", "Result", None, "Part Number"]
    assert got[7] == ["101", " Acme ", "45000", "PASS", None, "123.0"]
    assert got[9] == []

    parsed = {r["row_number"]: r for r in parse_status_rows(raw).collect()}
    assert sorted(parsed) == [7, 8]
    assert parsed[7]["inspection_number"] == 101
    assert parsed[7]["supplier_name"] == " Acme "
    assert parsed[7]["date"] == dt.date(1899, 12, 30) + dt.timedelta(days=45000)
    assert parsed[7]["part_number"] == "123.0"
    assert parsed[8]["inspection_number"] == 102
    assert parsed[8]["date"] == dt.date(2024, 3, 5)
    assert parsed[8]["supplier_name"] is None
    assert parsed[7]["po_number"] is None


def test_phonetic_readings_are_no_text():
    from xml.etree import ElementTree as ET

    from vendorwatch.sources.workbooks import _NS, _text_of

    space = _NS.strip("{}")
    # A made-up cell text with its reading.
    item = ET.fromstring(f'<si xmlns="{space}"><r><t>ab</t></r><rPh sb="0" eb="1"><t>reading</t></rPh><r><t>c</t></r></si>')
    assert _text_of(item) == "abc"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_from_workbooks_equals_the_ingest_of_their_parsed_rows(spark, folder, scratch_dir):
    d = tables(folder)
    got = jobs.ingest_workbooks(spark, d, out_dir=os.path.join(scratch_dir, "new"))
    con = duckdb.connect()
    for name in ("ncmr", "offline_inspections", "inspection_history", "sheet_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    parsed = sql_statement("parse_status_workbooks")
    con.execute(f"CREATE VIEW inspection_status AS SELECT * EXCLUDE (file_name, row_number) FROM ({parsed})")
    con.execute(f"COPY ({sql_statement('new_inspections')}) TO '{scratch_dir}/expected.parquet'")
    expected = spark.read.parquet(f"{scratch_dir}/expected.parquet").select(*CANONICAL_COLUMNS)
    assert got.columns == CANONICAL_COLUMNS
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert got.where("path = 'QIM'").count() > 0


def test_a_folder_of_workbooks_is_the_same_input_as_their_rows(spark, scratch_dir):
    d = tables("sf0.001")
    rows = spark.read.parquet(f"{d}/sheet_rows.parquet").collect()
    books: dict[str, dict] = {}
    for r in rows:
        cells = {chr(65 + i): escape(c) for i, c in enumerate(r.cells) if c is not None}
        books.setdefault(r.file_name, {})[r.row_number] = cells
    for i, sheet in enumerate(books.values()):
        _write_xlsx(os.path.join(scratch_dir, f"export{i}.xlsx"), sheet)
    from_rows = jobs.ingest_workbooks(spark, d, out_dir=f"{scratch_dir}/a")
    from_files = jobs.ingest_workbooks(spark, d, out_dir=f"{scratch_dir}/b", workbooks=scratch_dir)
    assert rows_of_spark(from_files) == rows_of_spark(from_rows)
