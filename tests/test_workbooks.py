"""Small made-up workbooks read back: dates, long ids, repeated headers and long sheets."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest

from tabsight.sources.workbook import first_sheet_cells, workbook_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd&quot; at &quot;hh:mm"/>'
          '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')


def _workbook(rows, settings=""):
    """A workbook of ready-made cells; a text stands for itself."""
    cell = lambda c: c if c.startswith("<c") else f'<c t="inlineStr"><is><t xml:space="preserve">{c}</t></is></c>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINK}">{settings}<sheets><sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="x" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(
            f"<row>{''.join(map(cell, r))}</row>" for r in rows) + "</sheetData></worksheet>")
    return buffer.getvalue()


def test_dates_ids_and_repeated_headers_survive(spark):
    first = _workbook([
        ["id", "when", "Note", "note", "late"],
        ["12345678901234567890", '<c s="1"><v>45352</v></c>', "a", "007", '<c s="3"><v>1.5</v></c>'],
        ["00000000000000000001", '<c s="2"><v>45352.604178240741</v></c>', "n/a", " b ", "<c/>"]])
    second = _workbook([["NOTE", "when"], ["z", '<c s="1"><v>1</v></c>']], '<workbookPr date1904="1"/>')
    table = workbook_table(spark.createDataFrame([("1.xlsx", first), ("2.xlsx", second)], "path string, content binary"))
    assert dict(table.dtypes) == {"workbook": "string", "row_no": "int", "id": "string", "late": "double", "NOTE": "string",
                                  "note.1": "string", "when": "timestamp_ntz"}
    rows = [r.asDict() for r in table.orderBy("workbook", "row_no").collect()]
    assert [r["id"] for r in rows] == ["12345678901234567890", "00000000000000000001", None]
    assert [r["when"] for r in rows] == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 14, 30, 1), dt.datetime(1904, 1, 2)]
    assert [r["late"] for r in rows] == [1.5, None, None]
    notes = [[v for k, v in r.items() if k.lower().startswith("note")] for r in rows]
    assert notes == [["a", "007"], [None, " b "], ["z", None]]


def test_memory_does_not_grow_with_the_sheet():
    peaks = []
    for n in (2_000, 40_000):
        content = _workbook([[f"<c><v>{i}</v></c>", "<c><v>2.50</v></c>"] for i in range(n)])
        tracemalloc.start()
        assert sum(1 for _ in first_sheet_cells(content)) == 2 * n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < peaks[0] + 500_000


@pytest.mark.parametrize(("raw", "text"), [("2.50", "2.5"), ("3.0", "3"), ("12345678901234567890", "12345678901234567890"), ("1E3", "1000")])
def test_numbers_keep_their_digits(raw, text):
    assert [c[2] for c in first_sheet_cells(_workbook([[f"<c><v>{raw}</v></c>"]]))] == [text]
