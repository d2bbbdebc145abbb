"""Spreadsheet workbooks (.xlsx): the first sheet of every file as one typed table.

Workbooks come as rows of a path and its content, from a folder or any other
table, so each is parsed by the executor that reads it.  The sheet's XML is read
row by row and cells leave in batches, so memory doesn't grow with its length.
The first row is the header (names trimmed), cells equal to a missing-value token
are NULL, and a column that holds only date cells becomes a timestamp.  All other
types follow the rules of CSV uploads, over every workbook that has the column:
bigint, else double, else boolean, else string.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.coerce import strip_ws
from tabsight.sources import csv_lines as C
from tabsight.sources.names import unique_names

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")
#: Numbers of the built-in formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: What doesn't count in a format of one's own: quoted and escaped text, colours and conditions.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.I)

#: Cells that leave the parser together.
BATCH_CELLS = 50_000
CELL_SCHEMA = "path string, row_no int, col_ordinal int, value string, is_date boolean"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _number_text(raw: str) -> str:
    """A number as text: whole numbers without a fraction, and digits that a double can't hold as they are."""
    if re.fullmatch(r"-?\d+", raw):
        return raw
    try:
        x = float(raw)
    except ValueError:
        return raw
    return str(int(x)) if x.is_integer() and abs(x) < 2**53 else repr(x)


def _time_text(raw: str, from_1904: bool) -> str:
    """A day number as a timestamp, to the millisecond."""
    days = float(raw)
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if days >= 60 else 31)
    return str(start + dt.timedelta(milliseconds=round(days * 86_400_000)))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): _FORMAT_TEXT.sub("", f.get("formatCode", "")).split(";")[0] for f in root.iter(f"{_MAIN}numFmt")}
    dates = {k for k, code in own.items() if code.lower() != "general" and re.search("[ymdhs]", code, re.I)} | (DATE_FORMATS - set(own))
    styles = root.find(f"{_MAIN}cellXfs")
    return {i for i, style in enumerate(styles if styles is not None else ()) if int(style.get("numFmtId", 0)) in dates}


def _elements(file: io.BufferedIOBase, parent: str, name: str) -> Iterator[ET.Element]:
    """The elements of a name inside a parent, each let go before the next is read."""
    holder = None
    for event, element in ET.iterparse(file, ("start", "end")):
        if event == "start" and element.tag == parent:
            holder = element
        elif event == "end" and element.tag == name:
            yield element
            holder.clear()


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str | None, bool]]:
    """(row, column, text, whether it is a date) of every cell of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as file:
                shared = [_text(item) for item in _elements(file, f"{_MAIN}sst", f"{_MAIN}si")]
        book, dates = ET.fromstring(z.read("xl/workbook.xml")), _date_styles(z)
        settings = book.find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        link = next(book.iter(f"{_MAIN}sheet")).get(f"{_LINK}id")
        target = next(r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")) if r.get("Id") == link)
        with z.open(target.lstrip("/") if target.startswith("/") else f"xl/{target}") as file:
            row_no = 0
            for row in _elements(file, f"{_MAIN}sheetData", f"{_MAIN}row"):
                row_no, column = int(row.get("r", row_no + 1)), 0
                for cell in row.iter(f"{_MAIN}c"):
                    place = _REF.match(cell.get("r", ""))
                    column = _column_number(place[1]) if place else column + 1
                    kind, raw = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
                    is_date = kind == "d" or kind == "n" and int(cell.get("s", 0)) in dates
                    if kind == "inlineStr":
                        raw = _text(cell)
                    elif kind == "s" and raw is not None:
                        raw = shared[int(raw)]
                    elif kind == "b" and raw is not None:
                        raw = "True" if raw == "1" else "False"
                    elif kind == "n" and raw is not None:
                        raw = _time_text(raw, from_1904) if is_date else _number_text(raw)
                    yield row_no, column, raw, is_date


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks in ``folder``: path, content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per cell of the first sheet of every workbook in ``files`` (path, content): path, row_no, col_ordinal, value, is_date."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                cells = first_sheet_cells(bytes(content))
                while batch := list(islice(cells, BATCH_CELLS)):
                    yield pd.DataFrame([(path, *cell) for cell in batch], columns=["path", "row_no", "col_ordinal", "value", "is_date"])

    return files.select("path", "content").mapInPandas(parse, CELL_SCHEMA)


def workbook_table(files: DataFrame) -> DataFrame:
    """The first sheets of all workbooks in ``files`` (path, content) stacked into one typed table, plus ``workbook`` and ``row_no``.

    Headers that differ in letter case only are one column.  A header that a
    workbook repeats gives further columns, with a number after the name.
    """
    cells = workbook_cells(files).cache()
    name = strip_ws(F.coalesce("value", F.lit("")))
    again = F.row_number().over(Window.partitionBy("path", F.lower(name)).orderBy("col_ordinal"))  # one row per header
    headers = cells.where("row_no = 1").select(
        "path", "col_ordinal", name.alias("col_name"), F.concat_ws(" ", F.lower(name), again).alias("column"))
    body = cells.where("row_no > 1")
    grid = body.select("path", "row_no").distinct().join(headers, "path").join(body, ["path", "row_no", "col_ordinal"], "left").select(
        "path", "row_no", "column", "is_date", C.missing_to_null(F.coalesce("value", F.lit(""))).alias("value"))
    types = C.column_types(grid.select(F.lit(0).alias("upload_id"), F.lit(0).alias("col_ordinal"), F.col("column").alias("col_name"), "value"))
    dates = grid.where("value is not null").groupBy("column").agg(F.bool_and("is_date").alias("dates"))
    shown = headers.groupBy("column").agg(F.min("col_name").alias("shown"))
    layout = shown.join(types.select(F.col("col_name").alias("column"), "stored_type"), "column").join(dates, "column", "left").orderBy(
        "shown", "column").collect()
    wide = grid.groupBy("path", "row_no").pivot("column", [r["column"] for r in layout]).agg(F.first("value"))

    def typed(r) -> Column:
        value = F.col(f"`{r['column'].replace('`', '``')}`")
        return value.try_cast("timestamp_ntz") if r["dates"] else C.typed_column(value, r["stored_type"])

    names = unique_names([r["shown"] for r in layout], taken=("workbook", "row_no"))
    return wide.select(F.col("path").alias("workbook"), "row_no", *[typed(r).alias(n) for r, n in zip(layout, names, strict=True)])
