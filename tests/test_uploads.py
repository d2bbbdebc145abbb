"""CSV lines: quote-aware splitting, missing tokens, quarantine of bad lines, type inference, roles."""

from __future__ import annotations

import datetime as dt

import pytest

from tabsight.operators import roles as R
from tabsight.plans.uploads import upload_changes, upload_summary
from tabsight.sources import csv_lines as C
from tabsight.sources.tables import UPLOAD_LINES


def _lines(spark, files):
    rows = []
    when = dt.datetime(2025, 1, 1)
    for uid, (name, lines) in enumerate(files, start=1):
        for i, line in enumerate(lines, start=1):
            rows.append((uid, name, when, i, line))
    return spark.createDataFrame(rows, UPLOAD_LINES)


# Invented file contents for the test: quoted commas, doubled quotes, tokens and a short line.
FILE_A = [
    ' id , Total.Amount ,note,flag,when,count',
    '1,10.5,"a, b",true,2024-01-01,3',
    '2,NA,"say ""hi""",False,2024-01-02,4',
    '3, 7 ,plain,TRUE,2024-01-03,5',
    '4,3e2,,false,n/a,6',
    '5,1.0,too,short',
]
FILE_B = ['k,v', 'x,1', 'y,', 'z,2']


@pytest.fixture(scope="module")
def parsed(spark):
    parts = C.parse_uploads(_lines(spark, [("a.csv", FILE_A), ("b.csv", FILE_B)]))
    cells = C.cells(parts["good"], parts["headers"]).cache()
    return parts, cells


def test_split_unquote_and_tokens(parsed):
    _, cells = parsed
    got = {(r["line_no"], r["col_name"]): r["value"] for r in cells.where("upload_id = 1").collect()}
    assert got[(2, "note")] == "a, b"
    assert got[(3, "note")] == 'say "hi"'
    assert got[(3, "Total.Amount")] is None
    assert got[(4, "Total.Amount")] == " 7 "
    assert got[(5, "note")] is None and got[(5, "when")] is None


def test_bad_lines_are_quarantined(parsed):
    parts, cells = parsed
    bad = [(r["upload_id"], r["line_no"], r["n_fields"]) for r in parts["bad"].collect()]
    assert bad == [(1, 6, 4)]
    assert cells.where("upload_id = 1").select("line_no").distinct().count() == 4


def test_types_follow_reader_rules(parsed):
    _, cells = parsed
    types = {(r["upload_id"], r["col_name"]): r["spark_type"] for r in C.column_types(cells).collect()}
    assert types[(1, "id")] == "bigint"
    assert types[(1, "Total.Amount")] == "double"
    assert types[(1, "flag")] == "boolean"
    assert types[(1, "note")] == "string"
    assert types[(1, "count")] == "bigint"
    assert types[(2, "v")] == "double"


def test_roles_per_upload(parsed):
    _, cells = parsed
    roles = {(r["upload_id"], r["column"]): r["role"] for r in R.assign_roles(upload_summary(cells)).collect()}
    assert roles[(1, "flag")] == "boolean"
    assert roles[(1, "when")] == "datetime"
    assert roles[(2, "k")] == "id"


def test_intake_writes_typed_tables_once(spark, tmp_path):
    from tabsight.plans.uploads import upload_intake
    from tabsight.session import job_dir

    folder = str(tmp_path / "tables")
    same_layout = ["k,v", "x,1", "y,2"]
    _lines(spark, [("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", same_layout)]).write.parquet(f"{folder}/upload_lines.parquet")
    first = {r["upload_id"]: r for r in upload_intake(spark, folder).collect()}
    assert (first[1]["n_rows"], first[1]["n_columns"], first[1]["n_bad_lines"]) == (4, 6, 1)
    assert first[2]["n_rows"] == 3 and first[3]["n_rows"] == 2
    root = job_dir(spark, "upload_intake", folder)
    entries = spark.read.parquet(f"{root}/manifest/*").collect()
    assert sorted(r["upload_id"] for r in entries) == [1, 2, 3]
    table_a = spark.read.parquet(next(r["path"] for r in entries if r["upload_id"] == 1))
    assert dict(table_a.dtypes)["Total.Amount"] == "double" and dict(table_a.dtypes)["flag"] == "boolean"
    second = {r["upload_id"]: r for r in upload_intake(spark, folder).collect()}
    assert second == first
    assert len(spark.read.parquet(f"{root}/manifest/*").collect()) == 3


def test_intake_reads_the_uploaded_lines_for_one_table_only(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from tabsight.plans.uploads import upload_intake

    folder = str(tmp_path / "tables")
    _lines(spark, [("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", ["k,v", "x,1"])]).write.parquet(f"{folder}/upload_lines.parquet")
    write, written = DataFrameWriter.parquet, []

    def noted(self, path, *args, **kwargs):
        written.append((path, any("upload_lines.parquet" in f for f in self._df.inputFiles())))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    upload_intake(spark, folder)
    assert len([path for path, _ in written if "/tables/layout=" in path]) == 3
    assert len([path for path, from_lines in written if from_lines]) == 1


def test_intake_of_repeated_empty_and_missing_lines(spark, tmp_path):
    from tabsight.plans.uploads import upload_intake
    from tabsight.session import job_dir

    folder = str(tmp_path / "tables")
    # Invented files: a header that comes twice, a missing line, a missing header, a header alone, and lines without one.
    rows = [(1, 1, "k,v"), (1, 1, "k,v"), (1, 2, "x,1"), (1, 3, "y,2"), (1, 3, "y,2"), (1, 4, None), (1, 5, "z"), (1, None, "w,3"),
            (2, 1, None), (2, 2, "x,1"), (3, 1, "k,v"), (4, 2, "x,1"), (5, 1, "a"), (5, 2, ""), (5, 3, "1,2")]
    lines = spark.createDataFrame(rows, "upload_id bigint, line_no int, line string").selectExpr(
        "upload_id", "concat(upload_id, '.csv') file_name", "timestamp'2025-01-01' uploaded_at", "line_no", "line")
    lines.write.parquet(f"{folder}/upload_lines.parquet")
    got = [tuple(r)[:5] for r in upload_intake(spark, folder).collect()]
    assert got == [(1, "1.csv", 6, 2, 2), (2, "2.csv", 0, None, 0), (3, "3.csv", 0, 2, 0), (5, "5.csv", 1, 1, 1)]
    root = job_dir(spark, "upload_intake", folder)
    tables = {r["upload_id"]: r["path"] for r in spark.read.parquet(f"{root}/manifest/*").collect()}
    assert sorted(tables) == [1, 3, 5]
    assert sorted(map(tuple, spark.read.parquet(tables[1]).collect())) == [(2, "x", 1)] * 2 + [(3, "y", 2)] * 4
    quarantine = spark.read.parquet(f"{root}/quarantine/*").orderBy("upload_id").collect()
    assert [tuple(r) for r in quarantine] == [(1, 5, 1, 2)] * 2 + [(5, 3, 2, 1)]


def test_wide_quoted_lines_are_split(spark):
    wide = ",".join(f'"{i}, ""x"""' for i in range(5_000))
    lines = ["", ",", 'a,"b,c",', 'a"b,c"d,e', 'a,"open,b', '"",x', wide]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r[0] for r in rows.orderBy("i").select(C.split_fields(rows["line"])).collect()]
    assert got[:6] == [[""], ["", ""], ["a", "b,c", ""], ['a"b,c"d', "e"], ["a", '"open,b'], ["", "x"]]
    assert got[6] == [f'{i}, "x"' for i in range(5_000)]


def test_intake_keeps_clashing_headers_and_long_integers(spark, tmp_path):
    from tabsight.plans.uploads import upload_intake
    from tabsight.session import job_dir

    folder = str(tmp_path / "tables")
    # Invented file: names that differ in case only, a reserved name, and integers beyond 64 bits.
    odd = ["ID,id,line_no,long", "1,2,3,12345678901234567890", "4,5,6,7"]
    _lines(spark, [("odd.csv", odd)]).write.parquet(f"{folder}/upload_lines.parquet")
    row = upload_intake(spark, folder).first()
    assert (row["n_rows"], row["n_columns"]) == (2, 4)
    path = spark.read.parquet(f"{job_dir(spark, 'upload_intake', folder)}/manifest/*").first()["path"]
    table = spark.read.parquet(path).orderBy("line_no")
    assert table.columns == ["line_no", "ID", "id.1", "line_no.1", "long"]
    assert [tuple(r) for r in table.collect()] == [(2, 1, 2, 3, "12345678901234567890"), (3, 4, 5, 6, "7")]


def test_uploads_are_compared_with_the_one_before(spark, tmp_path):
    first = ["a, b ,c", *[f"{i},0.1,x" for i in range(40)]]
    moved = ["a,b,c", *[f"{i + 30},{0.1 if i else ''},{i}" for i in range(40)]]
    other = ["a,b", "1,2"]
    files = [("1.csv", first), ("2.csv", first), ("3.csv", other), ("4.csv", moved), ("5.csv", ["a,b,c"])]
    _lines(spark, files).write.parquet(str(tmp_path / "upload_lines.parquet"))
    got = {(r["upload_id"], r["col_name"]): r for r in upload_changes(spark, str(tmp_path)).collect()}
    assert sorted(got) == [(u, c) for u in (2, 4, 5) for c in "abc"]
    assert [got[2, c]["severity"] for c in "abc"] == [None] * 3 and got[2, "b"]["p_value"] is None and got[2, "a"]["p_value"] == 1
    shifted = got[4, "a"]
    assert (shifted["previous_id"], shifted["mean_before"], shifted["mean_after"], shifted["severity"]) == (2, 19.5, 49.5, "high")
    assert (got[4, "b"]["missing_before"], got[4, "b"]["missing_after"], got[4, "b"]["severity"]) == (0, 1 / 40, None)
    assert (got[4, "c"]["type_before"], got[4, "c"]["type_after"], got[4, "c"]["mean_after"]) == ("string", "bigint", None)
    assert got[5, "a"]["previous_id"] == 4 and got[5, "a"]["type_after"] is None and got[5, "a"]["missing_after"] is None
