"""CSV files with line breaks inside quoted fields, over many blocks."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tabsight.sources import csv_records as module
from tabsight.sources.csv_records import csv_records, typed_records

SCHEMA = StructType().add("id", LongType()).add("note", StringType()).add("price", DoubleType())


def test_records_survive_blocks_that_begin_inside_quotes(spark, tmp_path):
    rng = random.Random(4)
    # Notes made up of everything that could mislead a reader.
    rows = [(i, "".join(rng.choices(["\n", ",", '"', "word", " ", "é", "\t", "\n\n"], k=rng.randint(1, 40))), i / 8) for i in range(2_000)]
    for part in range(2):
        with open(tmp_path / f"part{part}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(SCHEMA.names)
            writer.writerows(rows[part::2])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        records = csv_records(spark, str(tmp_path)).cache()
        got = typed_records(records, SCHEMA).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r)[:3] for r in got) == rows
    assert all(r["n_lines"] == 1 + r["note"].count("\n") for r in got)


def test_one_block_is_put_in_order_by_several_tasks(spark, tmp_path, monkeypatch):
    # Made up: one record over many pieces, records that end with a piece, empty lines, and a quote that stays open.
    records = ["id,note", '1,"' + "\n" * 30 + 'x"', "2,a", "", *[f'{i},"b\n{i}"' for i in range(3, 40)], '40,"open', "", "end"]
    (tmp_path / "a.csv").write_text("\n".join(records) + "\n")
    frame, tasks = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def noted(self, *args, **kwargs):
        held = checkpoint(self, *args, **kwargs)
        if "record" in held.columns:
            tasks.append(held.select(F.spark_partition_id()).distinct().count())
        return held

    monkeypatch.setattr(module, "PIECE_BITS", 2)
    monkeypatch.setattr(frame, "checkpoint", noted)
    monkeypatch.setattr(module, "TASK_BYTES", 1_000)
    got = csv_records(spark, str(tmp_path)).orderBy("record_no").collect()
    expected = [*records[:-3], "\n".join(records[-3:])]
    assert [(r["record_no"], r["record"], r["n_lines"]) for r in got] == [(i, x, 1 + x.count("\n")) for i, x in enumerate(expected, 1)]
    assert tasks and min(tasks) > 1


def test_headers_tokens_and_wrong_field_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,note,price\r\n1,"a\r\nb",2.5\r\n,NA,x\r\n')
    got = typed_records(csv_records(spark, str(tmp_path / "a.csv")), SCHEMA).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a\r\nb", 2.5, 2), (None, None, None, 1)]
    (tmp_path / "b.csv").write_text("id,note,price\n1,2\n")
    with pytest.raises(Exception, match="record 2 of .* has 2 fields"):
        typed_records(csv_records(spark, str(tmp_path / "b.csv")), SCHEMA).collect()
    (tmp_path / "c.csv").write_text("id,other,price\n")
    with pytest.raises(ValueError, match="other"):
        typed_records(csv_records(spark, str(tmp_path / "c.csv")), SCHEMA)
