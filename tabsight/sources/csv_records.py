"""CSV files whose quoted fields hold line breaks, read by many tasks at once.

A line alone can't tell whether it starts inside quotes; that depends on how many
quotes come before it in the file.  So every piece of a file counts its quotes,
the counts are added up over the pieces, and each piece then knows how it begins.
Lines that belong to one record are joined before the record is split into fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsight.functions.coerce import strip_ws
from tabsight.session import ensure_checkpointing
from tabsight.sources.csv_lines import missing_to_null, split_fields, typed_column

#: A piece of a file has up to two to the power of this lines.
PIECE_BITS = 14
#: Where a file set has more pieces, what is known of each piece isn't sent to all tasks.
PIECES_SENT = 100_000
#: Bytes of lines that a task puts in order, and what a line takes besides its text.
TASK_BYTES, LINE_BYTES = 2**25, 64


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record_no, record, n_lines): the records of all files below ``path``, the header being number 1.

    A record ends at a line feed outside quotes.  An open quote runs to the end of its file.
    Lines are put in order piece by piece, so a task holds some pieces and not a whole block of a file.
    """
    ensure_checkpointing(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).withColumns({
            "piece": F.shiftright("at", PIECE_BITS), "quotes": F.length("line") - F.length(F.replace("line", F.lit('"')))})
    lines = lines.checkpoint()  # fixes the lines' order within their block

    before_piece = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)  # one row per piece
    before_line = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    up_to_line = before_line.rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast("long")
    pieces = lines.groupBy("file", "block", "piece").agg(
        F.min("at").alias("id"), F.sum("quotes").alias("n"), F.sum(F.octet_length("line") + LINE_BYTES).alias("bytes")).withColumn(
        "quotes_before", F.coalesce(F.sum("n").over(before_piece), none)).drop("n").checkpoint()
    size = pieces.agg(F.count("id").alias("pieces"), F.coalesce(F.sum("bytes"), none).alias("bytes")).first()
    sent = F.broadcast if size["pieces"] <= PIECES_SENT else lambda table: table

    # From here on a line carries its piece's id, not the long path of its file.
    begun = lines.join(sent(pieces), ["file", "block", "piece"]).select("id", "at", "line", "quotes", "quotes_before")
    begun = begun.repartition(1 + size["bytes"] // TASK_BYTES, "id")
    outside = (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(before_line), none)) % 2 == 0
    numbered = begun.withColumn("starts", outside.cast("long")).select("id", "at", "line", F.sum("starts").over(up_to_line).alias("own_no"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "line")))
    parts = numbered.groupBy("id", "own_no").agg(in_order.alias("lines")).select(
        "id", "own_no", F.array_join("lines.line", "\n").alias("record"), F.size("lines").alias("n_lines")).checkpoint()

    starts = parts.groupBy("id").agg(F.max("own_no").alias("n"))
    places = pieces.join(starts, "id").withColumn("records_before", F.coalesce(F.sum("n").over(before_piece), none)).checkpoint()
    placed = parts.join(sent(places), "id").withColumn("record_no", F.col("records_before") + F.col("own_no"))
    columns = ["file", "record_no", "record", "n_lines"]
    # Only a piece's first and last record can have lines in other pieces.
    within = (F.col("own_no") > 0) & (F.col("own_no") < F.col("n"))
    cut = placed.where(~within).groupBy("file", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "piece", "record"))).alias("parts"), F.sum("n_lines").cast("int").alias("n_lines"))
    return placed.where(within).select(columns).unionByName(cut.withColumn("record", F.array_join("parts.record", "\n")).select(columns))


def typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """The data records as typed columns of ``schema``, which the header must name in this order, and n_lines.

    Missing-value tokens become null, as does a number that doesn't parse.  A carriage
    return before a record's end is part of the line break.  Raises an error if a
    header differs; records with another number of fields raise one when they are read.
    """
    fields = split_fields(F.regexp_replace("record", "\r$", ""))
    header = records.where("record_no = 1").select(F.transform(fields, strip_ws).alias("names")).distinct().collect()
    if any(r["names"] != schema.names for r in header):
        raise ValueError(f"expected the columns {schema.names}, found {[r['names'] for r in header]}")
    size = F.size("fields")
    checked = F.when(size == len(schema), F.col("fields")).otherwise(F.raise_error(F.format_string(
        "record %d of %s has %d fields", "record_no", "file", size)).cast("array<string>"))
    split = records.where("record_no > 1").withColumn("fields", fields).select(checked.alias("fields"), "n_lines")

    def typed(i: int) -> Column:
        kind = schema[i].dataType.simpleString()
        value = missing_to_null(F.col("fields")[i])
        return typed_column(value, kind).cast(kind).alias(schema[i].name)

    return split.select(*[typed(i) for i in range(len(schema))], "n_lines")
