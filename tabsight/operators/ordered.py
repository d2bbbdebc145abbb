"""Distributed row numbering: positions in a total order without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task, and a
window partitioned by a hot key does the same for that key.  Instead the rows
are range-partitioned on the full sort key (group columns first), sorted inside
each partition, and given their partition id and position inside the partition
before being checkpointed to the shared checkpoint folder, so every later read
sees the same numbering even if an executor is lost.  A small table of row
counts per (group, partition) then yields each partition's offset within its
group; it has at most one row per partition plus one per group boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import ensure_checkpointing

_PID = "__pid"
_MID = "__mid"
_LOCAL = "__local"

#: Tables with more rows aren't shuffled once more to learn their offsets, unless these are more than so many themselves.
ROWS_IN_PLACE, OFFSETS_SENT = 250_000, 100_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``partition_by`` group.

    Rows that tie on the whole sort key get consecutive positions in an arbitrary
    order, so the key should break ties wherever that matters (copies of a row
    are interchangeable).  The result is checkpointed; reuse it freely.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    parts = list(partition_by)
    sort_key = _cols(parts) + _cols(order_by)
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = placed.groupBy(*parts, _PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first")).checkpoint(eager=True)
    size = counts.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("offsets")).first()
    w = Window.partitionBy(*[F.col(p) for p in parts]).orderBy(_PID) if parts else Window.orderBy(_PID)
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    if (size["rows"] or 0) > ROWS_IN_PLACE and size["offsets"] <= OFFSETS_SENT:
        offsets = F.broadcast(offsets)
    numbered = placed.join(offsets, on=[*parts, _PID], how="inner")
    return numbered.withColumn(name, F.col("__offset") + F.col(_MID) - F.col("__first") + 1).drop(
        "__offset", "__first", _PID, _MID
    )
