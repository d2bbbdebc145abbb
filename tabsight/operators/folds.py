"""Shuffled and stratified k-fold assignment.

Rows are put in a seeded pseudo-random order (a hash of the seed and the row
key, then the key itself) and numbered with the distributed row numbering;
fold = (position - 1) mod k.  Fold sizes therefore differ by at most one
(within each class for the stratified variant), the assignment does not follow
key order, and it depends only on the seed and the data, never on how the
table is partitioned.  Copies of a row tie on the order and are
interchangeable, so each copy still gets its own fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.coerce import col_of
from tabsight.operators.ordered import row_numbers


def assign_folds(
    df: DataFrame,
    key: Sequence[str],
    k: int = 5,
    seed: int = 42,
    stratify_by: str | None = None,
    name: str = "fold",
) -> DataFrame:
    """Add ``name`` in 0..k-1 to every row (checkpointed, ready for repeated fold filters)."""
    shuffle = F.xxhash64(F.lit(seed), *[col_of(c) for c in key])
    keyed = df.withColumn("__shuffle", shuffle)
    parts = [stratify_by] if stratify_by else []
    numbered = row_numbers(keyed, order_by=["__shuffle", *key], partition_by=parts, name="__pos")
    return numbered.withColumn(name, ((F.col("__pos") - 1) % k).cast("int")).drop("__shuffle", "__pos")
