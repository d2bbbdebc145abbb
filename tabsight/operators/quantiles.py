"""Exact and approximate quantiles of long ``(group, value)`` tables.

Spark's exact ``percentile`` keeps a value -> count map per group and merges it
in one task, which is fine while a group has a bounded number of distinct
values.  Groups whose (approximate) distinct count exceeds ``inmemory_limit``
are answered by sorting instead: a distributed row numbering picks the two
order statistics around each requested position, so no task ever holds a
whole group.  Both paths interpolate linearly at position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.ordered import row_numbers

INMEMORY_LIMIT = 1_000_000


def _by_sorting(values: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    numbered = row_numbers(values, order_by=["value"], partition_by=groups, name="rn")
    sizes = values.groupBy(*groups).agg(F.count("value").alias("n"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        wanted.append(F.struct(F.lit(i).alias("i"), pos.alias("pos"), (F.floor(pos) + 1).alias("r")))
        wanted.append(F.struct(F.lit(i).alias("i"), pos.alias("pos"), (F.floor(pos) + 2).alias("r")))
    needed = sizes.select(*groups, "n", F.inline(F.array(*wanted)))
    picked = needed.join(numbered.withColumnRenamed("rn", "r"), on=[*groups, "r"], how="left")
    per_prob = picked.groupBy(*groups, "n", "i", "pos").agg(
        F.min("value").alias("v_lo"), F.max("value").alias("v_hi"), F.min("r").alias("r_lo")
    )
    frac = F.col("pos") - (F.col("r_lo") - 1)
    per_prob = per_prob.withColumn("q", F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
    return per_prob.groupBy(*groups, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda s: s["q"]).alias("quantiles")
    )


# Up to this many groups, per-group sizes are read on the driver to choose the method.
GROUPS_ON_DRIVER = 10_000


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    probs: Sequence[float],
    inmemory_limit: int = INMEMORY_LIMIT,
) -> DataFrame:
    """Exact linear-interpolated quantiles of column ``value`` per group.

    ``values`` has the group columns and a double ``value`` column; NULL values are
    ignored.  Returns the group columns, ``n`` and ``quantiles`` (one per prob, in
    order; groups without values are absent).
    """
    groups = list(groups)
    values = values.where(F.col("value").isNotNull())
    stats = values.groupBy(*groups).agg(F.approx_count_distinct("value", 0.05).alias("d"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])

    def in_memory(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*groups).agg(
            F.count("value").alias("n"), F.percentile(F.col("value"), prob_array).alias("quantiles"))

    seen = stats.limit(GROUPS_ON_DRIVER + 1).collect()
    if len(seen) <= GROUPS_ON_DRIVER:
        large = [r for r in seen if r["d"] > inmemory_limit]
        if not large:
            return in_memory(values)
        if not groups:
            return _by_sorting(values, groups, probs)
        keys = values.sparkSession.createDataFrame([tuple(r[g] for g in groups) for r in large], stats.select(*groups).schema)
        small_part = in_memory(values.join(keys, on=groups, how="left_anti"))
        return small_part.unionByName(_by_sorting(values.join(keys, on=groups, how="left_semi"), groups, probs))
    large_keys = stats.where(F.col("d") > inmemory_limit).select(*groups)
    small_part = in_memory(values.join(large_keys, on=groups, how="left_anti"))
    return small_part.unionByName(_by_sorting(values.join(large_keys, on=groups, how="left_semi"), groups, probs))


def approx_quantiles(values: DataFrame, groups: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) per group; one pass, bounded memory.

    A group without values has n = 0 and null quantiles.
    """
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    return values.groupBy(*groups).agg(
        F.count("value").alias("n"),
        F.percentile_approx(F.col("value"), prob_array, accuracy).alias("quantiles"),
    )
