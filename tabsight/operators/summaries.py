"""Profiles kept up to date from small daily summaries that can be merged.

Each day of a log is summed up once, per group: exact counts, a HyperLogLog
sketch of distinct keys and a KLL sketch of a measure.  A profile of any number
of days merges their summaries, so a new day never means rereading the log.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double

#: log2 of a HyperLogLog sketch's registers: a standard error of 0.8%.
DISTINCT_BITS = 14
#: Size of a KLL sketch: ranks are right within about 0.5% of the rows.
QUANTILE_SIZE = 800


def summarise(rows: DataFrame, day: str, group: str, key: str, measure: str) -> DataFrame:
    """(day, group, events, missing, keys, spread): one summary per day and group; NaN counts as missing."""
    x = as_double(measure)
    return rows.groupBy(F.col(day).cast("date").alias("day"), F.col(group).alias("group")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(x.isNull()).alias("missing"),
        F.hll_sketch_agg(key, F.lit(DISTINCT_BITS)).alias("keys"), F.kll_sketch_agg_double(x, F.lit(QUANTILE_SIZE)).alias("spread"))


def last_day(spark: SparkSession, folder: str) -> date | None:
    """The latest day summed up in ``folder``; None if there is none."""
    try:
        return spark.read.parquet(folder).agg(F.max("day")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_days(rows: DataFrame, folder: str, day: str, group: str, key: str, measure: str) -> None:
    """Sum up the days after the last one in ``folder`` and add them; earlier rows are skipped by the scan's filter.

    ``day`` is the time of arrival.  Call this with complete days: a day is summed up once.
    """
    last = last_day(rows.sparkSession, folder)
    new = rows if last is None else rows.where(F.col(day) >= F.date_add(F.lit(last), 1).cast(rows.schema[day].dataType))
    summarise(new, day, group, key, measure).write.mode("append").parquet(folder)


def rolling(summaries: DataFrame, days: int) -> DataFrame:
    """(day, group, events, missing, distinct_keys, median) over the ``days`` dates up to each day on which the group has rows.

    The median is one of the values, null if all are missing.
    """
    own = summaries.select(F.col("day").alias("from"), "group", "events", "missing", "keys", "spread")
    reach = own.withColumn("day", F.explode(F.sequence("from", F.date_add("from", days - 1))))
    present = F.bool_or(F.col("from") == F.col("day"))
    has_values = F.when(F.col("events") > F.col("missing"), F.col("spread"))
    merged = reach.groupBy("day", "group").agg(
        F.sum("events").alias("events"), F.sum("missing").alias("missing"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        F.kll_merge_agg_double(has_values).alias("spread"), present.alias("present")).where("present")
    median = F.when(F.col("events") > F.col("missing"), F.kll_sketch_get_quantile_double("spread", F.lit(0.5)))
    return merged.select("day", "group", "events", "missing", "distinct_keys", median.alias("median"))
