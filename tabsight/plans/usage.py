"""Batch jobs over the product usage log: profile, drift by arrival and event time, distributions.

The log is the largest table (and one integration account holds a large share
of its rows), so every job here aggregates with map-side partial aggregation
and orders rows only through the distributed row numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double
from tabsight.operators import drift as D
from tabsight.operators import profile as P
from tabsight.operators import summaries as S
from tabsight.operators.quantiles import approx_quantiles as approx_q
from tabsight.operators.quantiles import exact_quantiles
from tabsight.plans.common import write_result
from tabsight.session import job_dir
from tabsight.sources.tables import read_table

TABLE = "usage_log"
GROUP = "feature"
MEASURE = "minutes"


def usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: rows, missing minutes and a summary of minutes (re-deliveries included)."""
    df = usage(spark, tables_dir)
    x = as_double(MEASURE)
    stats = df.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(x.isNull()).alias("minutes_missing"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.count_if(x < 0).alias("negative_minutes"))
    med = exact_quantiles(df.select(GROUP, x.alias("value")), [GROUP], [0.5]).select(GROUP, F.col("quantiles")[0].alias("median"))
    out = stats.join(med, GROUP, "left")
    return out.select(GROUP, "rows", "minutes_missing", *[F.round(c, 4).alias(c) for c in ("mean", "median", "std", "min", "max")],
                      "negative_minutes").orderBy(GROUP)


def position_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second half of the log by arrival order (received time, then event id)."""
    df = usage(spark, tables_dir).select("event_id", "received_ts")
    return D.split_halves(df, order_by=["received_ts", "event_id"], labels=("first", "second"))


def usage_drift_by_time(spark: SparkSession, tables_dir: str, min_count: int = 20) -> DataFrame:
    """Per feature, Welch's test of minutes between the early and late half by event time."""
    df = usage(spark, tables_dir).select(GROUP, "event_ts", "event_id", MEASURE)
    split = D.split_halves(df, order_by=["event_ts", "event_id"], partition_by=[GROUP])
    tested = D.welch_rows(D.half_statistics(split, [MEASURE], groups=[GROUP]), min_count)
    return tested.select(
        GROUP, "n_a", "n_b", F.round("mean_a", 4).alias("mean_before"), F.round("mean_b", 4).alias("mean_after"),
        F.round(D.pct_change(F.col("mean_a"), F.col("mean_b")), 2).alias("pct_change"),
        F.round("p_value", 4).alias("p_value"), F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("drifted"),
        D.severity(F.col("p_value"), none_label="none").alias("severity"),
    ).orderBy(GROUP)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Usage minutes in 40 equal-width bins over their range."""
    return P.histogram(usage(spark, tables_dir), MEASURE, bins)


def kde_curve(spark: SparkSession, tables_dir: str, points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian density of usage minutes at 200 points, scaled to histogram counts."""
    return P.kde_curve(usage(spark, tables_dir), MEASURE, points, bins)


def approx_distinct_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct estimates of every column.

    Columns are stacked as (column, 64-bit hash of the value) so that one
    grouped sketch per column is built with map-side partial aggregation;
    missing values (and NaN) contribute nothing.  ``rsd`` 0.01 keeps the
    estimate within 5% of the exact count with a wide margin.
    """
    df = usage(spark, tables_dir)
    types = dict(df.dtypes)
    names = df.columns
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("ordinal"),
                 F.when((as_double(c) if types[c] == "double" else F.col(c)).isNotNull(), F.xxhash64(c)).alias("h"))
        for i, c in enumerate(names)])
    sketches = df.select(F.inline(cells)).groupBy("column", "ordinal").agg(
        F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    rows = df.count()
    return sketches.orderBy("ordinal").select("column", F.lit(rows).cast("bigint").alias("rows"), "approx_distinct")


def approx_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of minutes per feature (rank error at most n / accuracy)."""
    df = usage(spark, tables_dir).select(GROUP, as_double(MEASURE).alias("value"))
    q = approx_q(df, [GROUP], [0.25, 0.5, 0.75], accuracy)
    return q.select(GROUP, "n", F.col("quantiles")[0].alias("q25"), F.col("quantiles")[1].alias("q50"),
                    F.col("quantiles")[2].alias("q75")).orderBy(GROUP)


def approx_iqr_outliers(spark: SparkSession, tables_dir: str, accuracy: int = 10_000, factor: float = 1.5) -> DataFrame:
    """Outliers of minutes per feature against fences from approximate quartiles (exact count)."""
    values = usage(spark, tables_dir).select(GROUP, as_double(MEASURE).alias("value"))
    q = approx_q(values, [GROUP], [0.25, 0.75], accuracy).select(
        GROUP, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    out = P.count_outside_fences(values, q, factor, [GROUP])
    return out.select(GROUP, "n", "q1", "q3", "outliers").orderBy(GROUP)


def data_health_trend(spark: SparkSession, tables_dir: str, needs_attention: float = 0.05) -> DataFrame:
    """Per day of arrival and column: rows, missing cells and distinct values, to catch a broken export early.

    Every date from the first to the last arrival has its rows, also when nothing came.
    """
    df = usage(spark, tables_dir).withColumn("__day", F.to_date("received_ts"))
    columns = [c for c in df.columns if c != "__day"]
    types = dict(df.dtypes)
    # Adding 0 makes -0.0 the same text as 0.0.
    text = {c: ((as_double(c) + 0.0) if types[c] in ("double", "float") else F.col(c)).cast("string") for c in columns}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), text[c].alias("value")) for c in columns])
    counts = df.select(F.col("__day").alias("day"), F.inline(cells)).groupBy("day", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("day", "column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("n_unique"))
    days = df.agg(F.min("__day").alias("a"), F.max("__day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    every = days.select("day", F.explode(F.array(*map(F.lit, columns))).alias("column"))
    share = F.col("missing") / F.when(F.col("rows") > 0, F.col("rows"))
    out = every.join(found, ["day", "column"], "left").na.fill(0, ["rows", "missing", "n_unique"])
    return out.select("day", "column", "rows", "missing", share.alias("missing_share"), "n_unique", F.when(
        share < needs_attention, "Clean").otherwise("Needs attention").alias("health")).orderBy("day", "column")


def rolling_usage_profile(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Usage per feature over the 30 dates up to each date of arrival, merged from stored daily summaries."""
    folder = f"{job_dir(spark, 'usage_summaries', tables_dir, fresh=True)}/days"
    S.add_days(usage(spark, tables_dir), folder, "received_ts", GROUP, "sub_id", MEASURE)
    return S.rolling(spark.read.parquet(folder), days).select(
        "day", F.col("group").alias(GROUP), "events", F.col("missing").alias("minutes_missing"),
        F.col("distinct_keys").alias("active_subscribers"), F.col("median").alias("median_minutes")).orderBy("day", GROUP)


def subscriber_usage_table(spark: SparkSession, tables_dir: str, recent_days: int = 30) -> DataFrame:
    """Every subscriber once with what their usage events add up to, as one wide table to analyse.

    Re-delivered events count once; subscribers without usage have zero counts.
    """
    events = usage(spark, tables_dir)
    at = F.col("event_ts")
    # One value: the latest event, from which recent events are counted back.
    latest = F.lit(events.agg(F.max(at).cast("string")).first()[0]).cast(dict(events.dtypes)["event_ts"])
    recent = at > latest - F.make_dt_interval(F.lit(recent_days))
    per_subscriber = events.dropDuplicates(["event_id"]).groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(recent).alias("events_30d"),
        F.count_distinct(at.cast("date")).alias("active_days"), F.count_distinct("feature").alias("features_used"),
        F.sum(F.when(~F.isnan("minutes"), F.col("minutes"))).alias("total_minutes"),
        (F.count_if(F.col("outcome").isin("error", "timeout")) / F.count(F.lit(1))).alias("failed_share"),
        F.max(at).alias("last_event_ts"))
    people = read_table(spark, tables_dir, "subscribers").dropDuplicates(["sub_id"])
    joined = people.join(per_subscriber, "sub_id", "left").fillna(
        0, ["events", "events_30d", "active_days", "features_used"])
    return write_result(spark, joined, "subscriber_usage_table", "subscribers", tables_dir)
