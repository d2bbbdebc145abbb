"""Structured Streaming jobs over the usage log, read in arrival order.

* :func:`usage_daily_feature_stream` - daily events, errors, timeouts and
  active subscribers per feature.  Rows arriving more than two days after
  their event time are dropped; re-delivered copies count once.  A chained
  windowed aggregation (per subscriber, then per day) gives exact distinct
  subscribers, and each day is appended once its window closes.
* :func:`usage_weekly_drift_stream` - weekly minutes statistics per feature
  (appended when the week closes) and Welch's test of each week against the
  previous one.
* :func:`usage_stream_profile` - a running per-feature profile; every
  micro-batch appends its snapshot to a table.

State and progress live in a checkpoint folder below the shared checkpoint
directory, one per input folder, so a restart resumes where the last run
stopped and never counts an event twice.  The same transformation functions
work on batch DataFrames; a bounded replay uses that to report the windows
that are still open when the input ends.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double
from tabsight.functions.stats import welch
from tabsight.session import job_dir
from tabsight.sources.tables import USAGE_LOG

TABLE_FILE = "usage_log.parquet"
HOT_ACCOUNT = "SUB-000000042"
LATENESS = "2 days"
DAY_WINDOW = "1 day"
WEEK = "7 days"
# Epoch day 0 is a Thursday; shifting windows by four days starts weeks on Monday.
MONDAY_OFFSET = "4 days"


def usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage log as a file stream with its declared schema; the table is one file or a folder of part files.

    All files that are there make one micro-batch, and files that come later the
    next: part files of the same write are in no order, so splitting them would
    move the watermark past rows that are still to be read.
    """
    table = os.path.join(tables_dir, TABLE_FILE)
    stream = spark.readStream.schema(USAGE_LOG)
    files = spark.read.schema(USAGE_LOG).parquet(table).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{TABLE_FILE}"):
        return stream.option("pathGlobFilter", TABLE_FILE).parquet(tables_dir)
    return stream.parquet(table)


def _instant(spark: SparkSession, ntz: str) -> Column:
    """A zone-free wall-clock time as the instant it names in UTC (watermarks need instants)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.col(ntz).cast("timestamp"), tz)


def counted_events(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows that arrived within ``lateness`` of their event time, each event once.

    The event-time watermark bounds the deduplication and aggregation state:
    a counted row is never older than the watermark, because rows arrive in
    arrival order and none arrives more than ``lateness`` after its event.
    """
    spark = events.sparkSession
    in_time = F.col("received_ts") <= F.col("event_ts") + F.expr(f"INTERVAL {lateness}")
    return (
        events.where(in_time)
        .withColumn("event_instant", _instant(spark, "event_ts"))
        .withWatermark("event_instant", lateness)
        .dropDuplicates(["event_id", "event_instant"])
    )


def daily_feature_counts(counted: DataFrame) -> DataFrame:
    """Per day and feature: events, errors, timeouts, distinct subscribers and hot-account events."""
    per_sub = counted.groupBy(
        F.window("event_instant", DAY_WINDOW).alias("w"), F.to_date("event_ts").alias("day"), "feature", "sub_id"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
    )
    return per_sub.groupBy(F.window(F.window_time("w"), DAY_WINDOW).alias("w"), "day", "feature").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.sum("timeouts").alias("timeouts"),
        F.count(F.lit(1)).alias("subscribers"),
        F.sum(F.when(F.col("sub_id") == HOT_ACCOUNT, F.col("events")).otherwise(0)).alias("hot_events"),
    ).drop("w")


def weekly_feature_stats(counted: DataFrame) -> DataFrame:
    """Per Monday-start week and feature: events, and n, mean and variance of non-null minutes."""
    minutes = as_double("minutes")
    return counted.groupBy(
        F.window("event_instant", WEEK, WEEK, MONDAY_OFFSET).alias("w"),
        F.to_date(F.date_trunc("week", F.col("event_ts"))).alias("week_start"),
        "feature",
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(minutes).alias("n"),
        F.avg(minutes).alias("mean"),
        F.var_samp(minutes).alias("var"),
    ).drop("w")


def _run_append(spark: SparkSession, tables_dir: str, result: DataFrame, root: str, schema: str) -> None:
    """Append what the new files of the table add; raise if a first run reads nothing although the table has rows."""
    nothing_yet = _read_or_none(spark, f"{root}/sink", schema).isEmpty()
    query = (
        result.writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/sink").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    read = sum(p["numInputRows"] for p in query.recentProgress)
    if nothing_yet and not read and query.lastProgress and query.lastProgress["batchId"] == 0:
        if not spark.read.schema(USAGE_LOG).parquet(os.path.join(tables_dir, TABLE_FILE)).isEmpty():
            raise RuntimeError(f"the stream read nothing although {TABLE_FILE} has rows")


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _closed_and_open(
    spark: SparkSession, tables_dir: str, root: str, build, key: str, step_days: int, schema: str
) -> DataFrame:
    """Windows appended by the stream, plus those still open when a bounded input ends.

    The open windows are recomputed in batch with the same transformation over
    the rows whose window starts after the last appended one.
    """
    closed = _read_or_none(spark, f"{root}/sink", schema)
    last = closed.agg(F.max(key)).first()[0]
    batch = spark.read.schema(USAGE_LOG).parquet(os.path.join(tables_dir, TABLE_FILE))
    if last is not None:
        batch = batch.where(F.col("event_ts") >= F.lit(last).cast("timestamp_ntz") + F.expr(f"INTERVAL {step_days} DAYS"))
    still_open = build(counted_events(batch))
    if last is not None:
        still_open = still_open.where(F.col(key) > F.lit(last))
    return closed.unionByName(still_open)


DAILY_SCHEMA = "day date, feature string, events bigint, errors bigint, timeouts bigint, subscribers bigint, hot_events bigint"
WEEKLY_SCHEMA = "week_start date, feature string, events bigint, n bigint, mean double, var double"


def usage_daily_feature_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per feature from the event stream (two-day lateness limit, copies once)."""
    root = job_dir(spark, "usage_daily_feature_stream", os.path.abspath(tables_dir))
    _run_append(spark, tables_dir, daily_feature_counts(counted_events(usage_stream(spark, tables_dir))), root, DAILY_SCHEMA)
    daily = _closed_and_open(spark, tables_dir, root, daily_feature_counts, "day", 1, DAILY_SCHEMA)
    return daily.select(
        "day", "feature", "events", "errors", "timeouts", "subscribers",
        F.round(F.col("hot_events") / F.col("events"), 4).alias("hot_share"),
    ).orderBy("day", "feature")


def weekly_drift(stats: DataFrame, min_count: int = 20) -> DataFrame:
    """Each week's minutes against the previous calendar week of the same feature (Welch's test)."""
    prev = stats.select(
        "feature", F.date_add("week_start", 7).alias("week_start"),
        F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    joined = stats.join(prev, ["feature", "week_start"], "left")
    enough = (F.col("n_a") >= min_count) & (F.col("n") >= min_count)
    w = welch(F.col("n_a").cast("double"), F.col("mean_a"), F.col("var_a"), F.col("n").cast("double"), F.col("mean"), F.col("var"))
    p = F.when(enough, w["p_value"])
    return joined.select(
        "week_start", "feature", "n", F.round("mean", 4).alias("mean_minutes"), F.round("mean_a", 4).alias("prev_mean"),
        F.round(p, 4).alias("p_value"), F.coalesce(p < 0.05, F.lit(False)).alias("drifted"),
    )


def usage_weekly_drift_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly drift monitor: per feature, each week's minutes tested against the previous week's."""
    root = job_dir(spark, "usage_weekly_drift_stream", os.path.abspath(tables_dir))
    _run_append(spark, tables_dir, weekly_feature_stats(counted_events(usage_stream(spark, tables_dir))), root, WEEKLY_SCHEMA)
    stats = _closed_and_open(spark, tables_dir, root, weekly_feature_stats, "week_start", 7, WEEKLY_SCHEMA)
    return weekly_drift(stats).orderBy("week_start", "feature")


def feature_profile(events: DataFrame) -> DataFrame:
    """Per feature: events, missing minutes, and total, mean, min and max of non-null minutes."""
    minutes = as_double("minutes")
    return events.groupBy("feature").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(minutes.isNull()).alias("minutes_missing"),
        F.sum(minutes).alias("total_minutes"),
        F.avg(minutes).alias("mean_minutes"),
        F.min(minutes).alias("min_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def usage_stream_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-feature profile of the usage stream, each event counted once.

    Copies are recognised however late they come, and no row is dropped for
    lateness, so the state holds every event id seen; use a state store on disk
    (RocksDB) for long streams.  Each micro-batch appends the whole current profile, tagged
    with its batch id, to ``snapshots``; the latest snapshot is the result.
    """
    root = job_dir(spark, "usage_stream_profile", os.path.abspath(tables_dir))
    unique = usage_stream(spark, tables_dir).dropDuplicates(["event_id"])
    snapshots = f"{root}/snapshots"

    def append_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(snapshots)

    query = (
        feature_profile(unique).writeStream.outputMode("complete").foreachBatch(append_snapshot)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    snaps = spark.read.parquet(snapshots)
    latest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == latest).drop("batch_id").dropDuplicates(["feature"]).select(
        "feature", "events", "minutes_missing", "total_minutes", F.round("mean_minutes", 4).alias("mean_minutes"),
        "min_minutes", "max_minutes").orderBy("feature")
