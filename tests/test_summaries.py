"""Rolling profiles from daily summaries, against the log itself."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tabsight.operators.summaries import add_days, last_day, rolling
from tabsight.plans import usage


def _close(got: pd.DataFrame, log: pd.DataFrame, days: int) -> None:
    log = log.assign(day=log.received_ts.dt.normalize())
    assert len(got) == len(log[["day", "feature"]].drop_duplicates())
    for r in got.itertuples():
        day = pd.Timestamp(r.day)
        own = log[(log.feature == r.feature) & (log.day <= day) & (log.day > day - pd.Timedelta(days=days))]
        values = own.minutes.dropna().sort_values()
        assert (r.events, r.minutes_missing) == (len(own), len(own) - len(values))
        exact = own.sub_id.nunique()
        assert abs(r.active_subscribers - exact) <= max(1, 0.05 * exact)
        if len(values):
            low, high = (values < r.median_minutes).sum() + 1, (values <= r.median_minutes).sum()
            slack = max(1, 0.02 * len(values))
            assert high >= low and low - slack <= len(values) / 2 <= high + slack
        else:
            assert pd.isna(r.median_minutes)


def test_rolling_profile_is_that_of_the_last_days(spark, sf0001):
    log = pd.read_parquet(os.path.join(sf0001, "usage_log.parquet"))
    _close(usage.rolling_usage_profile(spark, sf0001).toPandas(), log, 30)


def test_new_days_are_added_without_the_old_rows(spark, tmp_path):
    rows = [(pd.Timestamp("2024-01-01") + pd.Timedelta(hours=7 * i), "a" if i % 3 else "b", f"s{i % 5}", None if i % 4 else float(i)) for i in range(60)]
    log = pd.DataFrame(rows, columns=["received_ts", "feature", "sub_id", "minutes"])
    table = spark.createDataFrame(log, "received_ts timestamp_ntz, feature string, sub_id string, minutes double")
    folder, names = str(tmp_path / "days"), ("received_ts", "feature", "sub_id", "minutes")
    first = F.col("received_ts") < "2024-01-09"
    add_days(table.where(first), folder, *names)
    assert str(last_day(spark, folder)) == "2024-01-08"
    add_days(table.where(~first), folder, *names)  # the old rows are gone
    add_days(table, folder, *names)  # nothing is new
    got = rolling(spark.read.parquet(folder), 5).toDF("day", "feature", "events", "minutes_missing", "active_subscribers", "median_minutes")
    _close(got.toPandas(), log, 5)
