"""The streaming jobs give the same figures as a direct pandas computation over the whole log."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tabsight.streaming import usage as S


@pytest.fixture(scope="module")
def log(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "usage_log.parquet"))


def _counted(log):
    ok = log[log.received_ts <= log.event_ts + pd.Timedelta(days=2)]
    return ok.drop_duplicates("event_id")


def test_daily_feature_stream_matches_batch(spark, sf0001, log):
    got = S.usage_daily_feature_stream(spark, sf0001).toPandas()
    c = _counted(log).assign(day=lambda d: d.event_ts.dt.date)
    want = c.groupby(["day", "feature"]).agg(
        events=("event_id", "size"), errors=("outcome", lambda s: (s == "error").sum()),
        timeouts=("outcome", lambda s: (s == "timeout").sum()), subscribers=("sub_id", "nunique"),
        hot=("sub_id", lambda s: (s == S.HOT_ACCOUNT).sum())).reset_index()
    want["hot_share"] = (want.hot / want.events).round(4)
    merged = want.merge(got, on=["day", "feature"], suffixes=("", "_got"), how="outer", indicator=True)
    assert (merged._merge == "both").all()
    for col in ("events", "errors", "timeouts", "subscribers", "hot_share"):
        assert np.allclose(merged[col].astype(float), merged[col + "_got"].astype(float))
    again = S.usage_daily_feature_stream(spark, sf0001).toPandas()
    assert len(again) == len(got)


def test_stream_profile_matches_distinct_events(spark, sf0001, log):
    got = S.usage_stream_profile(spark, sf0001).toPandas().set_index("feature")
    d = log.drop_duplicates("event_id")
    want = d.groupby("feature").agg(events=("event_id", "size"), missing=("minutes", lambda s: s.isna().sum()),
                                    total=("minutes", "sum"), mn=("minutes", "min"), mx=("minutes", "max"))
    assert (got.events == want.events).all() and (got.minutes_missing == want.missing).all()
    assert np.allclose(got.total_minutes, want.total) and np.allclose(got.min_minutes, want.mn)


def test_weekly_drift_stream_matches_batch(spark, sf0001, log):
    got = S.usage_weekly_drift_stream(spark, sf0001).toPandas()
    c = _counted(log)
    week = (c.event_ts.dt.normalize() - pd.to_timedelta(c.event_ts.dt.weekday, unit="D")).dt.date
    want = c.assign(week_start=week).groupby(["week_start", "feature"]).agg(
        n=("minutes", "count"), mean=("minutes", "mean")).reset_index()
    merged = want.merge(got, on=["week_start", "feature"], how="outer", indicator=True)
    assert (merged._merge == "both").all()
    assert (merged.n_x == merged.n_y).all()
    assert np.allclose(merged["mean"].fillna(-1), merged.mean_minutes.fillna(-1), atol=1e-4)
