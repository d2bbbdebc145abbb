"""The joined subscriber and usage table against a pandas version."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tabsight.plans import subscribers
from tabsight.plans.usage import subscriber_usage_table
from tabsight.sources.tables import read_table


def test_usage_per_subscriber_as_in_pandas(spark, sf0001):
    got = subscriber_usage_table(spark, sf0001).toPandas().set_index("sub_id")
    people = pd.read_parquet(f"{sf0001}/subscribers.parquet")
    events = pd.read_parquet(f"{sf0001}/usage_log.parquet").drop_duplicates("event_id")
    assert sorted(got.index) == sorted(people["sub_id"].unique())
    assert got["events"].sum() == events["sub_id"].isin(people["sub_id"]).sum()
    start = events["event_ts"].max() - pd.Timedelta(days=30)
    own = dict(list(events.groupby("sub_id")))
    for sub, row in got.iterrows():
        e = own.get(sub)
        if e is None:
            assert (row["events"], row["events_30d"], row["active_days"], row["features_used"]) == (0, 0, 0, 0)
            assert pd.isna(row["total_minutes"]) and pd.isna(row["failed_share"]) and pd.isna(row["last_event_ts"])
            continue
        assert (row["events"], row["events_30d"]) == (len(e), (e["event_ts"] > start).sum())
        assert (row["active_days"], row["features_used"]) == (e["event_ts"].dt.date.nunique(), e["feature"].nunique())
        minutes = e["minutes"].dropna()
        assert pd.isna(row["total_minutes"]) if minutes.empty else abs(row["total_minutes"] - minutes.sum()) < 1e-6
        assert abs(row["failed_share"] - e["outcome"].isin(["error", "timeout"]).mean()) < 1e-12
        assert row["last_event_ts"] == e["event_ts"].max()


def test_usage_is_tested_on_later_signups(spark, sf001, tmp_path):
    got = {r["feature_set"]: r for r in subscribers.usage_churn_lift(spark, sf001).collect()}
    plain, joined = got["subscriber"], got["subscriber_and_usage"]
    assert (plain["n_features"], joined["n_features"]) == (9, 15)
    assert plain["n_train"] == joined["n_train"] and 0 <= plain["n_test"] - plain["n_train"] <= 1
    assert 0.5 < plain["auc"] < 1 and 0.5 < joined["auc"] < 1
    for name in ("subscribers", "usage_log"):
        rows = read_table(spark, sf001, name)
        rows = rows.withColumn("churn_flag", F.lit(1).cast("long")) if name == "subscribers" else rows
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [r["auc"] for r in subscribers.usage_churn_lift(spark, str(tmp_path)).collect()] == [None, None]
