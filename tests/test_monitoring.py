"""Data health per day and calibration of the churn model."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsight.plans import subscribers, usage
from tabsight.sources.tables import SUBSCRIBERS


def test_data_health_counts_every_day_and_column(spark, sf0001):
    got = usage.data_health_trend(spark, sf0001).toPandas()
    log = pd.read_parquet(os.path.join(sf0001, "usage_log.parquet"))
    day = log.received_ts.dt.date
    assert len(got) == ((day.max() - day.min()).days + 1) * log.shape[1]
    assert (got.groupby("column")["rows"].sum() == len(log)).all()
    want = log.groupby(day).agg(missing=("minutes", lambda s: s.isna().sum()), n_unique=("minutes", "nunique"))
    own = got[(got["column"] == "minutes") & (got["rows"] > 0)].set_index("day")
    assert (own["missing"] == want["missing"]).all() and (own["n_unique"] == want["n_unique"]).all()
    assert (got[got["rows"] == 0]["health"] == "Needs attention").all()


def test_calibration_adds_up_to_the_labelled_rows(spark, sf001):
    got = subscribers.calibration_table(spark, sf001).toPandas()
    flags = pd.read_parquet(os.path.join(sf001, "subscribers.parquet")).churn_flag.dropna()
    assert list(got.bin) == list(range(1, 11)) and got.n.sum() == len(flags) and got.churned.sum() == flags.sum()
    full = got[got.n > 0]
    assert ((full.mean_predicted >= full.lower) & (full.mean_predicted <= full.upper)).all()
    assert (full.mean_predicted * full.n).sum() / full.n.sum() == pytest.approx(flags.mean(), abs=0.01)


def test_one_segment_drifts_as_the_whole_table(spark, sf001, tmp_path):
    per = subscribers.segment_drift(spark, sf001).toPandas()
    assert not per.duplicated(["segment", "column"]).any() and (per.groupby("segment", dropna=False)["rank"].min() == 1).all()
    table = spark.read.parquet(os.path.join(sf001, "subscribers.parquet")).withColumn("plan_type", F.lit(" Pro"))
    table.write.parquet(str(tmp_path / "subscribers.parquet"))
    one = subscribers.segment_drift(spark, str(tmp_path)).toPandas()
    whole = subscribers.drift_findings(spark, str(tmp_path)).toPandas()
    assert set(one.segment) == {"pro"} and one.drop(columns="segment").equals(whole[one.columns[1:]])


def test_roles_are_found_without_facts_that_they_do_not_need(spark, sf0001):
    roles = subscribers._summary(spark, sf0001).select("column", "role")
    plan = roles._jdf.queryExecution().optimizedPlan().toString()
    assert "value" in plan and "top_value" not in plan and "n_tokens" not in plan
    assert dict(roles.collect())["usage_score_30d"] == "numeric"


def test_segments_of_odd_rows(spark, tmp_path):
    # Invented subscribers: plan types that differ in case or white space or are missing, unreadable dates, no values, and repeated rows.
    def rows(plan, shift):
        return [(f"{plan}{i}", f"2024-{1 + i // 25:02d}-{1 + i % 25:02d}", plan, i, float(i % 7 + (shift if i >= 25 else 0))) for i in range(50)]

    odd = [("x", "soon", "pro", 10**6, 1e9), ("y", None, "pro", 10**6, 1e9), ("z", "2024-01-01", "pro", None, float("nan")), ("z", "2024-03-01", "pro", None, None)]
    lines = [*rows(" Pro", 9), *rows("pro", 9), *rows(None, 9), *rows("  ", 9), *rows("free", 0), *odd, *odd]
    table = spark.createDataFrame(lines, "sub_id string, signup_date string, plan_type string, tenure_days long, usage_score_30d double")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in SUBSCRIBERS if f.name not in table.columns]
    table.select("*", *rest).select(SUBSCRIBERS.names).write.parquet(str(tmp_path / "subscribers.parquet"))
    found = subscribers.segment_drift(spark, str(tmp_path)).where("column = 'tenure_days'").collect()
    assert [(r["segment"], r["mean_before"], r["mean_after"]) for r in found] == [(None, 12.0, 37.0), ("free", 12.0, 37.0), ("pro", 12.0, 37.0)]
