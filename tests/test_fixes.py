"""Folder-shaped streams, constant columns, plans named ALL, groups without values and uploads without a target."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tabsight.operators import roles as R
from tabsight.operators.features import FeatureSpec, Preparation, fit_statistics
from tabsight.operators.profile import column_summary
from tabsight.operators.quantiles import approx_quantiles
from tabsight.plans.subscribers import _all_folds
from tabsight.sources.tables import USAGE_LOG
from tabsight.streaming import usage as S


def test_streams_read_a_folder_of_part_files_and_later_ones(spark, sf0001, tmp_path):
    whole = spark.read.schema(USAGE_LOG).parquet(os.path.join(sf0001, "usage_log.parquet"))
    cut = whole.selectExpr("percentile_approx(unix_micros(cast(received_ts as timestamp)), 0.8)").first()[0]
    late = F.expr(f"unix_micros(cast(received_ts as timestamp)) > {cut}")
    folder, more = str(tmp_path / "tables"), str(tmp_path / "more")
    whole.where(~late).repartition(4).write.parquet(f"{folder}/usage_log.parquet")
    S.usage_stream_profile(spark, folder).collect()
    first = S.usage_daily_feature_stream(spark, folder)
    root = S.job_dir(spark, "usage_daily_feature_stream", os.path.abspath(folder))
    assert spark.read.parquet(f"{root}/sink").count() > 0.8 * first.count()
    whole.where(late).repartition(2).write.parquet(more)
    for name in os.listdir(more):
        if name.startswith("part"):
            shutil.copy(f"{more}/{name}", f"{folder}/usage_log.parquet/{name}")
    profiles = [S.usage_stream_profile(spark, at).withColumn("total_minutes", F.round("total_minutes", 4)) for at in (folder, sf0001)]
    assert profiles[0].collect() == profiles[1].collect()
    got, want = (S.usage_daily_feature_stream(spark, at).collect() for at in (folder, sf0001))
    assert got == want


def test_constant_column_with_gaps_has_no_deviation(spark):
    rows = spark.createDataFrame([(0.1,)] * 3 + [(None,)] * 3, "x double")
    state = fit_statistics(rows, FeatureSpec(numeric=("x",)))
    assert state["std"]["x"] == 0 and state["mean"]["x"] == 0.1


def test_group_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, value double")
    got = {r["g"]: (r["n"], r["quantiles"]) for r in approx_quantiles(rows, ["g"], [0.5]).collect()}
    assert got == {"a": (1, [1.0]), "b": (0, None)}


def test_a_failed_fold_is_an_error():
    _all_folds([{"fold": 0, "error": None}])
    with pytest.raises(RuntimeError, match="singular"):
        _all_folds([{"fold": 0, "error": None}, {"fold": 1, "error": "singular"}])


def test_no_target_without_a_scored_column(spark):
    table = spark.createDataFrame([(i, f"street {i} in city {i % 40}") for i in range(400)], "order_id long, address string")
    roles = R.assign_roles(column_summary(table)).withColumn("role", F.when(F.col("column") == "order_id", "numeric").otherwise("text"))
    hinted = roles.withColumn("column", F.regexp_replace("column", "order_id", "row_id"))
    plain = R.suggest_task(hinted, fallback=False).first()
    assert tuple(plain) == (None, "unknown", 0.0)
    assert R.suggest_task(hinted).first()["confidence"] == 0.3


def test_a_hundred_thousand_categories_are_joined(spark):
    rows = spark.range(100_000).selectExpr("concat('c', id) as c", "id % 2 as y")
    model = Preparation.of(FeatureSpec(categorical=("c",))).fit(rows)
    codes = model.transform(rows).selectExpr("features_array[0] as code").agg(F.countDistinct("code"), F.min("code"), F.max("code")).first()
    assert tuple(codes) == (100_000, 0.0, 99_999.0)
