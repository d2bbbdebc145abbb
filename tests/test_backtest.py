"""Validation in order of time, against models fitted month by month."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabsight.operators.backtest import backtest, running_medians
from tabsight.operators.features import FeatureSpec
from tabsight.plans import subscribers


def test_later_rows_change_nothing_and_odd_rows_count(spark):
    rng = np.random.default_rng(1)
    rows = [(int(p), None if x < -1 else float(x), None, str(g) if g else None, int(x + rng.normal() > 0))
            for p, x, g in zip(rng.integers(0, 5, 400), rng.normal(size=400), rng.integers(0, 4, 400), strict=True)]
    rows += [(None, 1.0, None, "a", 1), (2, 1.0, None, "a", None), (5, 1.0, 3.0, "new", 1)]
    table = spark.createDataFrame(rows, "p int, x double, empty double, g string, y int")
    spec = FeatureSpec(numeric=("x", "empty"), categorical=("g",))
    whole = backtest(table, spec, "y", F.col("p")).toPandas()
    part = backtest(table.where("p < 4"), spec, "y", F.col("p")).toPandas()
    assert list(whole.period) == [1, 2, 3, 4, 5] and list(part.period) == [1, 2, 3]
    assert np.allclose(whole[:3].to_numpy(dtype=float), part.to_numpy(dtype=float), atol=1e-9)
    assert np.isnan(whole.auc.iloc[-1]) and whole.auc[:4].min() > 0.6 and whole.n_train.iloc[-1] == 400
    assert backtest(table.limit(0), spec, "y", F.col("p")).count() == 0
    assert backtest(table.where("y = 1"), spec, "y", F.col("p")).count() == 0


def test_running_medians_equal_those_of_all_earlier_rows(spark):
    rng = np.random.default_rng(2)
    period, value = rng.integers(0, 7, 500), np.round(rng.normal(size=500), 1)
    cells = spark.createDataFrame([(0, int(p), float(v)) for p, v in zip(period, value, strict=True)] + [(1, 3, 5.0), (1, 4, None)],
                                  "feature int, period int, value double")
    got = running_medians(cells, 7, 2)
    assert np.isnan(got[0]).all() and np.isnan(got[:4, 1]).all() and (got[4:, 1] == 5).all()
    assert np.allclose(got[1:, 0], [np.median(value[period < t]) for t in range(1, 7)])
