"""What-if changes by the winning churn model and for single subscribers, against scoring changed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabsight.plans import subscribers as S


def test_best_change_of_each_subscriber_equals_scoring_changed_rows(spark, sf0001):
    found = {r["sub_id"]: r for r in S.retention_actions(spark, sf0001).collect()}
    rows = S.subscribers(spark, sf0001)
    assert len(found) == rows.where("coalesce(churn_flag, 0) = 0").select("sub_id").distinct().count()
    fit = S.churn_model(spark, sf0001)
    score = lambda df: {r["sub_id"]: r["p"] for r in fit.prep.with_codes(df).select("sub_id", fit.score().alias("p")).collect()}
    before = score(rows)
    after = {(c, d): score(rows.withColumn(c, F.col(c) * (1 + d / 100))) for c in S.NUMERIC for d in (10.0, -10.0, 20.0, -20.0)}
    for key, r in found.items():
        assert r["probability"] == pytest.approx(before[key])
        assert r["best_probability"] == pytest.approx(min([before[key]] + [p[key] for p in after.values()]))
        if r["feature"] is None:
            assert r["best_probability"] == r["probability"] and r["delta_pct"] is None
        else:
            assert after[r["feature"], r["delta_pct"]][key] == pytest.approx(r["best_probability"])


def test_scenarios_of_the_winning_model(spark, sf0001):
    rows = S.winning_model_scenarios(spark, sf0001, trees=5, rounds=5).collect()
    assert len(rows) == 48 and len({r["model"] for r in rows}) == 1 and len({r["orig_outcome"] for r in rows}) == 1
    for r in rows:
        if not r["n_applied"]:
            assert tuple(r)[4:] == (r["orig_outcome"], 0.0, 0, 0.0, 1.0, False)
