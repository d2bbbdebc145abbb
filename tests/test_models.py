"""Distributed ordering, folds, exact AUC, linear fits and what-if effects against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabsight.operators import models, ordered
from tabsight.operators import whatif as W
from tabsight.operators.features import FeatureSpec, Preparation
from tabsight.operators.folds import assign_folds
from tabsight.operators.models import LABEL, classification_candidates, fit_candidate, fit_logistic, fit_ridge, labelled, out_of_fold, training_frame
from tabsight.operators.ordered import row_numbers
from tabsight.operators.quantiles import _by_sorting, exact_quantiles


def _synthetic(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(50, 10, n)
    x2 = rng.integers(0, 30, n).astype(float)
    plan = rng.choice(["Basic", "Pro", " pro", "Max"], n)
    flag = rng.choice(["Yes", "no", "Y", "0", None], n)
    x1[::37] = np.nan
    logit = -1 + 0.05 * (50 - x1) + 0.03 * x2 + (plan == "Pro") * 0.5
    y = (rng.random(n) < 1 / (1 + np.exp(-np.nan_to_num(logit)))).astype(int)
    pdf = pd.DataFrame({"k": np.arange(n), "x1": x1, "x2": x2, "plan": plan, "flag": flag, "y": y,
                        "value": 3 + 0.4 * np.nan_to_num(x1) - 0.2 * x2 + rng.normal(0, 1, n)})
    return spark.createDataFrame(pdf, "k bigint, x1 double, x2 double, plan string, flag string, y bigint, value double")


SPEC = FeatureSpec(numeric=("x1", "x2"), yes_no=("flag",), categorical=("plan",))


def _matrix(prep, df):
    rows = prep.transform(df).select("features_array", LABEL).collect()
    X = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    return np.hstack([np.ones((len(X), 1)), X]), y


def test_row_numbers_match_sorting_and_ignore_partitioning(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "t": rng.integers(0, 50, 500), "k": np.arange(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = row_numbers(df, ["t", "k"], ["g"]).toPandas().set_index("k")["row_number"]
    want = pdf.sort_values(["g", "t", "k"]).groupby("g").cumcount().add(1)
    want.index = pdf.sort_values(["g", "t", "k"])["k"]
    assert (got.sort_index() == want.sort_index()).all()
    again = row_numbers(df.repartition(3), ["t", "k"], ["g"], num_partitions=5).toPandas().set_index("k")["row_number"]
    assert (again.sort_index() == want.sort_index()).all()


def test_sorted_quantiles_equal_in_memory_quantiles(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"column": rng.choice(["a", "b"], 301), "value": rng.normal(0, 1, 301)})
    df = spark.createDataFrame(pdf)
    probs = [0.25, 0.5, 0.75]
    a = {r["column"]: r["quantiles"] for r in exact_quantiles(df, ["column"], probs).collect()}
    b = {r["column"]: r["quantiles"] for r in _by_sorting(df, ["column"], probs).collect()}
    for c in ("a", "b"):
        want = np.quantile(pdf[pdf.column == c].value, probs)
        assert a[c] == pytest.approx(want, abs=1e-12) and b[c] == pytest.approx(want, abs=1e-12)


def test_folds_are_balanced_stratified_and_stable(spark):
    df = _synthetic(spark)
    f1 = assign_folds(df, ["k"], stratify_by="y").select("k", "y", "fold").toPandas()
    f2 = assign_folds(df.repartition(5), ["k"], stratify_by="y").select("k", "fold").toPandas()
    sizes = f1.groupby(["y", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    merged = f1.merge(f2, on="k")
    assert (merged.fold_x == merged.fold_y).all()
    assert not (f1.sort_values("k").fold.values == np.arange(len(f1)) % 5).all()


def test_logistic_fit_is_the_penalised_optimum(spark):
    df = _synthetic(spark)
    fit = fit_logistic(df, SPEC, "y")
    A, y = _matrix(fit.prep, labelled(df, "y"))
    w = np.zeros(A.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y)
        g[1:] += w[1:]
        H = (A * (p * (1 - p))[:, None]).T @ A
        H[1:, 1:] += np.eye(A.shape[1] - 1)
        w -= np.linalg.solve(H, g)
    assert np.array([fit.intercept, *fit.coefficients]) == pytest.approx(w, abs=1e-5)


def test_ridge_fit_is_the_closed_form(spark):
    df = _synthetic(spark)
    fit = fit_ridge(df, SPEC, "value")
    A, y = _matrix(fit.prep, labelled(df, "value"))
    P = np.eye(A.shape[1])
    P[0, 0] = 0
    w = np.linalg.solve(A.T @ A + P, A.T @ y)
    assert np.array([fit.intercept, *fit.coefficients]) == pytest.approx(w, abs=1e-7)


def test_preparation_fills_scales_and_numbers(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, None), (4.0, "a"), (10.0, "b"), (None, "c")], "x double, c string")
    prep = Preparation.of(FeatureSpec(numeric=("x",), categorical=("c",))).fit(df)
    assert prep.state["median"]["x"] == 3.0
    assert prep.state["mode"]["c"] == "b" and prep.state["codes"]["c"] == {"a": 0, "b": 1, "c": 2}
    unseen = spark.createDataFrame([(None, "zzz")], "x double, c string")
    row = prep.transform(unseen).select("features_array").first()[0]
    filled = np.array([1, 2, 4, 10, 3.0])
    assert row == pytest.approx([(3.0 - filled.mean()) / filled.std(), -1.0])


def test_linear_effects_match_brute_force(spark):
    df = _synthetic(spark)
    fit = fit_logistic(df, SPEC, "y")
    scen = [W.Scenario(0, (("x1", 1.1),)), W.Scenario(1, (("x1", 0.8), ("x2", 1.2))), W.Scenario(2, ())]
    eff = {r["scenario_id"]: r for r in W.linear_effects(df, fit, scen, revenue=F.col("value")).collect()}
    base = df.select(fit.score().alias("o")).toPandas().o.values
    for s in scen:
        changed = {c: F.col(c) * F.lit(f) for c, f in s.factors}
        sv = df.select(fit.score(changed).alias("s")).toPandas().s.values
        assert eff[s.scenario_id]["avg_o"] == pytest.approx(base.mean(), abs=1e-12)
        assert eff[s.scenario_id]["avg_s"] == pytest.approx(sv.mean(), abs=1e-12)
        assert eff[s.scenario_id]["sd_delta"] == pytest.approx((sv - base).std(), abs=1e-12)
    assert eff[2]["avg_s"] == pytest.approx(eff[2]["avg_o"], abs=1e-15)


def test_scenarios_from_table_rules(spark):
    rows = [(1, [("a", 10.0), ("a", 20.0)]), (2, [("zz", 10.0), ("b", None)]), (3, []), (4, [("b", 0.0)])]
    df = spark.createDataFrame(rows, "scenario_id bigint, changes array<struct<feature:string,delta_pct:double>>")
    got = {s.scenario_id: dict(s.factors) for s in W.scenarios_from_table(df, ["a", "b"])}
    assert got == {1: {"a": 1.2}, 2: {}, 3: {}, 4: {"b": 1.0}}


def test_strategy_scores_example(spark):
    row = spark.createDataFrame(
        [("x", 10.0, 0.5, -10.0, 30000.0, 0.9, -0.01)],
        "feature string, delta_pct double, imp double, outcome_delta_pct double, revenue_impact double, confidence double, outcome_delta double",
    ).select(*W.strategy_columns()).first()
    assert (row["estimated_cost"], row["roi_pct"], row["risk"], row["composite_score"]) == (25000.0, 20.0, "Low", 71.0)
    assert row["name"] == "Increase x by 10%" and row["beneficial"] is True


def test_large_dictionaries_are_joined_with_the_same_codes(spark, monkeypatch):
    import tabsight.operators.features as feat

    df = _synthetic(spark)
    held = Preparation.of(SPEC).fit(df)
    monkeypatch.setattr(feat, "DICTIONARY_LIMIT", 2)
    joined = Preparation.of(SPEC).fit(df)
    assert "plan" in joined.state["tables"]
    a = sorted((r["k"], tuple(r["features_array"])) for r in held.transform(df).select("k", "features_array").collect())
    b = sorted((r["k"], tuple(r["features_array"])) for r in joined.transform(df).select("k", "features_array").collect())
    assert a == b
    unseen = spark.createDataFrame([(1, 50.0, 3.0, "Gold", "Y")], "k bigint, x1 double, x2 double, plan string, flag string")
    assert joined.transform(unseen).select("features_array").first()[0][-1] == -1.0


def test_forest_scores_rows_in_a_session_with_observations(spark):
    session, seen = spark.newSession(), Observation()
    df = session.range(60).select("id", (F.col("id") % 7).alias("x"), (F.col("id") % 2).cast("double").alias(LABEL))
    df.observe(seen, F.count("id").alias("n")).collect()
    assert seen.get["n"] == 60
    forest = next(c for c in classification_candidates(trees=2) if c.name == "random_forest")
    assert fit_candidate(forest, df, FeatureSpec(numeric=("x",))).predict(df).where("__score between 0 and 1").count() == 60


def test_each_fold_is_prepared_once_for_all_candidates(spark, monkeypatch):
    fitted, fit = [], Preparation._fit
    monkeypatch.setattr(Preparation, "_fit", lambda self, rows: fitted.append(1) or fit(self, rows))
    folded = assign_folds(labelled(_synthetic(spark, 120), "y"), ["k"], k=2, seed=1, stratify_by=LABEL).cache()
    scored, status = out_of_fold(folded, SPEC, classification_candidates(trees=2, rounds=2), k=2)
    assert len(fitted) == 2 and not any(s["error"] for s in status)
    assert {r["candidate"]: r["count"] for r in scored.groupBy("candidate").count().collect()} == dict.fromkeys(
        ["logistic_regression", "random_forest", "gradient_boosting"], 120)


def test_large_training_tables_get_more_and_smaller_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 100)
    rows = spark.range(1_000, numPartitions=2).select(F.col("id").cast("double").alias(LABEL))
    shaped, n, _ = training_frame(rows)
    sizes = [r[0] for r in shaped.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert n == sum(sizes) == 1_000 and len(sizes) == 10 and max(sizes) <= 150
    shaped.unpersist()


def test_numbering_leaves_the_rows_of_a_large_table_in_place(spark, monkeypatch):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("g"))
    usual = row_numbers(rows, ["id"], ["g"])
    monkeypatch.setattr(ordered, "ROWS_IN_PLACE", 100)
    placed = row_numbers(rows, ["id"], ["g"])
    assert sorted(placed.collect()) == sorted(usual.collect())
    assert "BroadcastHashJoin" in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.where("row_number <> floor(id / 3) + 1").isEmpty()
