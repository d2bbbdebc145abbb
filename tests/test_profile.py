"""Roles, completeness and top values on a small table that exercises every rule threshold."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tabsight.operators import profile as P
from tabsight.operators import roles as R
from tabsight.sources.tables import trimmed_names


def _messy(spark):
    n = 200
    dates = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(150)]
    rows = []
    for i in range(n):
        rows.append({
            "row_id": i + 1,
            " active ": [None, "Yes", " no", "Y", "0"][i % 5],
            "empty": None,
            "constant": 7.0,
            "levels_9": i % 9,
            "levels_10": i % 10,
            "seen_71": dates[i] if i < 142 else "someday",
            "seen_70": dates[i] if i < 140 else "someday",
            "sku_ref": f"w{i % 150}",
            "remark": f"r{i % 150}",
            "notes": f"{i % 100:03d}" + "x" * 57,
            "amount": None if i % 50 == 0 else (float("nan") if i % 50 == 1 else (1e6 if i in (10, 20) else float(i % 40) + 0.5)),
            "tied": "b" if i % 2 else "a",
        })
    pdf = pd.DataFrame(rows)
    schema = ("row_id bigint, ` active ` string, empty string, constant double, levels_9 int, levels_10 int, "
              "seen_71 string, seen_70 string, sku_ref string, remark string, notes string, amount double, tied string")
    return spark.createDataFrame(pdf, schema)


@pytest.fixture(scope="module")
def messy(spark):
    return trimmed_names(_messy(spark)).cache()


def test_trimmed_names_and_collisions(spark, messy):
    assert "active" in messy.columns
    clash = spark.createDataFrame([(1, 2)], "`a ` int, a int")
    with pytest.raises(ValueError):
        trimmed_names(clash)


def test_roles_follow_the_rules(messy):
    roles = {r["column"]: r["role"] for r in R.column_roles(messy).collect()}
    assert roles == {
        "row_id": "numeric", "active": "boolean", "empty": "categorical", "constant": "boolean",
        "levels_9": "categorical", "levels_10": "numeric", "seen_71": "datetime", "seen_70": "categorical",
        "sku_ref": "id", "remark": "categorical", "notes": "text", "amount": "numeric", "tied": "categorical",
    }


def test_completeness_treats_nan_as_missing(messy):
    comp = {r["column"]: r for r in P.completeness(P.column_summary(messy)).collect()}
    assert comp["amount"]["missing"] == 8
    assert comp["empty"]["missing"] == 200 and comp["empty"]["n_unique"] == 0
    assert comp["empty"]["unique_ratio"] == 0.0


def test_top_value_ties_go_to_the_smallest(messy):
    tops = {r["column"]: r for r in P.top_values(P.column_summary(messy)).collect()}
    assert (tops["tied"]["top_value"], tops["tied"]["top_count"], tops["tied"]["top_pct"]) == ("a", 100, 50.0)
    assert tops["empty"]["top_value"] is None


def test_outliers_and_constant(messy):
    out = {r["column"]: r["outliers"] for r in P.iqr_outliers(messy, ["amount", "constant"]).collect()}
    assert out == {"amount": 2, "constant": 0}


def test_no_candidate_means_unknown_task(spark):
    df = spark.createDataFrame([(f"id{i}", "long free text " * 5 + str(i)) for i in range(50)], "code string, body string")
    task = R.suggest_task(R.assign_roles(P.column_summary(df))).first()
    assert (task["target"], task["problem_type"], task["confidence"]) == (None, "unknown", 0.0)


def test_target_scores_and_task(spark):
    rows = [(i, float(i % 97), i % 2, "x" if i % 3 else "y") for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id bigint, revenue double, churn_flag int, plan string")
    roles = R.assign_roles(P.column_summary(df))
    scores = {r["column"]: r["score"] for r in R.target_scores(roles).collect()}
    assert scores == {"customer_id": None, "revenue": 0.75, "churn_flag": 0.8, "plan": 0.15}
    task = R.suggest_task(roles).first()
    assert (task["target"], task["problem_type"], task["confidence"]) == ("churn_flag", "classification", 0.8)


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 40]], "x double")
    h = {r["bin"]: r for r in P.histogram(df, "x", bins=40).collect()}
    assert len(h) == 40 and h[40]["count"] == 1 and h[1]["count"] == 1 and sum(r["count"] for r in h.values()) == 6
    const = spark.createDataFrame([(5.0,)] * 3, "x double")
    hc = {r["bin"]: r for r in P.histogram(const, "x", bins=40).collect()}
    assert hc[1]["count"] == 3 and hc[2]["count"] == 0 and hc[2]["bin_lo"] == 5.0 == hc[2]["bin_hi"]


def test_kde_matches_direct_sum(spark):
    import numpy as np

    xs = np.array([0.5, 1.0, 1.5, 4.0, 4.2, 9.0])
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    got = sorted((r["point"], r["x"], r["y"]) for r in P.kde_curve(df, "x", points=20, bins=40).collect())
    h = xs.std(ddof=1) * len(xs) ** (-1 / 5)
    for _, g, y in got:
        dens = np.exp(-(((g - xs) / h) ** 2) / 2).sum() / (len(xs) * h * np.sqrt(2 * np.pi))
        assert y == pytest.approx(dens * len(xs) * (xs.max() - xs.min()) / 40, rel=1e-9)
    assert spark.createDataFrame([(1.0,)], "x double").transform(lambda d: P.kde_curve(d, "x")).count() == 0
