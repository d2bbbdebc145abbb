"""Analysis of small made-up uploads: a clear signal, no target, a target that can't be learnt, and a repeated header."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tabsight.operators import small_tables as S
from tabsight.operators.features import FeatureSpec, Preparation


def _upload(i, header, rows):
    return [(i, f"f{i}.csv", dt.datetime(2025, 1, i), k + 1, line) for k, line in enumerate([header, *rows])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(7)
    load, noise = rng.normal(50, 10, 240).round(1), rng.normal(0, 1, 240).round(2)
    gone = ["yes" if x + rng.normal() * 3 > 55 else "no" for x in load]
    size = [x + (20 if i >= 120 else 0) for i, x in enumerate(noise)]
    one = [f"{x},{n:.2f},{s:.2f},{g}" for x, n, s, g in zip(load, noise, size, gone, strict=True)]
    plan = [f"{x},{n},{['a', 'b', 'c'][int(np.digitize(x, [45, 55]))]}" for x, n in zip(load, noise, strict=True)]
    lines = _upload(1, "load,noise,size,churned", [*one, "too,few"])
    lines += _upload(2, "comment", [f"remark number {i} on something else altogether, {i}".replace(",", "") for i in range(60)])
    lines += _upload(3, "load,churned", [f"{i},{'yes' if i == 3 else 'no'}" for i in range(40)])
    lines += _upload(4, "load,load,outcome", plan)
    root = tmp_path_factory.mktemp("uploads")
    spark.createDataFrame(lines, "upload_id long, file_name string, uploaded_at timestamp_ntz, line_no int, line string").write.parquet(
        str(root / "upload_lines.parquet"))
    return str(root)


def test_preparation_equals_that_of_large_tables(spark):
    rows = [(1.0, "b", True), (float("nan"), "a", None), (4.0, None, False), (9.0, "a", True), (2.0, "c", True)]
    table = spark.createDataFrame(rows, "x double, c string, f boolean").coalesce(1)
    large = Preparation.of(FeatureSpec(numeric=("x",), yes_no=("f",), categorical=("c",))).fit(table.where("c is null or c <> 'c'"))
    columns = [S.Column("x", True, np.array([r[0] for r in rows])), S.Column("f", True, np.array([r[2] for r in rows], dtype=float)),
               S.Column("c", False, np.array([r[1] for r in rows], dtype=object))]
    got = S.preparation(columns, np.arange(4))(columns)
    np.testing.assert_allclose(got, [r["features_array"] for r in large.transform(table).collect()])


def test_auc_counts_pairs():
    rng = np.random.default_rng(8)
    scores, hits = rng.integers(0, 6, 50).astype(float), rng.random(50) < 0.4
    pairs = [(a > b) + (a == b) / 2 for a in scores[hits] for b in scores[~hits]]
    assert S.auc(scores, hits) == pytest.approx(np.mean(pairs))
    assert np.isnan(S.auc(scores, np.ones(50, dtype=bool)))


def test_folds_share_out_every_class():
    y = np.repeat([0.0, 1.0, 2.0], [50, 11, 5])
    folds = S.assign_folds(y, 3)
    shares = [np.bincount(folds[y == c], minlength=5) for c in range(3)]
    assert all(np.ptp(s) <= 1 for s in shares)
