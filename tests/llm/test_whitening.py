"""Whitening of small made-up vectors against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabsight.llm import whitening
from tabsight.llm.queries import whitened_vectors
from tabsight.llm.whitening import fit_whitening, usable, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def _folder(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_whitened_vectors_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6)) * 3).astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf], [1.0] * 5]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(100 + i, v, None) for i, v in enumerate(odd)]
    got = whitened_vectors(spark, _folder(spark, tmp_path, rows)).collect()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    assert len(got) == 90 * 6 and {r["n"] for r in got} == {90}
    table = np.zeros((90, 6))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], sums, strict=True))
        assert r["explained"] == pytest.approx(variances[6 - r["component"]] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    signs = np.sign((table * expected).sum(axis=0))
    np.testing.assert_allclose(table, expected * signs, atol=1e-8)


def test_equal_vectors_have_no_components_and_flat_directions_are_left_out(spark, tmp_path):
    same = spark.createDataFrame([(i, [2.0, 3.0]) for i in range(4)], "id long, values array<double>")
    assert [r["whitened"] for r in whiten(fit_whitening(same, 8))[0].collect()] == [[]] * 4
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(9)], "id long, values array<double>")
    model = fit_whitening(line, 8)
    assert len(model.variances) == 1 and whiten(model)[1] < 1e-9
    assert whitened_vectors(spark, _folder(spark, tmp_path, [(1, None, None)])).count() == 0


def test_wide_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 64)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 4)
    data = np.random.default_rng(6).normal(size=(50, 10))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, values array<double>")
    model = fit_whitening(usable(rows), 10)
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1], rtol=1e-9)
    assert whiten(model)[1] < 1e-9
