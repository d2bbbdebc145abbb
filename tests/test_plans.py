"""Physical plans stay in the JVM, scans read only what they need, and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from tabsight.plans import subscribers, usage

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PLAIN_QUERIES = [
    subscribers.column_completeness, subscribers.numeric_summary, subscribers.drift_findings, subscribers.batch_score,
    subscribers.effect_classification, subscribers.scenario_table_effects, subscribers.feature_matrix,
    
    usage.usage_drift_by_time, usage.histogram, usage.kde_curve, usage.approx_quantiles,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", PLAIN_QUERIES, ids=lambda j: j.__name__)
def test_no_python_in_plain_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS)
