"""What-if scoring: re-score every row under percent changes and rank the changes.

A scenario multiplies some raw numeric columns by (1 + delta/100) before the
fitted preparation fills and scales them; the preparation itself is never
refitted, so a change is not cancelled by re-standardising.  For a linear
scorer each scenario is a column expression over the same row, so all
scenarios, the baseline and their aggregates are computed in a single scan
with map-side partial aggregation: no join, no row copies and no shuffle of
rows.  Other fitted models score perturbed copies of the rows instead
(:func:`model_effects`), one bounded batch of scenarios per pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double
from tabsight.operators.features import raw_scaled_value
from tabsight.operators.models import SCORE

# Scenarios per pass: each one adds a score column and three aggregates to the
# same scan; sixteen keep the generated code compact.
SCENARIO_BATCH = 16
DEFAULT_DELTAS = (10.0, -10.0, 20.0, -20.0)


@dataclass(frozen=True)
class Scenario:
    """Percent changes applied at once: ``factors`` maps a column to 1 + delta/100."""

    scenario_id: int
    factors: tuple[tuple[str, float], ...]

    @property
    def n_applied(self) -> int:
        return len(self.factors)


def single_feature_scenarios(features: Sequence[str], deltas: Sequence[float] = DEFAULT_DELTAS) -> list[Scenario]:
    """One scenario per (feature, delta), numbered in feature-then-delta order."""
    out = []
    for i, f in enumerate(features):
        for j, d in enumerate(deltas):
            out.append(Scenario(i * len(deltas) + j, ((f, 1 + d / 100.0),)))
    return out


def scenarios_from_table(scenarios: DataFrame, allowed: Sequence[str]) -> list[Scenario]:
    """Read a ``scenario_id, changes array<struct<feature, delta_pct>>`` table.

    Changes with a NULL delta or a column outside ``allowed`` are ignored and a
    column named twice takes its last change.  The table lists what-if
    questions (tens to thousands of rows), so it is read once on the driver and
    each scenario becomes a column expression.
    """
    rows = scenarios.select("scenario_id", "changes").orderBy("scenario_id").collect()
    out = []
    for r in rows:
        factors: dict[str, float] = {}
        for ch in r["changes"] or []:
            if ch["feature"] in allowed and ch["delta_pct"] is not None:
                factors.pop(ch["feature"], None)
                factors[ch["feature"]] = 1 + ch["delta_pct"] / 100.0
        out.append(Scenario(int(r["scenario_id"]), tuple(factors.items())))
    return out


def perturbed_rows(df: DataFrame, key: Sequence[str], columns: Sequence[str], scenarios: Sequence[Scenario]) -> DataFrame:
    """Every row under every scenario: ``scenario_id, key..., columns...`` (changed columns scaled).

    The output is rows x scenarios by definition; rows are generated from a
    literal array of factors in the same scan, never by joining.
    """
    cells = F.array(*[
        F.struct(F.lit(s.scenario_id).cast("bigint").alias("scenario_id"),
                 *[F.lit(dict(s.factors).get(c, 1.0)).alias(f"__f_{i}") for i, c in enumerate(columns)])
        for s in scenarios
    ])
    base = df.select(*key, *[as_double(c).alias(c) for c in columns], F.inline(cells))
    return base.select("scenario_id", *key, *[(F.col(c) * F.col(f"__f_{i}")).alias(c) for i, c in enumerate(columns)])


def linear_effects(df: DataFrame, fit, scenarios: Sequence[Scenario], revenue: Column | None = None) -> DataFrame:
    """Baseline and scenario aggregates for a :class:`~tabsight.operators.models.LinearFit`.

    One row per scenario: ``scenario_id, n, avg_o, avg_s, sd_delta, sd_s, mean_revenue``.
    ``sd_*`` are population standard deviations; ``mean_revenue`` averages the
    revenue column with missing values as 0.
    """
    spec = fit.prep.spec
    coef = dict(zip(spec.names, fit.coefficients))
    link_logit = fit.link == "logit"
    m0 = fit.margin()

    def prob(m: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) if link_logit else m

    base_cols = [m0.alias("__m0")]
    rev = F.coalesce(revenue, F.lit(0.0)) if revenue is not None else F.lit(0.0)
    base_cols.append(rev.alias("__rev"))
    changed_cols = sorted({c for s in scenarios for c, _ in s.factors})
    for c in changed_cols:
        base_cols.append(raw_scaled_value(c, spec).alias(f"__x_{c}"))
        base_cols.append(fit.prep.scaled_expr(c).alias(f"__z_{c}"))
    base = fit.prep.with_codes(df).select(*base_cols)
    results = []
    for start in range(0, len(scenarios), SCENARIO_BATCH):
        batch = scenarios[start:start + SCENARIO_BATCH]
        scored = [prob(F.col("__m0")).alias("__o"), F.col("__rev")]
        for s in batch:
            m = F.col("__m0")
            for c, factor in s.factors:
                new_z = fit.prep.scaled_expr(c, F.col(f"__x_{c}") * F.lit(factor))
                m = m + F.lit(coef[c]) * (new_z - F.col(f"__z_{c}"))
            scored.append(prob(m).alias(f"__s{s.scenario_id}"))
        # Scores first, in one projection; the aggregate then reads plain columns.
        per_row = base.select(*scored)
        o = F.col("__o")
        aggs = [F.count(F.lit(1)).alias("n"), F.avg(o).alias("avg_o"), F.avg("__rev").alias("mean_revenue")]
        for s in batch:
            sv = F.col(f"__s{s.scenario_id}")
            i = s.scenario_id
            aggs += [F.avg(sv).alias(f"s_{i}"), F.stddev_pop(sv - o).alias(f"d_{i}"), F.stddev_pop(sv).alias(f"v_{i}")]
        row = per_row.agg(*aggs)
        cells = F.array(*[
            F.struct(F.lit(s.scenario_id).cast("bigint").alias("scenario_id"), F.col(f"s_{s.scenario_id}").alias("avg_s"),
                     F.col(f"d_{s.scenario_id}").alias("sd_delta"), F.col(f"v_{s.scenario_id}").alias("sd_s"))
            for s in batch
        ])
        results.append(row.select("n", "avg_o", "mean_revenue", F.inline(cells)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("scenario_id", "n", "avg_o", "avg_s", "sd_delta", "sd_s", "mean_revenue")


def model_effects(df: DataFrame, fitted, scenarios: Sequence[Scenario], columns: Sequence[str], revenue: Column | None = None) -> DataFrame:
    """The same aggregates as :func:`linear_effects` for any fitted candidate (trees included).

    Rows are scored once unchanged, then once per scenario of a bounded batch;
    the per-scenario aggregate is partial on the map side, so only a few rows
    per task are shuffled.
    """
    rev = F.coalesce(revenue, F.lit(0.0)) if revenue is not None else F.lit(0.0)
    key = df.withColumn("__rev", rev)
    base = fitted.predict(key).withColumnRenamed(SCORE, "__o")
    results = []
    for start in range(0, len(scenarios), SCENARIO_BATCH):
        batch = scenarios[start:start + SCENARIO_BATCH]
        cells = F.array(*[
            F.struct(F.lit(s.scenario_id).cast("bigint").alias("scenario_id"),
                     *[F.lit(dict(s.factors).get(c, 1.0)).alias(f"__f_{i}") for i, c in enumerate(columns)])
            for s in batch
        ])
        exploded = base.select("*", F.inline(cells))
        for i, c in enumerate(columns):
            exploded = exploded.withColumn(c, as_double(c) * F.col(f"__f_{i}"))
        scored = fitted.predict(exploded)
        results.append(scored.groupBy("scenario_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("__o").alias("avg_o"), F.avg(SCORE).alias("avg_s"),
            F.stddev_pop(F.col(SCORE) - F.col("__o")).alias("sd_delta"), F.stddev_pop(SCORE).alias("sd_s"),
            F.avg("__rev").alias("mean_revenue")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def effect_columns(kind: str, combined: bool = False, with_rows: bool = True) -> list[Column]:
    """Effect figures from the aggregates, rounded as reported.

    ``kind`` is ``classification`` (mean probability; rows affected and revenue at
    stake) or ``regression`` (mean prediction; signed total change).
    """
    d = F.col("avg_s") - F.col("avg_o")
    b = F.greatest(F.abs(F.col("avg_o")), F.lit(1e-9))
    pct = F.round(d / b * 100, 2)
    if kind == "classification":
        rows = F.floor(F.abs(d) * F.col("n")).cast("bigint")
        return [
            F.round("avg_o", 4).alias("orig_outcome"), F.round("avg_s", 4).alias("new_outcome"),
            F.round(d, 4).alias("outcome_delta"), pct.alias("outcome_delta_pct"), rows.alias("rows_affected"),
            F.round(rows * F.col("mean_revenue"), 2).alias("revenue_impact"),
            F.round(1 - F.col("sd_delta"), 3 if combined else 4).alias("confidence"),
        ]
    conf = (1 - F.col("sd_s") / b) if combined else (1 - F.col("sd_delta") / b)
    rows_col = [F.col("n").cast("bigint").alias("rows_affected")] if with_rows else []
    return [
        F.round("avg_o", 4).alias("orig_outcome"), F.round("avg_s", 4).alias("new_outcome"),
        F.round(d, 4).alias("outcome_delta"), pct.alias("outcome_delta_pct"),
        *rows_col,
        F.round(d * F.col("n"), 2).alias("revenue_impact"),
        F.round(conf, 3 if combined else 4).alias("confidence"),
    ]


def strategy_columns(kind: str = "classification") -> list[Column]:
    """Name, cost, ROI, risk band and composite score from rounded effects and importance ``imp``.

    ``d = |delta|``; cost = d * imp * 5000; ROI = (|revenue| - cost) / max(cost, 1) * 100
    (0 without cost); c = confidence clamped to [0, 1]; risk Low / Medium / High
    below 0.2 / 0.4 of 1 - c; composite = 100 * (0.4 * min(|pct| / 20, 1) + 0.4 * c
    + 0.2 * (1 - d / 40)).
    """
    d = F.abs(F.col("delta_pct").cast("int")).cast("double")
    cost = d * F.col("imp") * 5000
    rev = F.abs(F.col("revenue_impact"))
    roi = F.when(cost > 0, (rev - cost) / F.greatest(cost, F.lit(1.0)) * 100).otherwise(F.lit(0.0))
    c = F.least(F.greatest(F.coalesce(F.col("confidence"), F.lit(0.7)), F.lit(0.0)), F.lit(1.0))
    risk = F.when(1 - c < 0.2, "Low").when(1 - c < 0.4, "Medium").otherwise("High")
    composite = 100 * (0.4 * F.least(F.abs(F.col("outcome_delta_pct")) / 20, F.lit(1.0)) + 0.4 * c + 0.2 * (1 - d / 40))
    beneficial = F.col("outcome_delta") < 0 if kind == "classification" else F.col("outcome_delta") > 0
    name = F.format_string("%s %s by %d%%", F.when(F.col("delta_pct") > 0, "Increase").otherwise("Decrease"),
                           F.col("feature"), d.cast("int"))
    return [
        name.alias("name"),
        F.round("imp", 4).alias("feature_importance"),
        rev.alias("revenue_impact_abs"),
        F.round(cost, 2).alias("estimated_cost"),
        F.round(roi, 1).alias("roi_pct"),
        F.round(c * 100, 1).alias("confidence_pct"),
        risk.alias("risk"),
        F.round(composite, 1).alias("composite_score"),
        beneficial.alias("beneficial"),
    ]
