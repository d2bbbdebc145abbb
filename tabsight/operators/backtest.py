"""Validation in order of time: each period is scored by a model learnt from all earlier rows.

Shuffled folds let a model learn from the future.  Here every period has a
logistic model of its own (the one of :func:`tabsight.operators.models.fit_logistic`),
with fill values, scaling and category numbers from the rows before the period.

The past is never rescanned period by period.  Means, deviations, medians and
category counts are kept per period and added up over time, and one pass over
the rows improves the models of all periods at once.  Only sums reach the
driver: their number grows with periods and features, not with rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators.evaluate import auc_by_group
from tabsight.operators.features import FeatureSpec, category_text, raw_scaled_value
from tabsight.operators.models import LABEL, labelled
from tabsight.session import ensure_checkpointing

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Past:
    """What is known before each period; arrays have one row per period and one column per scaled feature."""

    median: np.ndarray
    mean: np.ndarray
    std: np.ndarray  # 0 for a constant feature and for one without values

    def design(self, values: np.ndarray, codes: list[np.ndarray], period: int) -> np.ndarray:
        """Intercept and features of rows as the model of a period sees them."""
        std = self.std[period]
        filled = np.where(np.isnan(values), self.median[period], values)
        scaled = np.where(std > 0, (filled - self.mean[period]) / np.where(std > 0, std, 1.0), 0.0)
        return np.column_stack([np.ones(len(values)), scaled, *(c[:, period] for c in codes)])


def earlier(per_period: np.ndarray) -> np.ndarray:
    """Sums over all periods before each one."""
    return np.cumsum(per_period, axis=0) - per_period


def running_medians(cells: DataFrame, periods: int, features: int) -> np.ndarray:
    """Exact median of each feature over all periods before each one; NaN without values.

    ``cells`` has feature, period and value.  Equal values are counted first and
    put in order over all partitions.  The partitions' counts tell which of them
    holds a median, and only there are values counted up.
    """
    counted = cells.where("value is not null").groupBy("feature", "value", "period").agg(F.count(F.lit(1)).alias("n"))
    placed = counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("part", "feature", "period").agg(F.sum("n").alias("n")).toPandas()
    out = np.full((periods, features), np.nan)
    wanted = []
    for feature, own in sizes.groupby("feature"):
        table = own.pivot_table(index="period", columns="part", values="n", aggfunc="sum", fill_value=0).reindex(range(periods), fill_value=0)
        before = earlier(table.to_numpy().astype(np.int64))
        ends = before.cumsum(axis=1)
        for period in np.flatnonzero(ends[:, -1]):
            total = ends[period, -1]
            for rank in {(total - 1) // 2, total // 2}:
                at = int(np.searchsorted(ends[period], rank, side="right"))
                wanted.append((int(table.columns[at]), int(feature), int(period), int(rank - ends[period, at] + before[period, at])))
    if not wanted:
        return out
    ranks = placed.sparkSession.createDataFrame(wanted, "part int, feature int, target int, rank long")
    up_to = Window.partitionBy("feature", "target", "rank", "part").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    reached = placed.join(F.broadcast(ranks), ["part", "feature"]).where("period < target").withColumn("reached", F.sum("n").over(up_to))
    found = reached.where("reached > rank").groupBy("feature", "target", "rank", "part").agg(F.min("value").alias("value"))
    for r in found.groupBy("feature", "target").agg(F.avg("value").alias("median")).collect():
        out[r["target"], r["feature"]] = r["median"]
    return out


def running_codes(cells: DataFrame, periods: int) -> DataFrame:
    """(feature, value, codes): the number of each category for the model of each period, -1 if unseen until then.

    ``cells`` has feature, period, value and sort (the number behind the text of a
    number column).  The row without a value holds the codes of the most frequent
    category, which fills gaps.  The distinct categories of one feature are numbered in one task.
    """
    counted = cells.where("value is not null").groupBy("feature", "value", "sort", "period").agg(F.count(F.lit(1)).alias("n"))

    def number(own: pd.DataFrame) -> pd.DataFrame:
        own = own.assign(sort=own["sort"].fillna(0.0), key=[v.encode() for v in own["value"]])
        keys = own[["sort", "key", "value"]].drop_duplicates("value").sort_values(["sort", "key"])
        seen = np.zeros((len(keys), periods), dtype=np.int64)
        np.add.at(seen, (pd.Index(keys["value"]).get_indexer(own["value"]), own["period"].to_numpy()), own["n"].to_numpy())
        seen = earlier(seen.T).T
        codes = np.where(seen > 0, np.cumsum(seen > 0, axis=0) - 1, -1)
        fill = codes[seen.argmax(axis=0), np.arange(periods)]
        return pd.DataFrame({"feature": own["feature"].iloc[0], "value": [*keys["value"], None], "codes": [*codes, fill]})

    return counted.groupBy("feature").applyInPandas(number, "feature int, value string, codes array<int>")


def _matrix(rows: pd.DataFrame, scaled: int, categories: int) -> tuple[np.ndarray, list[np.ndarray]]:
    values = rows[[f"x{i}" for i in range(scaled)]].to_numpy(dtype=float)
    return values, [np.stack(rows[f"c{i}"].to_numpy()) for i in range(categories)]


def _newton(ready: DataFrame, design: Callable[[pd.DataFrame, int], np.ndarray], periods: list[int], size: int,
            penalty: float = 1.0, tolerance: float = 1e-7, passes: int = 60) -> dict[int, np.ndarray]:
    """Weights of each period's model, by Newton's method; a step that makes a model worse is halved."""
    ridge = np.r_[0.0, np.full(size - 1, penalty)]
    weights = {t: np.zeros(size) for t in periods}
    steps = {t: np.zeros(size) for t in periods}
    losses = {t: np.inf for t in periods}
    active = list(periods)
    for _ in range(passes):
        tried = {t: weights[t] + steps[t] for t in active}

        def sums(batches: Iterator[pd.DataFrame], tried: dict[int, np.ndarray] = tried) -> Iterator[pd.DataFrame]:
            totals = {t: np.zeros(1 + size + size * size) for t in tried}
            for rows in batches:
                for t, w in tried.items():
                    past = rows[rows["period"] < t]
                    if len(past):
                        x, y = design(past, t), past["label"].to_numpy()
                        margin = x @ w
                        p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                        loss = np.logaddexp(0, margin) - y * margin
                        totals[t] += np.r_[loss.sum(), x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()]
            for t, total in totals.items():
                yield pd.DataFrame({"target": t, "place": np.arange(len(total)), "value": total})

        found = ready.mapInPandas(sums, "target int, place int, value double").groupBy("target", "place").agg(F.sum("value").alias("value"))
        for t, own in found.toPandas().sort_values("place").groupby("target"):
            total, w = own["value"].to_numpy(), tried[t]
            loss = total[0] + (ridge * w * w).sum() / 2
            if loss > losses[t] + 1e-9 * abs(losses[t]):
                steps[t] = steps[t] / 2
                continue
            done = np.isfinite(losses[t]) and np.abs(steps[t]).max() < tolerance * max(1.0, np.abs(w).max())
            weights[t], losses[t] = w, loss
            if done:
                active.remove(t)
            else:
                steps[t] = -np.linalg.solve(total[1 + size:].reshape(size, size) + np.diag(ridge), total[1:1 + size] + ridge * w)
        if not active:
            return weights
    raise RuntimeError(f"no optimum after {passes} passes for periods {active}")


def backtest(df: DataFrame, spec: FeatureSpec, label: str, period: Column) -> DataFrame:
    """Per period: n_train, n_test, auc, mean_predicted and observed_rate of the model learnt from all earlier rows.

    Rows without a label or period are left out.  A period has no row if the rows
    before it lack a class.  auc is null if the period's own rows lack one.  Later
    rows never change the figures of an earlier period.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    rows = labelled(df.withColumn("__period", period), label).where("__period is not null")
    is_one = (F.col(LABEL) == 1).cast("double")
    known = rows.groupBy("__period").agg(F.count(F.lit(1)).alias("n"), F.sum(is_one).alias("ones")).orderBy("__period").collect()
    kind = rows.schema["__period"].dataType.simpleString()
    schema = f"period {kind}, n_train long, n_test long, auc double, mean_predicted double, observed_rate double"
    n, ones = (np.array([r[c] for r in known], dtype=float) for c in ("n", "ones"))
    n_train, ones_before = earlier(n), earlier(ones)
    tested = [int(t) for t in np.flatnonzero((ones_before > 0) & (ones_before < n_train))]
    if not tested:
        return spark.createDataFrame([], schema)
    index = spark.createDataFrame([(r["__period"], i) for i, r in enumerate(known)], f"__period {kind}, period int")
    scaled, categories = len(spec.scaled), len(spec.categorical)
    number = [c in spec.numeric_categorical for c in spec.categorical]
    raw = rows.join(F.broadcast(index), "__period").select(
        "period", is_one.alias("label"), *[raw_scaled_value(c, spec).alias(f"x{i}") for i, c in enumerate(spec.scaled)],
        *[category_text(c, spec).alias(f"v{i}") for i, c in enumerate(spec.categorical)]).checkpoint()

    past = _past(raw, len(known), scaled)
    coded = raw
    if categories:
        cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"v{i}").alias("value"), (
            F.col(f"v{i}").cast("double") if number[i] else F.lit(None).cast("double")).alias("sort")) for i in range(categories)])
        codes = running_codes(raw.select("period", F.inline(cells)), len(known)).checkpoint()
        unseen = F.array_repeat(F.lit(-1), len(known))
        for i in range(categories):
            own = codes.where(F.col("feature") == i).select(F.col("value").alias("__value"), F.col("codes").alias(f"c{i}"))
            coded = coded.join(own, F.col(f"v{i}").eqNullSafe(F.col("__value")), "left").drop("__value", f"v{i}").withColumn(
                f"c{i}", F.coalesce(f"c{i}", unseen))
    ready = coded.checkpoint()

    def design(own: pd.DataFrame, t: int) -> np.ndarray:
        return past.design(*_matrix(own, scaled, categories), t)

    weights = _newton(ready, design, tested, 1 + scaled + categories)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t, own in batch.groupby("period"):
                if t in weights:
                    yield pd.DataFrame({"period": t, "label": own["label"], "score": 1 / (1 + np.exp(-(design(own, t) @ weights[t])))})

    scores = ready.mapInPandas(score, "period int, label double, score double").checkpoint()
    means = scores.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("score").alias("mean_predicted"), F.avg("label").alias("observed_rate"))
    sizes = spark.createDataFrame([(t, known[t]["__period"], int(n_train[t])) for t in tested], f"period int, __period {kind}, n_train long")
    out = means.join(sizes, "period").join(auc_by_group(scores, "score", "label", ["period"]).select("period", "auc"), "period")
    return out.select(F.col("__period").alias("period"), "n_train", "n_test", "auc", "mean_predicted", "observed_rate").orderBy("period")


def _past(raw: DataFrame, periods: int, scaled: int) -> Past:
    """Median, mean and deviation of the filled features before each period."""
    cells = raw.select("period", F.inline(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"x{i}").alias("value")) for i in range(scaled)]))) \
        if scaled else raw.select("period", F.lit(0).alias("feature"), F.lit(None).cast("double").alias("value"))
    found = cells.groupBy("feature", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"),
        F.min("value").alias("low"), F.max("value").alias("high")).collect()
    median = running_medians(cells, periods, scaled)
    mean, std = np.zeros((periods, scaled)), np.zeros((periods, scaled))
    by_feature = {i: sorted((r for r in found if r["feature"] == i), key=lambda r: r["period"]) for i in range(scaled)}
    for i, own in by_feature.items():
        rows, n, centre, squares, low, high = 0, 0, 0.0, 0.0, np.inf, -np.inf
        for r in own:
            if n and low < high:
                gaps, fill = rows - n, median[r["period"], i]
                filled = (n * centre + gaps * fill) / rows
                mean[r["period"], i] = filled
                std[r["period"], i] = ((squares + n * (centre - filled) ** 2 + gaps * (fill - filled) ** 2) / rows) ** 0.5
            rows += r["rows"]
            if r["n"]:
                both, shift = n + r["n"], r["mean"] - centre
                squares += r["var"] * r["n"] + shift * shift * n * r["n"] / both
                centre, n = centre + shift * r["n"] / both, both
                low, high = min(low, r["low"]), max(high, r["high"])
    return Past(median, mean, std)
