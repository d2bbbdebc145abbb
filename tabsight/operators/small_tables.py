"""Model choice and what-if changes for a table that fits into one task.

Thousands of small tables are analysed side by side this way, one group of rows
each.  Learners, preparation and scores follow those of large tables.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tabsight.operators import learners as L

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_ROLES = ("numeric", "boolean", "categorical")
FOLDS, DEPTH = 5, 10
CLASS_LEARNERS = ("logistic_regression", "random_forest", "gradient_boosting")
VALUE_LEARNERS = ("ridge", "random_forest", "gradient_boosting")


class Column(NamedTuple):
    """A feature: its name, how it is treated (scaled or numbered), and its values, NaN or None where missing."""

    name: str
    scaled: bool
    values: np.ndarray


class Fitted(NamedTuple):
    """Scores of prepared rows (one column per class, or the values), and the features' shares in them."""

    score: Callable[[np.ndarray], np.ndarray]
    importances: np.ndarray


def preparation(columns: Sequence[Column], rows: np.ndarray) -> Callable[[Sequence[Column]], np.ndarray]:
    """A function that prepares columns by what the given rows tell: medians, deviations, most frequent values and numbers."""
    steps: list[Callable[[np.ndarray], np.ndarray]] = []
    for column in columns:
        seen = column.values[rows]
        if column.scaled:
            known = seen[~np.isnan(seen)]
            middle = np.median(known) if len(known) else 0.0
            filled = np.where(np.isnan(seen), middle, seen)
            mean, deviation = filled.mean(), filled.std() if np.ptp(filled) else 0.0
            steps.append(lambda v, f=middle, m=mean, d=deviation: (np.where(np.isnan(v), f, v) - m) / d if d else np.zeros(len(v)))
        else:
            known, counts = np.unique([v for v in seen if v is not None], return_counts=True)
            usual = known[counts.argmax()] if len(known) else None
            codes = {v: float(i) for i, v in enumerate(known)}
            steps.append(lambda v, u=usual, c=codes: np.array([c.get(u if x is None else x, -1.0) for x in v]))
    return lambda columns: np.column_stack([step(c.values) for step, c in zip(steps, columns, strict=True)])


def fit(learner: str, x: np.ndarray, y: np.ndarray, classes: int, trees: int = 100, rounds: int = 100) -> Fitted:
    """Fit one learner; ``classes`` is 0 for values.  A class without rows gets probability 0."""
    present = np.unique(y).astype(int) if classes else np.empty(0, dtype=int)
    if classes and len(present) < 2:
        raise ValueError("all training rows are of one class")
    n, width = len(present), x.shape[1]
    rows = L.TaskRows([L.Block(x, np.searchsorted(present, y) if classes else y, y[:, None])])
    if learner == "ridge":
        weights = L.fit_least_squares(rows)
        score, sizes = lambda x: weights[0] + x @ weights[1:], np.abs(weights[1:])
    elif learner == "logistic_regression":
        weights = L.fit_softmax(rows, width, n)
        score, sizes = lambda x: L.class_shares(L.class_margins(x, weights)), np.abs(weights[:, 1:]).sum(axis=0)
    elif learner == "random_forest":
        forest = L.fit_forest(rows, n, L.thresholds(x), trees, DEPTH)
        score, sizes = forest.scores, L.gains([forest.trees], width)
    else:
        boosted = L.boost(rows, n, L.thresholds(x), rounds)
        score, sizes = boosted.shares if n else boosted.margins, L.gains([boosted.trees], width)

    def every_class(x: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), classes))
        found[:, present] = score(x)
        return found

    total = sizes.sum()
    return Fitted(every_class if classes else lambda x: np.reshape(score(x), len(x)), sizes / total if total > 0 else sizes)


def auc(scores: np.ndarray, hits: np.ndarray) -> float:
    """Area under the ROC curve, ties counting half; NaN if all rows or none are hits."""
    _, place, counts = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[place]
    n = hits.sum()
    return (ranks[hits].sum() - n * (n + 1) / 2) / (n * (len(hits) - n)) if 0 < n < len(hits) else np.nan


def fold_score(scores: np.ndarray, y: np.ndarray, trained: np.ndarray, classes: int) -> float:
    """AUC for two classes, the mean one-vs-rest AUC for more, R squared for values; NaN if undefined."""
    if not classes:
        spread = ((y - y.mean()) ** 2).sum()
        return 1 - ((y - scores) ** 2).sum() / spread if spread > 0 else np.nan
    if classes == 2:
        return auc(scores[:, 1], y == 1)
    each = [auc(scores[:, c], y == c) for c in np.intersect1d(y, trained).astype(int)]
    return float(np.nanmean(each)) if np.isfinite(each).any() else np.nan


def assign_folds(y: np.ndarray, classes: int, seed: int = 42) -> np.ndarray:
    """Shuffled folds of near-equal size, for classes with near-equal shares of each."""
    order = np.random.default_rng(seed).permutation(len(y))
    if classes:
        order = order[np.argsort(y[order], kind="stable")]
    folds = np.empty(len(y), dtype=int)
    folds[order] = np.arange(len(y)) % FOLDS
    return folds


def compare(columns: Sequence[Column], y: np.ndarray, classes: int, **size: int) -> list[dict]:
    """Mean and deviation of each learner's fold scores; both are missing for a learner that failed."""
    folds, found = assign_folds(y, classes), []
    prepared = [preparation(columns, np.flatnonzero(folds != k))(columns) for k in range(FOLDS)]
    for order, learner in enumerate(CLASS_LEARNERS if classes else VALUE_LEARNERS):
        scores = []
        try:
            for k, x in enumerate(prepared):
                test = folds == k
                if test.any():
                    scores.append(fold_score(fit(learner, x[~test], y[~test], classes, **size).score(x[test]), y[test], y[~test], classes))
        except (ValueError, ArithmeticError, np.linalg.LinAlgError):
            scores = []
        known = [s for s in scores if np.isfinite(s)]
        found.append({"candidate": learner, "candidate_order": order + 1, "mean_score": float(np.mean(known)) if known else None,
                      "std_score": float(np.std(known)) if known else None})
    return found


def changes(columns: Sequence[Column], numeric: Sequence[str], prepare: Callable, fitted: Fitted, classes: int,
            deltas: Sequence[float], top: int = 4) -> list[dict]:
    """What changing each numeric one of the main features by some percent does to the mean outcome of the rows."""
    outcome = (lambda x: fitted.score(x)[:, 1]) if classes else fitted.score
    before, found = outcome(prepare(columns)), []
    order = np.argsort(-fitted.importances, kind="stable")[:top]
    for rank, i in enumerate(order.tolist()):
        if columns[i].name in numeric:
            for k, delta in enumerate(deltas):
                changed = list(columns)
                changed[i] = columns[i]._replace(values=columns[i].values * (1 + delta / 100))
                after = outcome(prepare(changed))
                found.append({
                    "scenario_id": rank * len(deltas) + k, "feature": columns[i].name, "feature_rank": rank + 1, "delta_pct": float(delta),
                    "imp": float(fitted.importances[i]), "n": len(after), "avg_o": float(before.mean()), "avg_s": float(after.mean()),
                    "sd_delta": float((after - before).std()), "sd_s": float(after.std())})
    return found


def _class_numbers(numbers: np.ndarray, flags: np.ndarray, texts: np.ndarray, kind: str) -> tuple[np.ndarray, int]:
    """Class number of every row with a label, NaN for the others, and how many classes there are."""
    known = np.array([t is not None for t in texts])
    if kind != "numeric":
        if not np.isnan(flags[known]).any():
            return flags, 2
        plain = np.array([None if t is None else t.strip().lower() for t in texts], dtype=object)
        texts = plain if len(set(plain[known])) == 2 else texts
    values = numbers if kind == "numeric" else texts
    known &= ~np.isnan(numbers) if kind == "numeric" else True
    found = sorted(set(values[known].tolist()), key=lambda v: v.encode() if isinstance(v, str) else v)
    number = {v: float(i) for i, v in enumerate(found)}
    return np.array([number[v] if k else np.nan for v, k in zip(values, known, strict=True)]), len(found)


def model_table(lines: pd.DataFrame, tasks: pd.DataFrame, key: str, deltas: Sequence[float], **size: int) -> pd.DataFrame:
    """The compared models of one table, and the best one's drivers and effects of changes.

    ``lines`` has line_no and, per column, lists of its number, yes/no value and
    text; ``tasks`` one row with target, problem_type and columns (ordinal, column,
    role, kind).  ``size`` sets the number of trees and boosting rounds.  An error
    becomes part of the result.
    """
    if lines.empty or tasks.empty:
        return pd.DataFrame(columns=[key, "models", "drivers", "effects", "error"])
    task, result = tasks.iloc[0], {key: lines[key].iloc[0], "models": [], "drivers": [], "effects": [], "error": None}
    try:
        lines = lines.sort_values("line_no")
        numbers, flags = (np.array(lines[c].tolist(), dtype=float) for c in ("numbers", "flags"))
        texts = np.array([list(t) for t in lines["texts"]], dtype=object)
        columns, numeric = [], []
        for c in task["columns"]:
            i = c["ordinal"] - 1
            if c["column"] == task["target"]:
                target = i, c["kind"]
            elif c["role"] == "categorical":
                values = np.array([None if np.isnan(v) else v for v in numbers[:, i]], dtype=object) if c["kind"] == "numeric" else texts[:, i]
                columns.append(Column(c["column"], False, values))
            elif c["role"] in FEATURE_ROLES:
                plain = c["kind"] == "numeric"
                columns.append(Column(c["column"], True, (numbers if plain else flags)[:, i]))
                numeric += [c["column"]] * plain
        if not columns:
            raise ValueError("no feature")
        i, kind = target
        y, classes = numbers[:, i], 0
        if task["problem_type"] == "classification":
            y, classes = _class_numbers(numbers[:, i], flags[:, i], texts[:, i], kind)
        labelled = np.flatnonzero(~np.isnan(y))
        chosen = [c._replace(values=c.values[labelled]) for c in columns]
        result["models"] = compare(chosen, y[labelled], classes, **size)
        scored = [m for m in result["models"] if m["mean_score"] is not None]
        if scored:
            best = max(scored, key=lambda m: (m["mean_score"], -m["candidate_order"]))
            prepare = preparation(chosen, np.arange(len(labelled)))
            fitted = fit(best["candidate"], prepare(chosen), y[labelled], classes, **size)
            order = np.argsort(-fitted.importances, kind="stable").tolist()
            result["drivers"] = [{"feature": columns[i].name, "importance": float(fitted.importances[i]), "rank": k + 1} for k, i in enumerate(order)]
            result["effects"] = changes(columns if classes else chosen, numeric, prepare, fitted, classes, deltas)
    except Exception as error:  # one table must not stop the others
        result["error"] = repr(error)
    return pd.DataFrame([result])
