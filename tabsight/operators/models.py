"""Candidate learners, linear fits and k-fold cross-validation.

Trees are learnt from sums over rows.  Penalties of linear models are set so that
the optimum is the textbook one:

* logistic regression minimises 1/2 ||w||^2 + sum(log-loss) with an
  unpenalised intercept; MLlib minimises mean(log-loss) + lambda/2 ||w||^2, so
  lambda = 1/n, without internal standardisation;
* ridge minimises sum((y - b - w.x)^2) + alpha ||w||^2 with an unpenalised
  intercept; MLlib's normal-equation solver scales the penalty by the label's
  standard deviation, so lambda = alpha * std_pop(y) / n.

Cross-validation refits the preparation inside each fold, once for all
candidates; folds are fitted concurrently (Spark schedules the jobs of all folds together) and the scores
of every candidate and fold are computed in one aggregate over the stacked
out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators.candidates import LABEL, Candidate
from tabsight.operators.evaluate import auc_by_group, r2_by_group
from tabsight.operators.features import FEATURES, FeatureSpec, Preparation, PreparedModel
from tabsight.operators.several_classes import tree_candidates
from tabsight.session import ensure_checkpointing

SCORE = "__score"


@dataclass
class LinearFit:
    """A fitted linear model on prepared features, usable as column expressions."""

    prep: PreparedModel
    intercept: float
    coefficients: list[float]
    link: str  # "logit" or "identity"
    n_rows: int

    @property
    def names(self) -> tuple[str, ...]:
        return self.prep.spec.names

    def margin(self, changed: dict[str, Column] | None = None) -> Column:
        terms = [F.lit(w) * e for w, e in zip(self.coefficients, self.prep.feature_exprs(changed))]
        total = F.lit(self.intercept)
        for t in terms:
            total = total + t
        return total

    def score(self, changed: dict[str, Column] | None = None) -> Column:
        m = self.margin(changed)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) if self.link == "logit" else m

    def terms(self, spark: SparkSession) -> DataFrame:
        """``term, coefficient, importance``: intercept first, then features in matrix order."""
        total = sum(abs(w) for w in self.coefficients)
        rows = [("intercept", float(self.intercept), None)]
        for name, w in zip(self.names, self.coefficients):
            rows.append((name, float(w), abs(w) / total if total > 0 else 0.0))
        return spark.createDataFrame(rows, "term string, coefficient double, importance double")

    def importances(self) -> list[tuple[str, float]]:
        total = sum(abs(w) for w in self.coefficients)
        return [(n, abs(w) / total if total > 0 else 0.0) for n, w in zip(self.names, self.coefficients)]


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows with a label, with the label as double in ``__label``."""
    return df.where(F.col(label).isNotNull()).withColumn(LABEL, F.col(label).cast("double"))


def logistic_learner(n_rows: int, max_iter: int = 500, tol: float = 1e-10, family: str = "binomial") -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                              standardization=False, maxIter=max_iter, tol=tol, fitIntercept=True, family=family)


def ridge_learner(n_rows: int, label_std: float, alpha: float = 1.0) -> LinearRegression:
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, solver="normal", elasticNetParam=0.0,
                            regParam=alpha * label_std / max(n_rows, 1), standardization=False, fitIntercept=True)


# Newton's method needs (k+1)(k+2)/2 Hessian sums per pass; up to this many
# features that is one cheap aggregate, beyond it MLlib's L-BFGS is used.
NEWTON_MAX_FEATURES = 64


def newton_logistic(train: DataFrame, k: int, penalty: float = 1.0, tol: float = 1e-12, max_iter: int = 50) -> tuple[float, list[float]]:
    """L2-penalised logistic regression by Newton's method over DataFrame aggregates.

    Minimises penalty/2 ||w||^2 + sum(log-loss) with an unpenalised intercept.
    Every iteration is one pass: the gradient and the Hessian are sums over
    rows with map-side partial aggregation, and only the (k+1) x (k+1) system
    reaches the driver.  The objective is strictly convex, so the iteration
    converges quadratically to the unique optimum.
    """
    import numpy as np

    spark = train.sparkSession
    cols = train.select(*[F.col(FEATURES + "_array")[i].alias(f"x{i + 1}") for i in range(k)],
                        F.col(LABEL).alias("y"), F.lit(1).alias("__k"))
    xs = [F.lit(1.0)] + [F.col(f"x{i + 1}") for i in range(k)]
    # The coefficients enter as a one-row table rather than as literals, so every
    # pass runs the same generated code and only the broadcast row changes.
    m = F.col("__b")[0]
    for i in range(k):
        m = m + F.col("__b")[i + 1] * xs[i + 1]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    aggs = [F.sum(F.col("r") * xs[i]).alias(f"g{i}") for i in range(k + 1)]
    aggs += [F.sum(F.col("w") * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    beta = np.zeros(k + 1)
    for _ in range(max_iter):
        coef = spark.createDataFrame([(1, [float(b) for b in beta])], "__k int, __b array<double>")
        joined = cols.join(F.broadcast(coef), "__k")
        step_rows = joined.select("*", p.alias("p")).select(
            "*", (F.col("p") * (F.lit(1.0) - F.col("p"))).alias("w"), (F.col("p") - F.col("y")).alias("r"))
        row = step_rows.agg(*aggs).first()
        g = np.array([row[f"g{i}"] for i in range(k + 1)])
        h = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        g[1:] += penalty * beta[1:]
        h[1:, 1:] += penalty * np.eye(k)
        step = np.linalg.solve(h, g)
        beta = beta - step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
            break
    return float(beta[0]), [float(b) for b in beta[1:]]


class NewtonLogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Binary logistic scorer: adds ``probability`` (vector [1 - p, p]) and ``prediction``."""

    intercept_value = Param(Params._dummy(), "intercept_value", "fitted intercept", typeConverter=TypeConverters.toFloat)
    coefficient_values = Param(Params._dummy(), "coefficient_values", "fitted coefficients",
                               typeConverter=TypeConverters.toListFloat)

    def __init__(self, intercept: float = 0.0, coefficients: Sequence[float] = ()) -> None:
        super().__init__()
        self._set(intercept_value=float(intercept), coefficient_values=[float(c) for c in coefficients])

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.intercept_value)

    @property
    def coefficients(self) -> list[float]:
        return list(self.getOrDefault(self.coefficient_values))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            m = m + F.lit(w) * F.col(FEATURES + "_array")[i]
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
        return dataset.withColumn("probability", array_to_vector(F.array(F.lit(1.0) - p, p))).withColumn(
            "prediction", (p > 0.5).cast("double"))


class NewtonLogisticRegression(Estimator):
    """Estimator form of :func:`newton_logistic` (C = 1), for cross-validation candidates."""

    def _fit(self, dataset: DataFrame) -> NewtonLogisticModel:
        k = len(dataset.select(FEATURES + "_array").first()[0])
        intercept, coef = newton_logistic(dataset, k)
        return NewtonLogisticModel(intercept, coef)


def fit_logistic(df: DataFrame, spec: FeatureSpec, label: str) -> LinearFit:
    """L2 logistic regression (C = 1) on prepared features of the labelled rows."""
    rows = labelled(df, label)
    prep = Preparation.of(spec).fit(rows)
    k = len(spec.names)
    train, n, _ = training_frame(prep.transform(rows).select(FEATURES, FEATURES + "_array", LABEL))
    try:
        if k <= NEWTON_MAX_FEATURES:
            intercept, coef = newton_logistic(train, k)
        else:
            model = logistic_learner(n).fit(train)
            intercept, coef = float(model.intercept), [float(x) for x in model.coefficients]
    finally:
        train.unpersist()
    return LinearFit(prep, intercept, coef, "logit", n)


def fit_ridge(df: DataFrame, spec: FeatureSpec, label: str, alpha: float = 1.0) -> LinearFit:
    """Ridge regression (alpha = 1) on prepared features of the labelled rows."""
    rows = labelled(df, label)
    prep = Preparation.of(spec).fit(rows)
    train, n, sd = training_frame(prep.transform(rows).select(FEATURES, LABEL))
    try:
        model = ridge_learner(n, sd, alpha).fit(train)
    finally:
        train.unpersist()
    return LinearFit(prep, float(model.intercept), [float(x) for x in model.coefficients], "identity", n)


def classification_candidates(trees: int = 100, forest_depth: int = 10, rounds: int = 100, seed: int = 42) -> list[Candidate]:
    return [Candidate("logistic_regression", lambda n, sd: NewtonLogisticRegression(), "classification"),
            *tree_candidates(2, trees, forest_depth, rounds, seed)]


def regression_candidates(trees: int = 100, forest_depth: int = 10, rounds: int = 100, seed: int = 42) -> list[Candidate]:
    return [Candidate("ridge", lambda n, sd: ridge_learner(n, sd), "regression"), *tree_candidates(0, trees, forest_depth, rounds, seed)]


@dataclass
class FittedCandidate:
    """Preparation plus learner fitted on some rows; ``predict`` adds a ``__score`` column."""

    candidate: Candidate
    prep: PreparedModel
    model: object
    n_rows: int

    def predict(self, df: DataFrame, every_class: bool = False) -> DataFrame:
        """The predicted value, or the probability of class 1 (with ``every_class`` the list of all)."""
        out = self.model.transform(self.prep.transform(df))
        if self.candidate.kind == "classification":
            score = vector_to_array(F.col("probability"))
            score = score if every_class else score[1]
        else:
            score = F.col("prediction")
        return out.withColumn(SCORE, score).drop(FEATURES, FEATURES + "_array", "probability", "rawPrediction", "prediction")


# Iterative learners run one small job per pass; partitions are sized to the
# training rows but never below the cores at hand, so a small fold is not spread
# over many near-empty tasks and a large one keeps its parallelism.
ROWS_PER_TRAINING_PARTITION = 250_000


def training_frame(prepared: DataFrame, min_partitions: int | None = None) -> tuple[DataFrame, int, float]:
    """Persisted ``features, __label`` rows with partitions sized to their count.

    ``min_partitions`` defaults to the cores at hand; fits that run side by
    side pass their share of the cores instead.
    """
    st = prepared.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("sd")).first()
    n = st["n"]
    current = prepared.rdd.getNumPartitions()
    cores = prepared.sparkSession.sparkContext.defaultParallelism
    floor = cores if min_partitions is None else min_partitions
    parts = max(-(-n // ROWS_PER_TRAINING_PARTITION), min(current, floor), 1)
    shaped = prepared.coalesce(parts) if parts < current else prepared.repartition(parts) if parts > current else prepared
    return shaped.persist(), n, st["sd"] or 0.0


@dataclass
class TrainingRows:
    """Prepared rows, which several learners can share, with their number and the label's spread."""

    prep: PreparedModel
    rows: DataFrame
    n: int
    sd: float

    @classmethod
    def of(cls, rows: DataFrame, spec: FeatureSpec, min_partitions: int | None = None) -> TrainingRows:
        """Fit the preparation on ``rows`` (which carry ``__label``) and persist what it makes of them."""
        prep = Preparation.of(spec).fit(rows)
        return cls(prep, *training_frame(prep.transform(rows).select(FEATURES, FEATURES + "_array", LABEL), min_partitions))

    def fit(self, candidate: Candidate) -> FittedCandidate:
        return FittedCandidate(candidate, self.prep, candidate.make(self.n, self.sd).fit(self.rows), self.n)


def fit_candidate(candidate: Candidate, rows: DataFrame, spec: FeatureSpec, min_partitions: int | None = None) -> FittedCandidate:
    """Fit preparation and learner on ``rows`` (which carry ``__label``)."""
    train = TrainingRows.of(rows, spec, min_partitions)
    try:
        return train.fit(candidate)
    finally:
        train.rows.unpersist()


def out_of_fold(
    folded: DataFrame,
    spec: FeatureSpec,
    candidates: Sequence[Candidate],
    k: int = 5,
    keep: Sequence[str] = (),
    parallelism: int = 5,
    every_class: bool = False,
) -> tuple[DataFrame, list[dict]]:
    """Fit every candidate on each fold's complement and score the fold.

    ``folded`` has ``fold`` and ``__label``.  Returns the stacked predictions
    (``candidate, fold, keep..., __label, score``) and one status record per
    candidate and fold (failed fits are reported, not dropped silently).  With
    ``every_class`` a score is the list of all classes' probabilities.
    """
    ensure_checkpointing(folded.sparkSession)
    workers = max(1, min(parallelism, k))
    share = max(1, folded.sparkSession.sparkContext.defaultParallelism // workers)

    def prepare(fold: int) -> TrainingRows | Exception:
        try:
            return TrainingRows.of(folded.where(F.col("fold") != fold), spec, min_partitions=share)
        except Exception as exc:  # reported for every candidate
            return exc

    def run(job):
        cand, fold = job
        train = prepared[fold]
        if isinstance(train, Exception):
            return cand, fold, None, 0, repr(train)
        test = folded.where(F.col("fold") == fold)
        try:
            fitted = train.fit(cand)
        except Exception as exc:  # a failing learner is reported per candidate
            return cand, fold, None, 0, repr(exc)
        # Each fold's scores are stored as soon as its model exists, inside this
        # fold's own job; later passes over the stacked scores read them back.
        pred = fitted.predict(test, every_class).select(
            F.lit(cand.name).alias("candidate"), F.col("fold"), *keep, LABEL, F.col(SCORE).alias("score")).checkpoint(eager=True)
        return cand, fold, pred, fitted.n_rows, None

    # Learners that issue many short jobs (linear models, boosting) share the
    # cores with each other; forests, whose tasks are long and CPU-bound, run
    # afterwards on their own so the short jobs never wait behind them.
    # Folds whose tasks fill the cores by themselves gain nothing from company and
    # would only take memory from each other.
    short = [c for c in candidates if "forest" not in c.name]
    long = [c for c in candidates if "forest" in c.name]
    results = []
    with ThreadPoolExecutor(max_workers=workers) as pool:
        prepared = list(pool.map(prepare, range(k)))  # once per fold, for all candidates
    tasks = max((t.rows.rdd.getNumPartitions() for t in prepared if isinstance(t, TrainingRows)), default=1)
    at_once = max(2, min(2 * workers, 2 * workers * share // tasks))
    try:
        for group in (short, long):
            jobs = [(c, f) for c in group for f in range(k)]
            if not jobs:
                continue
            with ThreadPoolExecutor(max_workers=min(len(jobs), at_once)) as pool:
                results.extend(pool.map(run, jobs))
    finally:
        for train in prepared:
            if isinstance(train, TrainingRows):
                train.rows.unpersist()
    order = {c.name: i for i, c in enumerate(candidates)}
    results.sort(key=lambda r: (order[r[0].name], r[1]))
    preds = [r[2] for r in results if r[2] is not None]
    status = [{"candidate": r[0].name, "fold": r[1], "n_train": r[3], "error": r[4]} for r in results]
    if not preds:
        return None, status
    stacked = preds[0]
    for p in preds[1:]:
        stacked = stacked.unionByName(p)
    return stacked, status


def fold_scores(stacked: DataFrame, kind: str) -> DataFrame:
    """Per candidate and fold: ``n_test`` and the score (ROC AUC or R^2)."""
    if kind == "classification":
        s = auc_by_group(stacked, "score", LABEL, ["candidate", "fold"])
        return s.select("candidate", "fold", F.col("n").alias("n_test"), F.col("auc").alias("score"))
    s = r2_by_group(stacked, LABEL, "score", ["candidate", "fold"])
    return s.select("candidate", "fold", F.col("n").alias("n_test"), F.col("r2").alias("score"))


def class_fold_scores(stacked: DataFrame, folded: DataFrame) -> DataFrame:
    """Per candidate and fold the mean ROC AUC of telling one class from the rest.

    Classes count that occur both in the fold and outside it.
    """
    sizes = folded.groupBy("fold", F.col(LABEL).cast("int").alias("cls")).agg(F.count(F.lit(1)).alias("n"))
    everywhere = sizes.groupBy("cls").agg(F.sum("n").alias("total"))
    known = sizes.join(everywhere, "cls").where("total > n").select("fold", "cls")
    each = stacked.select("candidate", "fold", F.posexplode("score").alias("cls", "score"), LABEL).withColumn(
        "member", (F.col(LABEL) == F.col("cls")).cast("double"))
    aucs = auc_by_group(each.join(F.broadcast(known), ["fold", "cls"]), "score", "member", ["candidate", "fold", "cls"])
    return aucs.groupBy("candidate", "fold").agg(F.max("n").alias("n_test"), F.avg("auc").alias("score"))
