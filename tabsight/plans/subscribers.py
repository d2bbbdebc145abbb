"""Jobs over the subscriber snapshot: profile, drift, churn model and what-if strategies.

Every public function takes ``(spark, tables_dir)``, reads the tables it needs
from that folder and returns a DataFrame.  The churn model's inputs are the
four usage/tenure/revenue measures and the auto-renew flag (filled and
scaled) plus plan, tickets, discount and country (numbered categories).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double, parse_number, parse_timestamp, strip_ws, yes_no
from tabsight.operators import drift as D
from tabsight.operators import profile as P
from tabsight.operators import roles as R
from tabsight.operators import whatif as W
from tabsight.operators.backtest import backtest
from tabsight.operators.evaluate import auc_by_group
from tabsight.operators.features import FeatureSpec, Preparation
from tabsight.operators.folds import assign_folds
from tabsight.operators.ordered import row_numbers
from tabsight.operators.models import (
    LABEL, FittedCandidate, class_fold_scores, classification_candidates, fit_candidate, fit_logistic, fold_scores, labelled,
    logistic_learner, out_of_fold, training_frame,
)
from tabsight.plans.common import reuse, write_result
from tabsight.plans.usage import subscriber_usage_table
from tabsight.session import job_dir
from tabsight.sources.tables import read_table

TABLE = "subscribers"
KEY = "sub_id"
TARGET = "churn_flag"
REVENUE = "revenue_monthly"
SIGNUP = "signup_date"
NUMERIC = ("tenure_days", "usage_score_30d", "login_frequency", "revenue_monthly")
CHURN_SPEC = FeatureSpec(
    numeric=NUMERIC,
    yes_no=("auto_renew",),
    categorical=("plan_type", "support_tickets", "discount_pct", "country"),
    numeric_categorical=("support_tickets",),
)
#: What a subscriber's usage events add up to.
USAGE = ("events", "events_30d", "active_days", "features_used", "total_minutes", "failed_share")
FOLDS = 5
SEED = 42


def subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and role of every column; not cached, so that a query works out only the facts it reads."""
    return R.assign_roles(P.column_summary(subscribers(spark, tables_dir)))


def _role_rows(spark: SparkSession, tables_dir: str) -> list:
    return reuse(spark, "roles", tables_dir, TABLE, lambda: [
        (r["column"], r["role"], r["ordinal"]) for r in
        _summary(spark, tables_dir).select("column", "role", "ordinal").orderBy("ordinal").collect()])


def _numeric_role_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    return [c for c, role, _ in _role_rows(spark, tables_dir) if role == "numeric"]


# ---------------------------------------------------------------- profile


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing cells (NULL or NaN) and exact distinct values of every column."""
    return P.completeness(P.column_summary(subscribers(spark, tables_dir))).orderBy("ordinal").drop("ordinal")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One analysis role per column."""
    return R.column_roles(subscribers(spark, tables_dir)).orderBy("ordinal")


def detect_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each text column holds only yes/no tokens."""
    return P.detect_boolean(P.column_summary(subscribers(spark, tables_dir))).orderBy("ordinal").drop("ordinal")


def detect_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each text column's values that parse as dates (all rows)."""
    return P.detect_datetime(P.column_summary(subscribers(spark, tables_dir))).orderBy("ordinal").drop("ordinal")


def top_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each text column with its count and share."""
    return P.top_values(P.column_summary(subscribers(spark, tables_dir))).orderBy("ordinal").drop("ordinal")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, deviation, extremes and skewness of each numeric-typed column."""
    return P.numeric_summary(subscribers(spark, tables_dir)).orderBy("ordinal").drop("ordinal")


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the 1.5 x IQR fences of each numeric-typed column."""
    return P.iqr_outliers(subscribers(spark, tables_dir)).select("column", "q1", "q3", "lower", "upper", "outliers")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of all numeric-role columns, three places."""
    df = subscribers(spark, tables_dir)
    return P.correlation_matrix(df, _numeric_role_columns(spark, tables_dir), digits=3)


def profile_table(df: DataFrame) -> DataFrame:
    """The combined per-column profile of any DataFrame (roles, completeness, summary, outliers, top value)."""
    summary = R.assign_roles(P.column_summary(df)).cache()
    numeric = P.numeric_columns(df)
    comp = P.completeness(summary).drop("ordinal")
    stats = P.numeric_summary(df, numeric).drop("ordinal", "n") if numeric else None
    outl = P.iqr_outliers(df, numeric).select("column", "outliers") if numeric else None
    tops = P.top_values(summary, kinds=("string", "boolean")).drop("ordinal")
    out = summary.select("column", F.col("ordinal").cast("int").alias("ordinal"), "role").join(comp, "column")
    if stats is not None:
        out = out.join(stats, "column", "left").join(outl, "column", "left")
    else:
        for c in ("mean", "median", "std", "min", "max", "skewness"):
            out = out.withColumn(c, F.lit(None).cast("double"))
        out = out.withColumn("outliers", F.lit(None).cast("bigint"))
    out = out.join(tops, "column", "left")
    share = summary.agg(F.avg(F.col("missing") / F.col("count")).alias("s")).first()["s"] or 0.0
    overall = round(share * 100, 2)
    return out.select(
        "column", "ordinal", "role", "count", "missing", "missing_pct", "n_unique", "unique_ratio",
        "mean", "median", "std", "min", "max", "skewness", "outliers", "top_value", "top_count", "top_pct",
        F.lit(overall).alias("overall_missing_pct"),
        F.lit("Clean" if share * 100 < 5 else "Needs attention").alias("health"),
    )


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column's profile in one table, written as a result table."""
    out = profile_table(subscribers(spark, tables_dir))
    return write_result(spark, out, "dataset_profile", "profile", tables_dir).orderBy("ordinal")


def target_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target score of each column and the suggested target."""
    return R.target_scores(_summary(spark, tables_dir)).select(
        "column", "ordinal", "role", "score", "is_target", "confidence").orderBy("ordinal")


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of the churn label."""
    return P.target_distribution(subscribers(spark, tables_dir), TARGET)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows by key, with the table's row and column counts."""
    df = subscribers(spark, tables_dir)
    n_rows = df.count()
    return df.orderBy(KEY).limit(5).select("*", F.lit(n_rows).cast("bigint").alias("n_rows"),
                                          F.lit(len(df.columns)).cast("int").alias("n_columns"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount text as numbers; anything but a plain number becomes NULL."""
    df = subscribers(spark, tables_dir)
    return df.select(KEY, F.col("discount_pct").alias("raw"), parse_number("discount_pct").alias("value"))


def coerce_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup dates parsed from mixed layouts; rows whose date does not parse are dropped."""
    df = subscribers(spark, tables_dir)
    parsed = df.select(KEY, F.col(SIGNUP).alias("raw"), parse_timestamp(SIGNUP).alias("signup_ts"))
    return parsed.where(F.col("signup_ts").isNotNull())


# ---------------------------------------------------------------- drift


def _halves(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    df = subscribers(spark, tables_dir)
    keep = df.select(KEY, parse_timestamp(SIGNUP).alias("signup_ts"), *columns).where(F.col("signup_ts").isNotNull())
    return D.split_halves(keep, order_by=["signup_ts", KEY])


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early and late halves of subscribers by parsed signup time."""
    return _halves(spark, tables_dir, []).select(KEY, "signup_ts", "half")


def welch_test(spark: SparkSession, tables_dir: str, max_columns: int = 8) -> DataFrame:
    """Welch's t-test between early and late signups for the first numeric-role columns."""
    cols = _numeric_role_columns(spark, tables_dir)[:max_columns]
    split = _halves(spark, tables_dir, cols)
    tested = D.welch_rows(D.half_statistics(split, cols))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    return tested.select("column", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", order.alias("__o")).orderBy("__o").drop("__o")


def findings_from_welch(tested: DataFrame, columns: list[str], split_name: str | Column = "early period vs recent period",
                        by: tuple[str, ...] = (), order: Column | None = None) -> DataFrame:
    """Drift findings (p < 0.05) with severity, direction, sentence and rank, told apart by the ``by`` columns if any.

    Ties go by ``order``, or by the place in ``columns``.
    """
    pct = F.round(D.pct_change(F.col("mean_a"), F.col("mean_b")), 2)
    direction = F.when(F.col("mean_b") > F.col("mean_a"), "increased").otherwise("decreased")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column")) if order is None else order
    found = tested.where(F.col("p_value") < 0.05).select(
        *by,
        "column",
        F.format_string("%s %s by %.1f%% (%s)", F.col("column"), direction, F.round(F.abs(pct), 1), F.lit(split_name)).alias("finding"),
        F.round("p_value", 4).alias("p_value"),
        F.round("mean_a", 4).alias("mean_before"),
        F.round("mean_b", 4).alias("mean_after"),
        pct.alias("pct_change"),
        D.severity(F.col("p_value")).alias("severity"),
        direction.alias("direction"),
        order.alias("__o"),
    )
    w = Window.partitionBy(*by).orderBy("p_value", "__o")  # one row per tested column
    return found.withColumn("rank", F.row_number().over(w)).drop("__o")


def drift_findings(spark: SparkSession, tables_dir: str, max_columns: int = 8) -> DataFrame:
    """Columns whose mean shifted between early and recent signups."""
    cols = _numeric_role_columns(spark, tables_dir)[:max_columns]
    tested = D.welch_rows(D.half_statistics(_halves(spark, tables_dir, cols), cols))
    return findings_from_welch(tested, cols).orderBy("rank")


def segment_drift(spark: SparkSession, tables_dir: str, max_columns: int = 8) -> DataFrame:
    """Drift findings within each plan type, so that a shift confined to one segment isn't averaged away."""
    cols = _numeric_role_columns(spark, tables_dir)[:max_columns]
    segment = F.lower(strip_ws(F.coalesce("plan_type", F.lit(""))))  # blank: no plan type, a segment of its own
    rows = subscribers(spark, tables_dir).select(segment.alias("segment"), KEY, parse_timestamp(SIGNUP).alias("signup_ts"), *cols)
    halves = D.split_halves(rows.where("signup_ts is not null"), order_by=["signup_ts", KEY], partition_by=["segment"])
    found = findings_from_welch(D.welch_rows(D.half_statistics(halves, cols, groups=["segment"])), cols, by=("segment",))
    return found.withColumn("segment", F.nullif("segment", F.lit(""))).orderBy("segment", "rank")


# ---------------------------------------------------------------- features


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns for churn: no target, ids, dates, text or empty columns; matrix order."""
    summary = _summary(spark, tables_dir)
    kept = summary.where(
        (F.col("column") != TARGET) & ~F.col("role").isin("id", "datetime", "text") & (F.col("n_values") > 0))
    block = F.when(F.col("role").isin("numeric", "boolean"), 0).otherwise(1)
    w = Window.orderBy(block, F.col("ordinal"))  # one row per column
    return kept.select("column", "role", F.row_number().over(w).cast("int").alias("position")).orderBy("position")


def encode_label(spark: SparkSession, tables_dir: str, label: str = "plan_type") -> DataFrame:
    """Classes of a text label numbered in byte order, with row counts."""
    df = subscribers(spark, tables_dir)
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label_value")).agg(F.count(F.lit(1)).alias("n"))
    numbered = row_numbers(counts, order_by=["label_value"], name="__code")
    return numbered.select("label_value", (F.col("__code") - 1).cast("int").alias("code"), "n")


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill values of the numeric and yes/no features over all rows."""
    df = subscribers(spark, tables_dir)
    spec = CHURN_SPEC
    model = Preparation.of(FeatureSpec(numeric=spec.numeric, yes_no=spec.yes_no)).fit(df)
    med = model.state["median"]
    raw = {c: (yes_no(c) if c in spec.yes_no else as_double(c)) for c in spec.scaled}
    nulls = df.agg(*[F.count_if(raw[c].isNull()).alias(c) for c in spec.scaled]).first()
    rows = [(c, med.get(c), int(nulls[c])) for c in spec.scaled]
    return spark.createDataFrame(rows, "column string, median double, n_filled bigint")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-filled numeric and yes/no features z-scored over all rows."""
    df = subscribers(spark, tables_dir)
    spec = FeatureSpec(numeric=CHURN_SPEC.numeric, yes_no=CHURN_SPEC.yes_no)
    model = Preparation.of(spec).fit(df)
    return df.select(KEY, *[model.scaled_expr(c).alias(f"z_{c}") for c in spec.scaled])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature (ties to the smallest) and null counts."""
    df = subscribers(spark, tables_dir)
    cats = CHURN_SPEC.categorical
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 (F.col(c).cast("double") if c in CHURN_SPEC.numeric_categorical else F.lit(None).cast("double")).alias("num"))
        for c in cats
    ])
    freq = df.select(F.inline(cells)).groupBy("column", "value", "num").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    return freq.groupBy("column").agg(
        F.min_by(F.col("value"), F.when(present, F.struct((-F.col("n")).alias("k"), F.col("num"), F.col("value")))).alias("mode"),
        F.max(F.when(present, F.col("n"))).alias("mode_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("n_filled"),
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared churn feature vector and label of every labelled row."""
    rows = labelled(subscribers(spark, tables_dir), TARGET)
    model = Preparation.of(CHURN_SPEC).fit(rows)
    return model.transform(rows).select(KEY, F.col("features_array").alias("features"), F.col(TARGET).alias("label"))


def _folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(subscribers(spark, tables_dir), TARGET)
    return assign_folds(rows, key=[KEY], k=FOLDS, seed=SEED, stratify_by=TARGET)


def stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five shuffled folds keeping the churn class shares."""
    return _folded(spark, tables_dir).select(KEY, F.col(TARGET).alias("label"), "fold")


# ---------------------------------------------------------------- churn model


def churn_model(spark: SparkSession, tables_dir: str):
    """The logistic churn model fitted on labelled rows (reused within a process)."""
    return reuse(spark, "churn_logistic", tables_dir, TABLE, lambda: fit_logistic(subscribers(spark, tables_dir), CHURN_SPEC, TARGET))


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and importances of the L2 logistic churn model."""
    return churn_model(spark, tables_dir).terms(spark)


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every subscriber row under the churn model."""
    fit = churn_model(spark, tables_dir)
    return fit.prep.with_codes(subscribers(spark, tables_dir)).select(KEY, fit.score().alias("probability"))


def _importance_rows(spark: SparkSession, tables_dir: str) -> list[tuple[str, float, int]]:
    imps = churn_model(spark, tables_dir).importances()
    order = sorted(range(len(imps)), key=lambda i: (-imps[i][1], i))
    return [(imps[i][0], imps[i][1], pos + 1) for pos, i in enumerate(order)]


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by absolute coefficient share."""
    return spark.createDataFrame(_importance_rows(spark, tables_dir), "feature string, importance double, rank int")


def top_drivers(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The most important churn drivers, as percentages for a report."""
    rows = [(r, f, round(i * 100, 1)) for f, i, r in _importance_rows(spark, tables_dir) if r <= k]
    return spark.createDataFrame(rows, "rank int, feature string, importance_pct double")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set ROC AUC of the churn model per plan type and overall."""
    fit = churn_model(spark, tables_dir)
    scored = fit.prep.with_codes(labelled(subscribers(spark, tables_dir), TARGET)).select(
        F.col("plan_type").alias("group"), fit.score().alias("score"), F.col(LABEL))
    # The flag tells the total from a plan that happens to be called ALL.
    both = scored.withColumn("__is_all", F.lit(False)).unionByName(
        scored.withColumns({"group": F.lit("ALL"), "__is_all": F.lit(True)}))
    per = auc_by_group(both.withColumn("__g", F.struct("__is_all", "group")), "score", LABEL, ["__g"])
    return per.select(F.col("__g.group").alias("group"), "n", "positives", "auc")


def _all_folds(status: list[dict]) -> None:
    """Raise if a fold failed: its rows would be missing from the result."""
    failed = {s["fold"]: s["error"] for s in status if s["error"]}
    if failed:
        raise RuntimeError(f"folds failed: {failed}")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold ROC AUC of the logistic churn model, preparation refitted per fold."""
    folded = _folded(spark, tables_dir)
    cand = [classification_candidates()[0]]
    stacked, status = out_of_fold(folded, CHURN_SPEC, cand, k=FOLDS)
    _all_folds(status)
    scores = fold_scores(stacked, "classification")
    total = folded.count()
    w = Window.partitionBy()  # five rows
    return scores.select(
        F.col("fold").cast("int").alias("fold"), (F.lit(total) - F.col("n_test")).cast("bigint").alias("n_train"),
        "n_test", F.col("score").alias("auc"),
        F.avg("score").over(w).alias("mean_auc"), F.stddev_pop("score").over(w).alias("std_auc"),
    ).orderBy("fold")


def _oof(spark: SparkSession, tables_dir: str, which: int, trees: int = 100, rounds: int = 100) -> DataFrame:
    folded = _folded(spark, tables_dir).cache()
    cand = [classification_candidates(trees=trees, rounds=rounds)[which]]
    stacked, status = out_of_fold(folded, CHURN_SPEC, cand, k=FOLDS, keep=[KEY])
    _all_folds(status)
    return stacked.select(KEY, F.col(LABEL).cast("bigint").alias("label"), F.col("fold").cast("int").alias("fold"),
                          F.col("score").alias("probability"))


def calibration_table(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Predicted against observed churn in equal bins of out-of-fold probability: can scores be read as probabilities?"""
    at = F.least(F.floor(F.col("probability") * bins) + 1, F.lit(bins)).cast("int")
    found = _oof(spark, tables_dir, 0).groupBy(at.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("churned"), F.avg("probability").alias("mean_predicted"))
    every = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return every.join(found, "bin", "left").na.fill(0, ["n", "churned"]).select(
        "bin", ((F.col("bin") - 1) / bins).alias("lower"), (F.col("bin") / bins).alias("upper"), "n", "churned", "mean_predicted",
        (F.col("churned") / F.when(F.col("n") > 0, F.col("n"))).alias("observed_rate")).orderBy("bin")


def signup_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signup month, how well a churn model learnt from earlier signups alone foresees the month's churn."""
    month = F.trunc(parse_timestamp(SIGNUP).cast("date"), "month")
    return backtest(subscribers(spark, tables_dir), CHURN_SPEC, TARGET, month).withColumnRenamed("period", "month")


def _with_values(rows: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """The features that have a value in some row."""
    values = {c: yes_no(c) if c in spec.yes_no else as_double(c) for c in spec.scaled} | {c: F.col(c) for c in spec.categorical}
    found = rows.agg(*[F.count(v).alias(c) for c, v in values.items()]).first()
    return FeatureSpec(*[tuple(c for c in own if found[c]) for own in (spec.numeric, spec.yes_no, spec.categorical, spec.numeric_categorical)])


def usage_churn_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether product usage improves the churn model: both models learn from the earlier signups and are tested on the later ones.

    The importance of every feature in both models is written as a result table.
    """
    rows = labelled(subscriber_usage_table(spark, tables_dir), TARGET).withColumn("signup_ts", parse_timestamp(SIGNUP))
    halves = D.split_halves(rows.where("signup_ts is not null"), order_by=["signup_ts", KEY]).checkpoint()
    train, test = halves.where("half = 'early'"), halves.where("half = 'late'")
    classes, n_test = train.agg(F.count_distinct(LABEL)).first()[0], test.count()
    sets = {"subscriber": CHURN_SPEC, "subscriber_and_usage": replace(CHURN_SPEC, numeric=NUMERIC + USAGE)}
    results, importances = [], []
    for name, spec in sets.items():
        spec, auc = _with_values(train, spec), None
        if classes == 2:
            fit = fit_logistic(train, spec, TARGET)
            importances += [(name, feature, share) for feature, share in fit.importances()]
            scored = auc_by_group(fit.prep.with_codes(test).select(fit.score().alias("score"), LABEL), "score", LABEL).first()
            auc = scored["auc"] if scored else None
        results.append((name, len(spec.names), train.count(), n_test, auc))
    write_result(spark, spark.createDataFrame(importances, "feature_set string, feature string, importance double"),
                 "usage_churn_lift", "importances", tables_dir)
    return spark.createDataFrame(results, "feature_set string, n_features int, n_train long, n_test long, auc double")


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold churn probabilities of a 100-tree random forest."""
    return _oof(spark, tables_dir, 1)


def boosting_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold churn probabilities of 100 rounds of depth-3 gradient boosting."""
    return _oof(spark, tables_dir, 2)


def leaderboard(folded: DataFrame, spec: FeatureSpec, candidates, kind: str, k: int = FOLDS, classes: int = 2) -> DataFrame:
    """Mean and population std of fold scores per candidate, ranked, with a grade for the best."""
    spark = folded.sparkSession
    stacked, status = out_of_fold(folded, spec, candidates, k=k, every_class=classes > 2)
    failed = {s["candidate"] for s in status if s["error"]}
    order = {c.name: i + 1 for i, c in enumerate(candidates)}
    cand_df = spark.createDataFrame([(c.name, order[c.name], c.name in failed) for c in candidates],
                                    "candidate string, candidate_order int, failed boolean")
    if stacked is not None:
        scores = class_fold_scores(stacked, folded) if classes > 2 else fold_scores(stacked, kind)
        agg = scores.groupBy("candidate").agg(
            F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"))
        board = cand_df.join(agg, "candidate", "left")
    else:
        board = cand_df.withColumn("mean_score", F.lit(None).cast("double")).withColumn("std_score", F.lit(None).cast("double"))
    ok = ~F.col("failed") & F.col("mean_score").isNotNull()
    board = board.select(
        "candidate", "candidate_order",
        F.when(ok, F.col("mean_score")).alias("mean_score"), F.when(ok, F.col("std_score")).alias("std_score"),
        F.when(ok, "ok").otherwise("failed").alias("status"))
    w = Window.orderBy(F.when(F.col("status") == "ok", 0).otherwise(1), F.desc_nulls_last("mean_score"), "candidate_order")
    ranked = board.withColumn("rank", F.row_number().over(w).cast("int"))
    grade = (F.when(F.col("mean_score") > 0.85, "Excellent").when(F.col("mean_score") > 0.70, "Good").otherwise("Moderate"))
    return ranked.withColumn("grade", F.when((F.col("rank") == 1) & (F.col("status") == "ok"), grade))


def _compared_models(spark: SparkSession, tables_dir: str, trees: int = 100, rounds: int = 100) -> tuple[DataFrame, FittedCandidate | None]:
    """The leaderboard of the churn candidates and the best one, refitted on all labelled rows; both are written."""
    folded = _folded(spark, tables_dir).cache()
    cands = classification_candidates(trees=trees, rounds=rounds)
    board = leaderboard(folded, CHURN_SPEC, cands, "classification").cache()
    best = board.where("rank = 1 and status = 'ok'").select("candidate").first()
    out_dir, fitted = job_dir(spark, "model_leaderboard", tables_dir, fresh=True), None
    if best is not None:
        cand = next(c for c in cands if c.name == best["candidate"])
        fitted = fit_candidate(cand, folded, CHURN_SPEC)
        fitted.prep.write().save(f"{out_dir}/best_preparation")
        fitted.model.write().save(f"{out_dir}/best_model")
    board.write.mode("errorifexists").parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard"), fitted


def model_leaderboard(spark: SparkSession, tables_dir: str, trees: int = 100, rounds: int = 100) -> DataFrame:
    """Cross-validated ROC AUC of the churn candidates; the best is refitted on all rows and saved."""
    return _compared_models(spark, tables_dir, trees, rounds)[0].select(
        "candidate", "candidate_order", "mean_score", "std_score", "status", "rank", "grade").orderBy("rank")


def macro_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro one-vs-rest ROC AUC per fold of a multinomial plan-type model."""
    df = subscribers(spark, tables_dir).where(F.col("plan_type").isNotNull())
    classes = encode_label(spark, tables_dir).select(F.col("label_value").alias("plan_type"), F.col("code").cast("double").alias(LABEL))
    rows = df.join(classes, "plan_type")
    spec = FeatureSpec(numeric=CHURN_SPEC.numeric, yes_no=CHURN_SPEC.yes_no,
                       categorical=tuple(c for c in CHURN_SPEC.categorical if c != "plan_type"),
                       numeric_categorical=CHURN_SPEC.numeric_categorical)
    folded = assign_folds(rows, key=[KEY], k=FOLDS, seed=SEED, stratify_by=LABEL).cache()
    n_classes = classes.count()

    def one_fold(fold: int) -> DataFrame:
        train = folded.where(F.col("fold") != fold)
        test = folded.where(F.col("fold") == fold)
        prep = Preparation.of(spec).fit(train)
        tr, n, _ = training_frame(prep.transform(train).select("features", LABEL), min_partitions=1)
        try:
            model = logistic_learner(n, max_iter=100, tol=1e-6, family="multinomial").fit(tr)
        finally:
            tr.unpersist()
        probs = model.transform(prep.transform(test)).select(
            F.lit(fold).alias("fold"), F.col(LABEL), vector_to_array("probability").alias("p"))
        per_class = probs.select("fold", F.posexplode("p").alias("cls", "score"), F.col(LABEL).alias("y")).where(
            F.col("cls") < n_classes).withColumn("member", (F.col("y") == F.col("cls")).cast("double"))
        return per_class.checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(one_fold, range(FOLDS)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aucs = auc_by_group(stacked, "score", "member", ["fold", "cls"])
    return aucs.where(F.col("auc").isNotNull()).groupBy("fold").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("auc").alias("macro_auc")).orderBy("fold")


# ---------------------------------------------------------------- what-if


def _revenue():
    return as_double(REVENUE)


def perturb_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scenario's percent changes applied to the raw numeric columns of every row."""
    scen = W.scenarios_from_table(read_table(spark, tables_dir, "scenarios"), NUMERIC)
    return W.perturbed_rows(subscribers(spark, tables_dir), [KEY], list(NUMERIC), scen)


def _single_effects(spark: SparkSession, tables_dir: str, features) -> DataFrame:
    fit = churn_model(spark, tables_dir)
    scen = W.single_feature_scenarios(features)
    eff = W.linear_effects(subscribers(spark, tables_dir), fit, scen, revenue=_revenue())
    meta = spark.createDataFrame(
        [(s.scenario_id, s.factors[0][0], round((s.factors[0][1] - 1) * 100, 6)) for s in scen],
        "scenario_id bigint, feature string, delta_pct double")
    return meta.join(eff, "scenario_id")


def effect_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of +-10% / +-20% changes of each numeric feature on mean churn probability."""
    eff = _single_effects(spark, tables_dir, NUMERIC)
    return eff.orderBy("scenario_id").select("feature", "delta_pct", *W.effect_columns("classification"))


def revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-feature churn effects priced by mean revenue, by a flat 100 and by the signed change."""
    eff = _single_effects(spark, tables_dir, NUMERIC)
    d = F.col("avg_s") - F.col("avg_o")
    rows = F.floor(F.abs(d) * F.col("n")).cast("bigint")
    return eff.orderBy("scenario_id").select(
        "feature", "delta_pct", rows.alias("rows_affected"),
        F.round(rows * F.col("mean_revenue"), 2).alias("revenue_by_column"),
        (rows * 100).cast("double").alias("revenue_flat"),
        F.round(d * F.col("n"), 2).alias("signed_change"))


def _grid(spark: SparkSession, tables_dir: str, top_n: int = 4) -> DataFrame:
    ranked = _importance_rows(spark, tables_dir)[:top_n]
    allowed = [f for f, _, _ in ranked if f in NUMERIC]
    eff = _single_effects(spark, tables_dir, allowed) if allowed else None
    imp = spark.createDataFrame(ranked, "feature string, imp double, feature_rank int")
    if eff is None:
        return None
    out = eff.join(imp, "feature").select(
        "scenario_id", "feature", "feature_rank", "delta_pct", "imp", *W.effect_columns("classification"))
    return out.withColumn("kept", F.abs(F.col("outcome_delta_pct")) >= 0.5)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four most important features x four changes, marking effects of at least half a percent."""
    g = _grid(spark, tables_dir)
    if g is None:
        return _empty(spark, "feature string, feature_rank int, delta_pct double, outcome_delta_pct double, kept boolean")
    return g.orderBy("feature_rank", "scenario_id").select("feature", "feature_rank", "delta_pct", "outcome_delta_pct", "kept")


def _strategies(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    g = _grid(spark, tables_dir)
    if g is None:
        return None
    return g.where("kept").select("*", *W.strategy_columns("classification"))


def strategy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, cost, ROI, risk band and composite score of every kept churn strategy."""
    s = _strategies(spark, tables_dir)
    if s is None:
        return _empty(spark, "feature string, delta_pct double, name string, feature_importance double, outcome_delta_pct double, revenue_impact double, estimated_cost double, roi_pct double, confidence double, risk string, composite_score double, beneficial boolean")
    return s.orderBy("feature_rank", "scenario_id").select(
        "feature", "delta_pct", "name", "feature_importance", "outcome_delta_pct",
        F.col("revenue_impact_abs").alias("revenue_impact"), "estimated_cost", "roi_pct",
        F.col("confidence_pct").alias("confidence"), "risk", "composite_score", "beneficial")


def ranked_strategies(strategies: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Beneficial first, then composite score descending; ties by feature rank then change order; told apart by ``by``."""
    w = Window.partitionBy(*by).orderBy(F.desc("beneficial"), F.desc("composite_score"), "feature_rank", "scenario_id")  # one row per strategy
    return strategies.withColumn("rank", F.row_number().over(w).cast("int"))


def strategy_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked single-feature churn strategies; rank 1 is the recommendation.  Written as a table."""
    s = _strategies(spark, tables_dir)
    cols = ["rank", "feature", "delta_pct", "outcome_delta_pct", "revenue_impact", "estimated_cost", "roi_pct",
            "confidence", "risk", "composite_score", "beneficial"]
    if s is None:
        return _empty(spark, "rank int, feature string, delta_pct double, outcome_delta_pct double, revenue_impact double, estimated_cost double, roi_pct double, confidence double, risk string, composite_score double, beneficial boolean")
    out = ranked_strategies(s).select(
        "rank", "feature", "delta_pct", "outcome_delta_pct", F.col("revenue_impact_abs").alias("revenue_impact"),
        "estimated_cost", "roi_pct", F.col("confidence_pct").alias("confidence"), "risk", "composite_score", "beneficial")
    return write_result(spark, out, "strategy_ranking", "strategies", tables_dir).select(*cols).orderBy("rank")


def _scenario_figures(effects: DataFrame, scenarios: list[W.Scenario]) -> DataFrame:
    applied = effects.sparkSession.createDataFrame([(s.scenario_id, s.n_applied) for s in scenarios], "scenario_id bigint, n_applied int")
    d = F.col("avg_s") - F.col("avg_o")
    rows = F.floor(F.abs(d) * F.col("n")).cast("bigint")
    return effects.join(applied, "scenario_id").select(
        "scenario_id", "n_applied",
        F.round(F.col("avg_o") * 100, 2).alias("orig_outcome"), F.round(F.col("avg_s") * 100, 2).alias("new_outcome"),
        F.round(d / F.greatest(F.abs(F.col("avg_o")), F.lit(1e-9)) * 100, 2).alias("outcome_delta_pct"),
        rows.alias("rows_affected"), F.round(rows * F.col("mean_revenue"), 2).alias("revenue_impact"),
        F.round(1 - F.col("sd_delta"), 3).alias("confidence"), (d < 0).alias("beneficial"),
    ).orderBy("scenario_id")


def scenario_table_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed scenario's combined changes applied to all subscribers and scored."""
    scen = W.scenarios_from_table(read_table(spark, tables_dir, "scenarios"), NUMERIC)
    eff = W.linear_effects(subscribers(spark, tables_dir), churn_model(spark, tables_dir), scen, revenue=_revenue())
    return _scenario_figures(eff, scen)


def winning_model_scenarios(spark: SparkSession, tables_dir: str, trees: int = 100, rounds: int = 100) -> DataFrame:
    """The same scenarios scored by the churn model that won the comparison, of whatever kind."""
    best = _compared_models(spark, tables_dir, trees, rounds)[1]
    if best is None:
        raise RuntimeError("no churn model could be fitted")
    if best.candidate.name == "logistic_regression":
        found = scenario_table_effects(spark, tables_dir)
    else:
        scen = W.scenarios_from_table(read_table(spark, tables_dir, "scenarios"), NUMERIC)
        found = _scenario_figures(W.model_effects(subscribers(spark, tables_dir), best, scen, NUMERIC, revenue=_revenue()), scen)
    return found.select("scenario_id", F.lit(best.candidate.name).alias("model"), *found.columns[1:])


def retention_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every subscriber who hasn't left, the single change of one figure that lowers their churn probability most.

    A subscriber whom no change helps keeps their row, without a named change.
    """
    fit = churn_model(spark, tables_dir)
    rows = subscribers(spark, tables_dir).where(F.coalesce(TARGET, F.lit(0)) == 0).dropDuplicates([KEY])
    weight, margin = dict(zip(fit.names, fit.coefficients, strict=True)), F.col("__margin")
    tried = [(c, d) for c in NUMERIC for d in W.DEFAULT_DELTAS]
    share = lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(-m))

    def changed(c: str, delta: float) -> Column:
        moved = fit.prep.scaled_expr(c, as_double(c) * (1 + delta / 100)) - fit.prep.scaled_expr(c)
        return share(margin + F.lit(weight[c]) * moved)

    options = [F.struct(share(margin).alias("p"), F.lit(-1).alias("k"))]
    options += [F.struct(changed(c, d).alias("p"), F.lit(k).alias("k")) for k, (c, d) in enumerate(tried)]
    best = fit.prep.with_codes(rows).withColumn("__margin", fit.margin()).select(
        KEY, share(margin).alias("probability"), F.array_min(F.array(*options)).alias("best"), F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))
    named = lambda values: F.when(F.col("best.k") >= 0, F.get(F.array(*map(F.lit, values)), F.col("best.k")))
    return write_result(spark, best.select(
        KEY, "probability", named([c for c, _ in tried]).alias("feature"), named([d for _, d in tried]).alias("delta_pct"),
        F.col("best.p").alias("best_probability"), ((F.col("probability") - F.col("best.p")) * F.col("revenue")).alias("saved_revenue")),
        "retention_actions", "contacts", tables_dir)
