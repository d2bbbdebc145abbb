"""Column roles, target suggestion and problem type.

All rules run on the per-column summary of :func:`tabsight.operators.profile.column_summary`
(one row per column), so a table of any length costs one frequency pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.tokens import ID_NAME_HINTS, REVENUE_NAME_HINTS, TARGET_EXCLUDE_HINTS, TARGET_NAME_HINTS
from tabsight.operators.profile import column_summary

ROLES = ("id", "datetime", "numeric", "categorical", "boolean", "text")


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def assign_roles(
    summary: DataFrame,
    overrides: Mapping[str, str] | None = None,
    datetime_share: float = 0.7,
) -> DataFrame:
    """Add ``n``, ``u`` and ``role`` to a column summary; the first matching rule wins.

    1. no values -> categorical; 2. boolean type or yes/no text -> boolean;
    3. numeric with at most 2 values -> boolean; 4. numeric with at most 15 values
    and under 5% distinct -> categorical; 5. other numeric -> numeric;
    6. date/time type or text mostly parsing as dates -> datetime; 7. text over 90%
    distinct, or over 70% with an id-like name -> id; 8. text with at most 30
    values or under 5% distinct -> categorical; 9. text longer than 50 characters
    on average -> text; 10. anything else -> categorical.
    """
    n = F.col("n_values")
    u = F.col("n_unique")
    ratio = F.try_divide(u.cast("double"), n.cast("double"))
    kind = F.col("kind")
    is_text = kind == "string"
    id_name = _contains_any(F.lower(F.col("column")), ID_NAME_HINTS)
    role = (
        F.when(n == 0, "categorical")
        .when((kind == "boolean") | (is_text & F.coalesce(F.col("all_boolean"), F.lit(False))), "boolean")
        .when((kind == "numeric") & (u <= 2), "boolean")
        .when((kind == "numeric") & (u <= 15) & (ratio < 0.05), "categorical")
        .when(kind == "numeric", "numeric")
        .when((kind == "datetime") | (is_text & (F.col("n_parsed") / n > datetime_share)), "datetime")
        .when(is_text & ((ratio > 0.90) | ((ratio > 0.70) & id_name)), "id")
        .when(is_text & ((u <= 30) | (ratio < 0.05)), "categorical")
        .when(is_text & (F.col("mean_length") > 50), "text")
        .otherwise("categorical")
    )
    if overrides:
        for name, forced in overrides.items():
            role = F.when(F.col("column") == name, F.lit(forced)).otherwise(role)
    return summary.withColumn("n", n).withColumn("u", u).withColumn("role", role)


def column_roles(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """``column, ordinal, n, u, role`` for every column of ``df``."""
    return assign_roles(column_summary(df), overrides).select(
        "column", F.col("ordinal").cast("int").alias("ordinal"), "n", "u", "role")


def target_scores(roles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score every column as a prediction target; mark the winner and its confidence.

    ``roles`` is an :func:`assign_roles` table, optionally holding several tables
    told apart by the ``by`` columns.  Scores are kept in integer hundredths so
    that ties are exact; the top score wins, ties to the lowest ordinal.
    """
    key = F.regexp_replace(F.lower(F.col("column")), r"[_\- ]", "")
    role = F.col("role")
    null_share = F.col("missing") / F.col("count")
    excluded = role.isin("id", "datetime", "text") | _contains_any(key, TARGET_EXCLUDE_HINTS)
    hundredths = (
        F.when(_contains_any(key, TARGET_NAME_HINTS), 40).otherwise(0)
        + F.when(role == "boolean", 30).when(role == "numeric", 15).when(role == "categorical", 5).otherwise(0)
        + F.when(null_share < 0.05, 10).when(null_share > 0.30, -20).otherwise(0)
        + F.when((role == "numeric") & (F.col("n_unique") >= 2), 10).otherwise(0)
    )
    scored = roles.withColumn("hundredths", F.when(~excluded, hundredths))
    # One row per column of each table: the window never sees data rows.
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last("hundredths"), F.asc("ordinal"))
    ranked = scored.withColumn("__pos", F.row_number().over(w))
    is_target = (F.col("__pos") == 1) & F.col("hundredths").isNotNull()
    return ranked.select(
        *by,
        "column",
        F.col("ordinal").cast("int").alias("ordinal"),
        "role",
        (F.col("hundredths") / 100.0).alias("score"),
        is_target.alias("is_target"),
        F.when(is_target, F.least(F.col("hundredths") / 100.0, F.lit(1.0))).alias("confidence"),
        "n_unique",
        "missing",
        "count",
    )


def problem_type_of(role: Column, n_distinct: Column, any_datetime: Column) -> Column:
    """classification for boolean/categorical targets or at most 5 values; else time_series
    when the table has a datetime column; else regression."""
    return (
        F.when(role.isin("boolean", "categorical") | (n_distinct <= 5), "classification")
        .when(any_datetime, "time_series")
        .otherwise("regression")
    )


def suggest_task(roles: DataFrame, by: Sequence[str] = (), fallback: bool = True) -> DataFrame:
    """``by..., target, problem_type, confidence`` per table of a role table.

    Without a scored column, the first numeric column (regression) or else the
    first boolean column (classification) is taken with confidence 0.3; failing
    both, or without ``fallback``, the task is unknown.
    """
    by = list(by)
    keys = by or ["__k"]
    if not by:
        roles = roles.withColumn("__k", F.lit(1))
    scored = target_scores(roles, keys)
    tables = roles.groupBy(*keys).agg(
        F.bool_or(F.col("role") == "datetime").alias("any_dt"),
        F.min_by(F.col("column"), F.when(F.col("role").isin("numeric", "boolean"), F.struct(
            F.when(F.col("role") == "numeric", 0).otherwise(1).alias("pref"), F.col("ordinal")))).alias("fb_target"),
        F.min(F.when(F.col("role").isin("numeric", "boolean"), F.struct(
            F.when(F.col("role") == "numeric", 0).otherwise(1).alias("pref"), F.col("ordinal"))))["pref"].alias("fb_pref"),
    )
    if not fallback:
        tables = tables.withColumns({"fb_target": F.lit(None).cast("string"), "fb_pref": F.lit(None).cast("int")})
    winner = scored.where("is_target").select(
        *keys, F.col("column").alias("target"), "role", F.col("n_unique").alias("nd"), "confidence")
    joined = tables.join(winner, keys, "left")
    target = F.coalesce(F.col("target"), F.col("fb_target"))
    ptype = (
        F.when(F.col("target").isNotNull(), problem_type_of(F.col("role"), F.col("nd"), F.col("any_dt")))
        .when(F.col("fb_pref") == 0, "regression")
        .when(F.col("fb_pref") == 1, "classification")
        .otherwise("unknown")
    )
    conf = (
        F.when(F.col("target").isNotNull(), F.col("confidence"))
        .when(F.col("fb_target").isNotNull(), F.lit(0.3))
        .otherwise(F.lit(0.0))
    )
    return joined.select(*by, target.alias("target"), ptype.alias("problem_type"), F.round(conf, 2).alias("confidence"))


def revenue_candidates(names: Sequence[str]) -> list[str]:
    """Column names that could carry revenue (lower-cased substring match)."""
    return [n for n in names if any(h in n.lower() for h in REVENUE_NAME_HINTS)]


def revenue_candidate_flag(name: Column) -> Column:
    """Column expression form of :func:`revenue_candidates`."""
    return _contains_any(F.lower(name), REVENUE_NAME_HINTS)
