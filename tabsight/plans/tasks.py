"""Prediction tasks across the analysed tables: problem types of chosen targets and suggested targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import profile as P
from tabsight.operators import roles as R
from tabsight.sources.tables import read_table

CHOSEN_TARGETS = (
    ("subscribers", "churn_flag"),
    ("subscribers", "revenue_monthly"),
    ("storefront_sessions", "converted"),
    ("storefront_sessions", "basket_value"),
)
ANALYSED_TABLES = ("subscribers", "storefront_sessions", "usage_log")


def _roles(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return R.assign_roles(P.column_summary(read_table(spark, tables_dir, table))).withColumn("table_name", F.lit(table))


def _stacked_roles(spark: SparkSession, tables_dir: str, tables) -> DataFrame:
    out = None
    for t in tables:
        r = _roles(spark, tables_dir, t)
        out = r if out is None else out.unionByName(r)
    return out


def problem_type(spark: SparkSession, tables_dir: str, targets=CHOSEN_TARGETS) -> DataFrame:
    """Problem type of each chosen (table, target): from the target's role and distinct count."""
    roles = _stacked_roles(spark, tables_dir, sorted({t for t, _ in targets})).cache()
    flags = roles.groupBy("table_name").agg(F.bool_or(F.col("role") == "datetime").alias("any_dt"))
    chosen = spark.createDataFrame(list(targets), "table_name string, target string")
    picked = chosen.join(roles.withColumnRenamed("column", "target"), ["table_name", "target"], "left").join(flags, "table_name")
    return picked.select(
        "table_name", "target", "role", F.col("n_unique").alias("n_distinct"),
        R.problem_type_of(F.col("role"), F.col("n_unique"), F.col("any_dt")).alias("problem_type"))


def table_tasks(spark: SparkSession, tables_dir: str, tables=ANALYSED_TABLES) -> DataFrame:
    """Suggested target, problem type and confidence for each analysed table."""
    roles = _stacked_roles(spark, tables_dir, tables)
    return R.suggest_task(roles, ["table_name"]).select(
        "table_name", "target", "problem_type", F.col("confidence").cast("double").alias("confidence"))
