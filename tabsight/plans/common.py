"""Shared plumbing of the table jobs: fitted-model reuse and result tables."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tabsight.session import job_dir, table_path

T = TypeVar("T")
_memo: dict[tuple, object] = {}
_lock = threading.Lock()


def _stamp(path: str) -> str:
    try:
        st = os.stat(path)
        return f"{st.st_mtime_ns}:{st.st_size}"
    except OSError:
        return ""


def reuse(spark: SparkSession, kind: str, tables_dir: str, table: str, build: Callable[[], T]) -> T:
    """Build once per (session, kind, table file) in this process; fitted models are small driver objects."""
    path = table_path(tables_dir, table)
    key = (spark.sparkContext.applicationId, kind, os.path.abspath(path), _stamp(path))
    with _lock:
        if key in _memo:
            return _memo[key]
    value = build()
    with _lock:
        _memo[key] = value
    return value


def write_result(spark: SparkSession, df: DataFrame, job: str, name: str, tables_dir: str) -> DataFrame:
    """Write a result table below the shared checkpoint folder and return it read back."""
    path = f"{job_dir(spark, job, os.path.abspath(tables_dir), fresh=True)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
