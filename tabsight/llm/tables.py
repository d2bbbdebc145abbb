"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.session import job_dir

#: Texts can be long, so the batches that Spark passes to Python are bounded by their bytes, not by rows alone.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session has a limit of its own."""
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of a folder, in any file system that Spark reads."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and return it read back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    several consumers read the rows instead of computing them again.
    """
    bound_batches(df.sparkSession)
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row: crc32 of its key's text, modulo ``folds``; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))
