"""Session helpers: where jobs keep checkpoints and result tables.

Every job that cuts lineage or writes a result table does so below the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never loses a written step.  The library never
invents a machine-local folder: when the setting is missing the caller must
provide one (tests and local runs do).
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, as configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints "
            "(or call use_checkpoint_dir(spark, path) in local runs)"
        )
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` for checkpoints only when the session names no folder; return the folder in use."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    # spark.checkpoint.dir is a core setting fixed at start-up; the context's
    # checkpoint folder is the runtime equivalent.
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes below the configured folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str, fresh: bool = False) -> str:
    """A folder for one job's written tables.

    The same job over the same inputs maps to the same folder, so a rerun after a
    stop finds what was already written and can skip it.  ``fresh=True`` gives a
    new folder for each call instead.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    leaf = f"{digest}-{uuid.uuid4().hex[:8]}" if fresh else digest
    return f"{checkpoint_root(spark)}/tabsight/{job}/{leaf}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of one named Parquet table inside a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")
