"""Where jobs keep what they reuse: stored training rows and their output tables.

Line search compares the loss of separate passes, so every pass must see the same rows.
Training inputs are therefore materialised once. When the session names a checkpoint folder
(``spark.checkpoint.dir``, a shared folder on a cluster) the rows are checkpointed there,
which cuts their lineage so that a lost executor re-reads the stored rows instead of
re-running the cleaning job; they are also persisted in memory and on disk for fast scans.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def stable_copy(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for repeated full scans and return the stored copy.

    Checkpointed to the session's checkpoint folder when one is set, then persisted with
    MEMORY_AND_DISK so that partitions that do not fit in memory spill instead of being
    recomputed. Call ``unpersist()`` on the result when done.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        df = df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    ``spark.proxfit.outputDir`` when set, else a ``proxfit`` folder in the session's
    warehouse folder (the shared location for managed tables on a cluster).
    """
    configured = spark.conf.get("spark.proxfit.outputDir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/proxfit"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no earlier run used."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"
