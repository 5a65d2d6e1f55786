"""Session-level helpers: the shared work folder and path utilities.

Jobs that cut lineage or keep state between runs write into the folder that
the cluster names in ``spark.checkpoint.dir``.  That folder must be on a
shared file system (HDFS, S3, GCS, ...) so that any executor and a restarted
driver can read what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running stateful jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Name a fresh, unique folder under the work root (nothing is created)."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured work root.

    ``Dataset.checkpoint()`` needs the context's checkpoint folder; the
    ``spark.checkpoint.dir`` setting fills it at start-up, but a session
    built before that setting existed may lack it.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def saved(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written once to a fresh folder under the work root and read back.

    A join on the result sits directly on two shuffles, so adaptive execution
    can split a key with very many rows; it cannot where one side is a fresh
    aggregation.
    """
    folder = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
