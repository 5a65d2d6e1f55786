"""Tables that streams write batch by batch on a shared file system.

Each micro-batch has a folder ``batch_id=<n>`` of its own, so a replayed batch
only overwrites what it wrote before.  A reader folds the rows of all batches
with one aggregation.  After very many batches, :func:`merge_batches` rewrites
them as one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.session import join_path
from tessera.sources import fs


def batch_folder(root: str, batch_id: int) -> str:
    return join_path(root, f"batch_id={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's rows to their own folder; a replay overwrites it."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all batches written so far, with their ``batch_id``; empty before the first."""
    schema = f"{schema}, batch_id BIGINT"
    return spark.read.schema(schema).parquet(root) if fs.exists(spark, root) else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], target: str, *partitions: str) -> None:
    """Write what ``fold`` makes of all batches in ``root`` as one batch of the new table ``target``.

    Run it while the stream is stopped, then start the stream with ``target``
    and its old checkpoint.  ``root`` is left as it is.
    """
    last = max((int(n.partition("=")[2]) for n in fs.list_subfolders(spark, root) if n.startswith("batch_id=")), default=0)
    rows = fold(read_batches(spark, root, schema)).drop("batch_id")
    rows.write.mode("errorifexists").partitionBy(*partitions).parquet(batch_folder(target, last))
