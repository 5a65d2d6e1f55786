"""Named Parquet tables inside one folder, read as batches or as streams.

A *tables folder* holds one ``<name>.parquet`` entry per table (a single file
or a folder of part files).  Readers select only the columns a job needs so
the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources import fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a table as a Structured Streaming file source.

    A folder is watched for new part files.  A table stored as one file is
    addressed through a one-name glob, since the file source only lists
    folders.
    """
    path = table_path(tables_dir, name)
    if fs.is_file(spark, path):
        parent, base = path.rsplit("/", 1)
        path = f"{parent}/{{{base}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
