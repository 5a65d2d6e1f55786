"""CSV readers: all-text columns with a header, or a declared typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header; every column is a nullable string.

    Quotes inside quoted fields are escaped by doubling (``"A ""B"", C"``),
    as in RFC 4180, rather than by backslash.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )


def csv_scan_exact(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header as text, keeping every value as it stands in the file.

    Quoted fields may hold line breaks, outer spaces stay, and a quoted empty
    field is an empty text while an unquoted one is NULL.  Because a line
    break may belong to a value, each file is read by one task.
    """
    # An unquoted empty field is read as the NULL mark, so the mark must differ from an empty text.
    reader = spark.read.options(header="true", escape='"', multiLine="true", lineSep="\n", nullValue="\x00")
    return reader.csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header and a declared schema; columns bind by header name.

    The file is read as text and each schema field is picked by name and
    converted with ``try_cast``, so column order in the file does not matter
    and an unreadable value becomes NULL instead of failing the job.  A
    schema field missing from the header is an error.
    """
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    raw = csv_scan(spark, path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and let Spark infer the column types (one extra pass)."""
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "true")
        .csv(path)
    )
