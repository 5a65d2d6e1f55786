"""Rows selected without computing columns twice, numbered in a global order, and grouped into lists of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved


def rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` on a column that a projection computed is pushed below
    that projection by the optimizer, so an expensive expression (such as a
    regex-checked cast) is evaluated once for the filter and again for the
    output.  Selecting through ``explode`` of a one-element array, or of
    NULL for a rejected row, keeps the projection in place: each expression
    runs once per row, inside the same generated code stage.
    """
    row = F.struct(*columns)
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")


def in_shards(rows: DataFrame, key: str, order: list[str], value: Column, most: int, name: str) -> DataFrame:
    """The values of each key as lists of at most ``most``: ``key, shard, <name>``.

    The rows are range-partitioned by ``key`` and ``order``, so a very common
    key spreads over many tasks, and each task cuts its share into shards.  A
    key's lists joined in ascending shard order hold its values in ``order``;
    shard numbers may have gaps.
    """
    placed = rows.repartitionByRange(key, *order).select(key, value.alias("_value"), F.spark_partition_id().alias("_part"))
    number = F.row_number().over(Window.partitionBy("_part", key).orderBy("_value"))
    cut = placed.withColumn("_piece", F.floor((number - 1) / F.lit(most)).cast("int"))
    pieces = saved(cut.groupBy("_part", key, "_piece").agg(F.sort_array(F.collect_list("_value")).alias(name)), "shards")
    last = pieces.agg(F.max("_piece")).first()[0] or 0
    return pieces.select(key, (F.col("_part") * F.lit(last + 1) + F.col("_piece")).alias("shard"), name)


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their number from 1 in a total ``order``, without bringing them together in one task."""
    parts = saved(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "numbered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.join(starts, "_part").withColumn(name, place).drop("_part", "_start")
