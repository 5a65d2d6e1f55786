"""Catch-up runs of the streaming jobs over a folder of tables.

Each function runs its streaming query until every row present now is
processed and returns the final table.  Pass the same ``work`` folder again
to resume after a stop: progress and state live in ``work/checkpoint``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.scoring_jobs import load_model
from tessera.session import new_work_dir
from tessera.streaming import jobs


def time_api_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    return jobs.run_time_api_stream(spark, tables_dir, work or new_work_dir(spark, "time-api"), as_of)


def purchase_score_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    return jobs.run_purchase_score_stream(
        spark, tables_dir, work or new_work_dir(spark, "purchase-score"), load_model(spark, tables_dir)
    )


def ratings_upsert_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    return jobs.run_ratings_upsert_stream(spark, tables_dir, work or new_work_dir(spark, "ratings-upsert"))


def ratings_item_counts_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    return jobs.run_ratings_item_counts_stream(spark, tables_dir, work or new_work_dir(spark, "item-counts"))


def point_counts_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    return jobs.run_point_counts_stream(spark, tables_dir, work or new_work_dir(spark, "point-counts"))


def document_index_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    return jobs.run_document_index_stream(spark, tables_dir, work or new_work_dir(spark, "document-index"))
