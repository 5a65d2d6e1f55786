"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame.
``run`` writes each result as Parquet in the shared work folder and gives what
was written to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.quality_rules import quality_measures, trusted_ids
from tessera.llm.secrets import redact_secrets
from tessera.llm.word_pieces import encode_documents
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_measures(docs, trusted_ids(spark, tables_dir)).where("kept").select("row.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells rows apart that share an id but not their text; NULL without an id."""
    return docs.withColumn("row_id", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and repeated rows once; rows without an id stay."""
    rows = with_row_ids(docs)
    dropped = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("row_id"))
    kept = rows.join(dropped, "row_id", "left_anti")
    return kept.where("row_id is not null").dropDuplicates(["row_id"]).union(kept.where("row_id is null")).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    rows = with_row_ids(docs)
    found = contaminated(rows.select(F.col("row_id").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and the character count brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_documents(docs, "word_bpe_49k.json")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", documents_without_secrets),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    saved = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{saved}/{k}")
        docs = spark.read.parquet(f"{saved}/{k}")
    return docs
