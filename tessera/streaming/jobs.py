"""Streaming versions of the batch jobs.

Every ``*_stream`` function starts a query and returns it; ``run_*``
helpers run a query until the input present now is processed
(``availableNow``) and return the final table, so the same code serves a
continuous service and a catch-up run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import doc_id_from_name, postings_text
from tessera.operators import points as p
from tessera.operators import ratings as r
from tessera.operators import scoring as s
from tessera.operators import text_index as ti
from tessera.operators import times as t
from tessera.session import join_path
from tessera.sources import fs
from tessera.sources.tables import stream_table
from tessera.streaming.state import merge_batches, read_batches, write_batch

TIME_REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, path STRING, iso STRING"
PREDICT_REQUEST_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, age STRING, new_user STRING, total_pages_visited STRING"
)
RATINGS_RAW_SCHEMA = "source_file STRING, userId STRING, movieId STRING, rating STRING, timestamp STRING"
DART_LINES_SCHEMA = "file_name STRING, line_no INT, line STRING"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless the cluster chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------- time service


def time_api_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    checkpoint: str,
    as_of: dt.datetime,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Answer time requests as they arrive; an exact repeat gets no second answer.

    Repeats are removed with streaming de-duplication on the whole row and
    no watermark, so a row arriving days late is still answered.  Answers
    are appended to the Parquet table at ``output``.
    """
    _use_rocksdb_state(spark)
    requests = stream_table(spark, tables_dir, "time_requests", TIME_REQUEST_SCHEMA, max_files_per_trigger)
    unique = requests.dropDuplicates(["request_id", "received_at", "path", "iso"])
    answers = t.time_api_answers(unique, as_of)
    writer = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer, available_now)


def run_time_api_stream(spark: SparkSession, tables_dir: str, work: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Answer all requests present now; the run time is fixed when ``work`` is first used and kept by restarts."""
    started = join_path(work, "as_of")
    if not fs.is_committed(spark, started):
        now = as_of or dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(now.isoformat(),)], "as_of STRING").write.mode("overwrite").parquet(started)
    as_of = dt.datetime.fromisoformat(spark.read.parquet(started).first().as_of)
    out = join_path(work, "responses")
    _run(time_api_stream(spark, tables_dir, out, join_path(work, "checkpoint"), as_of))
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- purchase scoring


def purchase_score_stream(
    spark: SparkSession,
    tables_dir: str,
    weights: dict[str, float],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score every arriving request with fixed weights and append to ``output``."""
    requests = stream_table(spark, tables_dir, "predict_requests", PREDICT_REQUEST_SCHEMA, max_files_per_trigger)
    scored = s.purchase_score(requests, weights)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer, available_now)


def run_purchase_score_stream(spark: SparkSession, tables_dir: str, work: str, weights: dict[str, float]) -> DataFrame:
    out = join_path(work, "scores")
    _run(purchase_score_stream(spark, tables_dir, weights, out, join_path(work, "checkpoint")))
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- ratings


def _foreach_batch(
    spark: SparkSession,
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


LATEST_SCHEMA = "userId INT, movieId INT, rating FLOAT, rated_at TIMESTAMP"
ITEM_COUNTS_SCHEMA = "movieId INT, count BIGINT"
LABEL_COUNTS_SCHEMA = "label STRING, count BIGINT"


def ratings_upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert arriving rating rows into the ratings table at ``table_root``.

    Each micro-batch is validated: invalid rows go to ``quarantine``, and the
    batch's latest rating per (user, movie) goes to ``updates``.  Readers fold
    these by rating time, so a late row with an older time never overwrites a
    newer rating.
    """
    raw = stream_table(spark, tables_dir, "ratings_raw", RATINGS_RAW_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(r.ratings_quarantine(batch), join_path(table_root, "quarantine"), batch_id)
        latest = r.latest_ratings(r.usable_ratings(batch).drop("source_file"))
        write_batch(latest, join_path(table_root, "updates"), batch_id)

    return _foreach_batch(spark, raw, handle, checkpoint, available_now)


def current_ratings(spark: SparkSession, table_root: str) -> DataFrame:
    """The ratings table: latest rating per (user, movie) over all committed updates."""
    return r.latest_ratings(read_batches(spark, join_path(table_root, "updates"), LATEST_SCHEMA))


def run_ratings_upsert_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    root = join_path(work, "ratings")
    _run(ratings_upsert_stream(spark, tables_dir, root, join_path(work, "checkpoint")))
    return current_ratings(spark, root)


def newest_counts(updates: DataFrame) -> DataFrame:
    """The count of each movie in the last batch that changed it: ``movieId, count``."""
    latest = updates.groupBy("movieId").agg(F.max(F.struct("batch_id", "count")).alias("_m"))
    return latest.select("movieId", "_m.count")


def ratings_item_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running rating count per movie (NULL movie as its own group).

    The counts live in the streaming state store and survive restarts with
    the checkpoint; every batch writes the counts it changed to ``output``.
    """
    _use_rocksdb_state(spark)
    raw = stream_table(spark, tables_dir, "ratings_raw", RATINGS_RAW_SCHEMA, max_files_per_trigger)
    counts = r.count_by(r.ratings_prepare(raw), "movieId")
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def current_item_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every movie across the committed update batches."""
    return newest_counts(read_batches(spark, output, ITEM_COUNTS_SCHEMA))


def run_ratings_item_counts_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    out = join_path(work, "counts")
    _run(ratings_item_counts_stream(spark, tables_dir, out, join_path(work, "checkpoint")))
    return current_item_counts(spark, out)


# --------------------------------------------------------------------------- darts


def summed_counts(partials: DataFrame) -> DataFrame:
    """The points of each label over all batches: ``label, count``."""
    return partials.groupBy("label").agg(F.sum("count").cast("bigint").alias("count"))


def point_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Inside/Outside counts as whole dart files arrive.

    Every micro-batch holds whole files, so validation runs on the batch;
    the batch's label counts (invalid files quarantined) are kept and summed by :func:`current_point_counts`.
    """
    lines = stream_table(spark, tables_dir, "dart_lines", DART_LINES_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            p.dart_files_validate(batch).where(F.col("status") != "ok"),
            join_path(output, "quarantine"),
            batch_id,
        )
        counts = p.point_counts(p.points_classify(p.points_parse(batch)))
        write_batch(counts, join_path(output, "partials"), batch_id)

    return _foreach_batch(spark, lines, handle, checkpoint, available_now)


def current_point_counts(spark: SparkSession, output: str) -> DataFrame:
    return summed_counts(read_batches(spark, join_path(output, "partials"), LABEL_COUNTS_SCHEMA))


def run_point_counts_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    out = join_path(work, "darts")
    _run(point_counts_stream(spark, tables_dir, out, join_path(work, "checkpoint")))
    return current_point_counts(spark, out)


# --------------------------------------------------------------------------- text index


DELIVERED_SCHEMA = f"{ti.DOC_FILES_SCHEMA}, part INT"
INDEX_SCHEMA = "word STRING, postings ARRAY<BIGINT>, part INT"
QUARANTINE_SCHEMA = "file_name STRING, doc_id BIGINT, modified_at TIMESTAMP, status STRING, part INT"
#: Parts of the index; each holds the words of its own documents.
INDEX_PARTS = 64


def _part_of(doc_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(doc_id, F.lit(-1).cast("long"))), F.lit(parts)).cast("int")


def _index_parts(spark: SparkSession, root: str, kept: DataFrame, touched: list[int], parts: int) -> None:
    """Build these parts of the index and of the quarantine from the delivered files ``kept`` and replace them in place."""

    def replace(rows: DataFrame, name: str) -> None:
        # Only parts with rows are replaced, so each gets one that holds nothing but its number.
        numbers = spark.createDataFrame([(k,) for k in touched], "part INT")
        rows.unionByName(numbers, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(join_path(root, name))

    current = ti.latest_files(kept.where(F.col("part").isin(touched)))
    replace(ti.quarantined_files(current).withColumn("part", _part_of(F.col("doc_id"), parts)), "quarantine")
    words = ti.word_documents_flat(current).withColumn("part", _part_of(F.col("doc_id"), parts))
    replace(words.groupBy("part", "word").agg(F.sort_array(F.collect_list("doc_id")).alias("postings")), "index")


def document_index_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    parts: int = INDEX_PARTS,
) -> StreamingQuery:
    """Keep the word-to-documents index current as files are delivered.

    The index table ``root/index`` is cut by document into ``parts`` parts, each
    an index of its own documents.  A batch is first kept in ``root/files``.
    Then only the parts of the documents that it delivers are built anew, from
    the current versions of their files, and replaced in place, so a batch
    costs as much as the parts it touches.  Files that cannot be indexed go to
    ``root/quarantine`` in the same way.

    A replayed batch replaces the same parts with the same rows, whatever the
    stopped run left of them.  ``parts`` must stay the same for a ``root``.
    """
    deliveries = stream_table(spark, tables_dir, "doc_files", ti.DOC_FILES_SCHEMA, max_files_per_trigger)
    files = join_path(root, "files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Files whose names hold the same digits are one document and share a part.
        part = _part_of(doc_id_from_name(F.col("file_name")), parts)
        write_batch(batch.select("file_name", "body", "modified_at", part.alias("part")), files, batch_id, "part")
        kept = read_batches(spark, files, DELIVERED_SCHEMA)
        touched = [row.part for row in kept.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]  # ``parts`` at most
        _index_parts(spark, root, kept, touched, parts)

    return _foreach_batch(spark, deliveries, handle, checkpoint, available_now)


def merge_index_files(spark: SparkSession, root: str, target: str, parts: int = INDEX_PARTS) -> None:
    """Start the new index ``target`` from the current files of ``root``, without their old versions and many small files.

    Run it while the stream is stopped, then start the stream with ``target``
    and its old checkpoint.  ``root`` is left as it is.
    """

    def current(kept: DataFrame) -> DataFrame:
        return kept.groupBy("part", "file_name").agg(F.max(F.struct("modified_at", "body")).alias("_m")).select("file_name", "_m.body", "_m.modified_at", "part")

    files = join_path(target, "files")
    merge_batches(spark, join_path(root, "files"), DELIVERED_SCHEMA, current, files, "part")
    _index_parts(spark, target, read_batches(spark, files, DELIVERED_SCHEMA), list(range(parts)), parts)


def _parts(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = join_path(root, name)
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def current_document_index(spark: SparkSession, root: str) -> DataFrame:
    """The index over all documents: ``word, postings, postings_text``."""
    own = _parts(spark, root, "index", INDEX_SCHEMA).where("word is not null")
    whole = own.groupBy("word").agg(F.sort_array(F.flatten(F.collect_list("postings"))).alias("postings"))
    return whole.select("word", "postings", postings_text(F.col("postings")).alias("postings_text"))


def current_index_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The current files that the index leaves out: ``file_name, doc_id, modified_at, status``."""
    return _parts(spark, root, "quarantine", QUARANTINE_SCHEMA).where("file_name is not null").drop("part")


def run_document_index_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    root = join_path(work, "index")
    _run(document_index_stream(spark, tables_dir, root, join_path(work, "checkpoint")))
    return current_document_index(spark, root)
