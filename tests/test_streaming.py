"""Streaming jobs stopped half-way and restarted end with the batch result."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.operators import ratings as r
from tessera.plans import ratings_jobs
from tessera.streaming import jobs
from tessera.streaming.state import merge_batches, write_batch

AS_OF = dt.datetime(2024, 5, 1, 12, 30, tzinfo=dt.timezone.utc)


def deliver(src_dir: str, name: str, table, chunks: int, start: int, stop: int) -> None:
    """Write chunks [start, stop) of ``table`` as files of the growing table ``name``."""
    folder = os.path.join(src_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    for k in range(start, stop):
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"part-{k:04d}.parquet"))


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=lambda row: tuple((v is not None, v) for v in row))


def rows_of(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def two_runs(spark, scratch, sf01, name, start_fn, chunks=6):
    table = pq.read_table(os.path.join(sf01, f"{name}.parquet"))
    src = os.path.join(scratch, "src")
    deliver(src, name, table, chunks, 0, chunks // 2)
    q = start_fn(src, max_files_per_trigger=1)
    q.awaitTermination()
    deliver(src, name, table, chunks, chunks // 2, chunks)
    q = start_fn(src, max_files_per_trigger=2)
    q.awaitTermination()
    assert q.exception() is None


def test_ratings_streams_restart(spark, sf01, scratch_dir):
    root, ck = scratch_dir + "/ratings", scratch_dir + "/ck"
    two_runs(spark, scratch_dir, sf01, "ratings_raw",
             lambda src, **kw: jobs.ratings_upsert_stream(spark, src, root, ck, **kw))
    assert rows(jobs.current_ratings(spark, root)) == rows(ratings_jobs.ratings_upsert_latest(spark, sf01))
    q = spark.read.parquet(root + "/quarantine").drop("batch_id")
    assert rows(q) == rows(r.ratings_quarantine(ratings_jobs.read_raw(spark, sf01)))


def test_item_counts_stream_restart(spark, sf01, scratch_dir):
    out, ck = scratch_dir + "/counts", scratch_dir + "/ck"
    two_runs(spark, scratch_dir, sf01, "ratings_raw",
             lambda src, **kw: jobs.ratings_item_counts_stream(spark, src, out, ck, **kw))
    assert rows(jobs.current_item_counts(spark, out)) == rows(ratings_jobs.ratings_per_item(spark, sf01))


def test_small_batch_replaces_few_parts_of_the_index(spark, scratch_dir):
    src, root, ck = scratch_dir + "/src", scratch_dir + "/index", scratch_dir + "/ck"
    os.makedirs(src + "/doc_files.parquet")
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def batch(n: int, files: list[tuple[str, str | None]]) -> tuple[set[str], dict[str, list[int]]]:
        """Deliver the files on day ``n``; what is new in the index folder, and the whole index."""
        before = set(glob.glob(root + "/index/*/*.parquet"))
        rows = [(name, body, day + dt.timedelta(days=n)) for name, body in files]
        table = pa.table(dict(zip(("file_name", "body", "modified_at"), map(list, zip(*rows)))), schema=pa.schema([("file_name", pa.string()), ("body", pa.string()), ("modified_at", pa.timestamp("us", "UTC"))]))
        pq.write_table(table, f"{src}/doc_files.parquet/part-{n}.parquet")
        jobs.document_index_stream(spark, src, root, ck, parts=16).awaitTermination()
        return set(glob.glob(root + "/index/*/*.parquet")) - before, {r.word: r.postings for r in jobs.current_document_index(spark, root).collect()}

    new, index = batch(0, [(f"doc{k}.txt", f"all w{k}") for k in range(200)] + [("README", "x"), ("doc900.txt", None)])
    assert len({os.path.dirname(f) for f in new}) == 16 and index["all"] == list(range(200)) and "x" not in index
    assert {(r.file_name, r.status) for r in jobs.current_index_quarantine(spark, root).collect()} == {("README", "no_digits"), ("doc900.txt", "unreadable")}
    # A revised document loses its old words, and another file of the same document adds its own.
    new, index = batch(1, [("doc7.txt", "other"), ("d-o-c7.txt", "more")])
    assert len({os.path.dirname(f) for f in new}) == 1
    assert index["all"] == [k for k in range(200) if k != 7] and "w7" not in index and index["other"] == index["more"] == [7]
    # An older version that arrives late changes nothing.
    assert batch(-1, [("doc7.txt", "w7")])[1] == index
    jobs.merge_index_files(spark, root, scratch_dir + "/merged", 16)
    assert {r.word: r.postings for r in jobs.current_document_index(spark, scratch_dir + "/merged").collect()} == index
    root = scratch_dir + "/merged"
    new, index = batch(2, [(f"doc{k}.txt", "") for k in range(200)] + [("d-o-c7.txt", None), ("doc900.txt", "late")])
    assert index == {"late": [900]}
    assert {r.file_name for r in jobs.current_index_quarantine(spark, root).collect()} == {"README", "d-o-c7.txt"}


def test_merged_batches_give_the_same_table(spark, scratch_dir):
    updates, merged = scratch_dir + "/updates", scratch_dir + "/merged"
    assert jobs.current_item_counts(spark, updates).count() == 0
    for k, rows in enumerate([[(1, 5), (2, 1)], [(1, 7)], [(None, 3)], [(1, 7)]]):
        write_batch(spark.createDataFrame(rows, jobs.ITEM_COUNTS_SCHEMA), updates, min(k, 2))  # the last one is replayed over
    assert rows_of(jobs.current_item_counts(spark, updates)) == {(1, 7), (2, 1)}
    merge_batches(spark, updates, jobs.ITEM_COUNTS_SCHEMA, jobs.newest_counts, merged)
    assert os.listdir(merged) == ["batch_id=000000000002"]
    write_batch(spark.createDataFrame([(2, 9)], jobs.ITEM_COUNTS_SCHEMA), merged, 3)
    assert rows_of(jobs.current_item_counts(spark, merged)) == {(1, 7), (2, 9)}
