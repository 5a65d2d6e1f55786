"""Near duplicates by HyperMinHash: documents whose word shingles overlap by 80 % or more, and all that these connect.

1. Each document's shingles fall into 256 buckets by their first bits.  Of the
   lowest hash in each bucket only the number of leading zeros and ten bits
   after them are stored, in 16 bits.
2. Documents with equal shingle sets become one class; the rest works on classes.
3. Bands of six registers propose partners: within a band, each class meets
   the first and the last member with the same registers.  The overlap
   estimated from all registers, corrected for chance hits, drops proposals
   that are far off.  What stays connected is a cluster.
4. Within each cluster the full shingle sets confirm every link.  No pair is
   ever written out: a task walks from class to class and returns one root for
   each.  Large clusters are cut into blocks, and each two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import BASE, in_parts, mixed, shingle_sets
from tessera.session import new_work_dir, saved
from tessera.sources.tables import read_table

REGISTERS = 256
BANDS, BAND_REGISTERS = 42, 6
MANTISSA_BITS = 10
#: Clusters are formed from estimates down to this, far below the 80 % that a link needs.
LEAST_ESTIMATE = 0.6
#: Shingles that meet in one task; larger clusters are cut into blocks of half this.
SHINGLES_AT_A_TIME = 4_000_000


def registers_of(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of registers for each sorted shingle set: leading zeros and mantissa of each bucket's lowest hash, 0 if it has none."""
    found = np.zeros((len(ends) - 1, REGISTERS), np.uint16)
    if len(shingles):
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        bucket = (shingles >> np.uint64(56)).astype(np.int64)
        lowest = np.ones(len(shingles), bool)
        lowest[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
        rest = (shingles[lowest] >> np.uint64(4)) & np.uint64((1 << 52) - 1)
        zeros = np.uint64(52) - np.frexp(rest.astype(np.float64))[1].astype(np.uint64)
        mantissa = ((rest << zeros) >> np.uint64(51 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
        found[owner[lowest], bucket[lowest]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    return found


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A key for each band.  An empty register first borrows from another one, the same for all texts, so short texts work too."""
    full, rng = registers.copy(), np.random.default_rng(1)
    for _ in range(24):
        full = np.where(full == 0, registers[:, rng.permutation(REGISTERS)], full)
    for _ in range(REGISTERS if (full == 0).any() else 0):
        full = np.where(full == 0, np.roll(full, 1, axis=1), full)
    parts = full[:, : BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_REGISTERS):
        keys = mixed(keys * BASE + parts[:, :, k] + np.uint64(1))
    return keys


def estimated_overlap(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Share of equal registers, less those expected to be equal by chance in sets of these sizes."""
    used = ((left > 0) | (right > 0)).sum(axis=1)
    equal = ((left == right) & (left > 0)).sum(axis=1)
    ratio = np.maximum(n_left, n_right) / np.minimum(n_left, n_right)
    chance = 0.1699 * REGISTERS / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return (equal - chance) / np.maximum(used, 1)


def text_features(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, key, bands, registers) of each row; ``key`` is equal exactly for equal shingle sets."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1):
            shingles, ends = shingle_sets(part.column(1), length)
            registers = registers_of(shingles, ends)
            sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64) for x in (shingles, mixed(shingles ^ BASE))]
            keys = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)
            bands = band_keys(registers).astype(np.int64)
            starts = pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS)
            columns = [
                part.column(0),
                pa.array(np.diff(ends)),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.ListArray.from_arrays(starts, pa.array(bands.ravel())),
                pa.array([r.tobytes() for r in registers], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "bands", "registers"])

    return docs.select("doc_id", "text").mapInArrow(features, "doc_id long, n_shingles long, key binary, bands array<long>, registers binary")


def clusters_of(classes: DataFrame) -> DataFrame:
    """(id, root): classes that may be linked, by the smallest id in their cluster."""
    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    ends = banded.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    met = banded.join(ends, ["band", "value"]).select(F.explode(F.array("first", "last")).alias("a"), F.col("doc_id").alias("b"))
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    own = classes.select("doc_id", "n_shingles", "registers")
    left, right = (own.toDF(c, f"n_{c}", f"registers_{c}") for c in ("a", "b"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"registers_{c}").to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a", "b"))
            n_a, n_b = (batch.column(f"n_{c}").to_numpy() for c in ("a", "b"))
            yield batch.select(["a", "b"]).filter(pa.array(estimated_overlap(a, b, n_a, n_b) >= LEAST_ESTIMATE))

    return connected_components(pairs.join(left, "a").join(right, "b").mapInArrow(close, "a long, b long"))


def linked(percent: int):
    """A function that gives each shingle set of a group the smallest id that it is linked to, directly or through others."""

    def walk(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        ids, n = group["doc_id"].to_numpy(), group["n"].to_numpy()
        lists = group["shingles"].chunk(0)
        names, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        ends = np.concatenate([[0], np.cumsum(n)])
        held, waiting, roots = np.zeros(len(names), np.int64), np.ones(len(ids), bool), ids.copy()
        low = np.searchsorted(n, np.ceil(n * percent / 100).astype(np.int64), "left")
        high = np.searchsorted(n, n * 100 // percent, "right")
        for start in range(len(ids)):
            queue, reached = [start] if waiting[start] else [], []
            waiting[start] = False
            while queue:
                k = queue.pop()
                reached.append(k)
                near = np.arange(low[k], high[k])
                if not waiting[near].any():
                    continue
                held[codes[ends[k] : ends[k + 1]]] = 1
                shared = np.add.reduceat(held[codes[ends[low[k]] : ends[high[k]]]], ends[near] - ends[low[k]])
                held[codes[ends[k] : ends[k + 1]]] = 0
                new = near[(100 * shared >= percent * (n[k] + n[near] - shared)) & waiting[near]]
                waiting[new] = False
                queue.extend(new.tolist())
            if reached:
                roots[reached] = ids[reached].min()
        return pa.table({"a": ids, "b": roots})

    return walk


def confirmed(docs: DataFrame, clusters: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """(id, root): the clusters' members by what their full shingle sets truly link."""
    sized = clusters.join(classes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = sized.groupBy("root").agg(F.ceil(2 * F.sum("n_shingles") / SHINGLES_AT_A_TIME).alias("blocks")).where("blocks > 2")
    # Written first, so that the join can split a cluster of very many documents.
    placed = clusters.join(saved(blocks, "cluster-blocks"), "root", "left").select("id", "root", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    texts = docs.select("doc_id", "text").join(placed.hint("shuffle_hash"), F.col("doc_id") == F.col("id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1):
            shingles, ends = shingle_sets(part.column(1), length)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int64)))
            columns = [part.column(0), part.column(2), part.column(3), pa.array(np.diff(ends)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "root", "blocks", "n", "shingles"])

    full = texts.select("doc_id", "text", "root", "blocks").mapInArrow(sets, "doc_id long, root long, blocks long, n long, shingles array<long>")
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != block) | (F.col("blocks") == 1))
    dealt = full.withColumn("other", F.explode(others)).withColumns({"i": F.least("other", block), "j": F.greatest("other", block)})
    links = dealt.select("root", "i", "j", "doc_id", "n", "shingles").groupBy("root", "i", "j").applyInArrow(linked(percent), "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if their sets of ``length``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the smallest
    id that links reach, and ``kept`` marks the document with that id.  A text
    with fewer words is one shingle; NULL, empty and blank texts have none and
    are linked with nothing.  Rows that share an id are each grouped by their own
    text.  Rows without an id are linked with nothing, have no component and are
    kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    text_features(docs.select(F.col("doc_id").cast("long"), "text"), length).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    with_text = features.where("n_shingles > 0 and doc_id is not null")
    with_text.groupBy("key", "n_shingles").agg(F.min("doc_id").alias("head")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = with_text.join(classes.select(F.col("head").alias("doc_id"), "key"), ["doc_id", "key"], "left_semi")
    found = confirmed(docs, clusters_of(firsts), firsts, length, percent)
    named = classes.join(found, F.col("head") == F.col("id"), "left").select("key", F.coalesce("root", "head").alias("root"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("root")).otherwise(F.col("doc_id"))
    rows = features.select("doc_id", "n_shingles", "key").join(named, "key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), length=4)
