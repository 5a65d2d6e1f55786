"""Held-out accuracy, and how sites with few and many documents pull."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm.site_quality import pull, site_quality


def test_held_out_labels_are_predicted(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 1
    found = site_quality(docs, labels.where(~held_out), F.col("source"), F.concat_ws("/", "source", "lang"))
    rows = found.join(labels.where(held_out).select("doc_id", F.col("quality").alias("label")), "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.label == q] for q in (1, 0))
    assert found.count() == docs.count()
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.15 * len(bad)


def test_sites_shift_doubtful_texts_and_odd_rows_pass(spark):
    # Made-up texts: plain sentences are good, symbol noise is bad, and the same doubtful text stands on three sites.
    good, bad, doubtful = "the house stands near the old river and a road.", "!! && ## $$ || !! && ##", "house && river ## road and a tree !!"
    rows = [(k, good, "a.org") for k in range(60)] + [(100 + k, bad, "b.org") for k in range(60)]
    rows += [(200, doubtful, "a.org"), (201, doubtful, "b.org"), (202, doubtful, "c.org"), (203, None, None), (None, "", "a.org"), (None, "", "a.org"), (204, "of " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    labels = spark.createDataFrame([(k, 1) for k in range(40)] + [(100 + k, 0) for k in range(40)] + [(None, 1)], "doc_id long, quality int")
    found = site_quality(docs, labels, F.col("host"), F.col("host")).collect()
    quality = {r.doc_id: r.quality for r in found}
    assert len(found) == len(rows)
    assert quality[200] > quality[202] > quality[201]
    assert site_quality(docs.where("doc_id < 150"), labels, F.lit(None).cast("string"), F.lit("x")).count() == 110


def test_without_documents_or_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, host string")
    labels = spark.createDataFrame([(1, 1), (9, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = site_quality(docs, known, F.col("host"), F.col("host")).collect()
        assert [(r.evidence, r.kept) for r in found] == [(0.5, True)] * 2
    assert site_quality(docs.limit(0), labels, F.col("host"), F.col("host")).collect() == []


def test_shares_shrink_as_a_plain_computation_says(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), (F.col("id") % 3).cast("string").alias("host"))
    # Without labels all documents are alike, so every site's share is the corpus's own, whatever its size.
    found = site_quality(docs, labels, F.col("host"), F.col("doc_id").cast("string")).collect()
    assert {(round(r.host_quality, 9), round(r.path_quality, 9), round(r.quality, 9)) for r in found} == {(0.5, 0.5, 0.5)}
    sites = spark.createDataFrame([(10, 9.0), (200, 60.0), (5, 0.0)], "n long, good double")
    mean = 69 / 215
    shares = [9 / 10, 60 / 200, 0.0]
    chance = sum(mean * (1 - mean) / n for n in (10, 200, 5)) / 3
    spread = sum((s - mean) ** 2 for s in shares) / 3 - chance
    assert sites.agg(pull(sites, F.lit(mean))).first()[0] == pytest.approx(max(2.0, mean * (1 - mean) / spread - 1))
