"""The pipeline's stages take effect, keep clean documents and hand on the columns of the documents."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_on_the_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    counts, columns = [docs.count()], docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] * 0.7 < counts[3] == counts[4] < counts[2] < counts[1] < counts[0]
    texts = [r.text for r in docs.collect()]
    assert not any(item in text for item in benchmark for text in texts)
    encoded = pipeline.STAGES[-1][1](spark, docs, sf01)
    assert encoded.where("size(ids) > 0").count() == counts[4]


def test_odd_rows_pass_through_all_stages(spark, sf001):
    text = " ".join(f"word{k} of" for k in range(40))
    rows = [(1, text, None, None, 5), (1, text, None, None, 5), (None, text, "en", None, None), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert sorted((r.doc_id or 0) for r in docs.collect()) == [0, 1]


def test_texts_that_share_an_id_are_judged_apart(spark, sf001):
    one, two = (" ".join(f"{letter}{k} of" for k in range(60)) for letter in "wz")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 200").first().text
    rows = [(1, one), (2, one), (2, two), (3, two + " more"), (4, "plain words"), (4, item)]
    docs = spark.createDataFrame([(*r, None, None, 5) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(pipeline.STAGES)
    kept = stages["near duplicates"](spark, docs, sf001)
    assert sorted(r.text[0] for r in kept.where("doc_id < 4").collect()) == ["w", "z"]
    assert [r.text for r in stages["benchmark decontamination"](spark, kept, sf001).where("doc_id = 4").collect()] == ["plain words"]
