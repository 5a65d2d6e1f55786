"""Held-out accuracy of the toxicity scores, and disguised words."""

from __future__ import annotations

from tessera.llm.toxicity import EXCEPTIONS, Lexicon, density, document_toxicity, folded, learned_lexicon, toxicity


def test_held_out_labels_are_predicted(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    alarms = [r.predicted for r in rows if r.toxic == 0]
    assert len(caught) > 50 and sum(caught) >= 0.85 * len(caught)
    assert sum(alarms) <= 0.01 * len(alarms)


def test_disguised_words_count_and_exceptions_do_not():
    terms = (("idiot", 3.0), ("trash", 3.0))
    assert folded("An ІD1ÓT!") == " an idiot "
    assert density("you id1ot", terms) == density("you іdíot###", terms) > 0
    # Full-width and mathematical letters, and invisible signs within the word.
    for disguise in ("ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "𝓲𝓭𝓲𝓸𝓽", "id\u200biot", "i\u00addi\ufeffot", "ｉＤ𝟏\u2060ót", "i\u0336d\u0336iot"):
        assert density("you " + disguise, terms) == density("you idiot", terms), disguise
    assert density("the " + EXCEPTIONS[-2], terms) == 0 < density("the trash", terms)
    assert density("idiot " + "word " * 99, terms) < density("idiot word", terms)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "idiot", "x"), (1, "idiot", "x"), (None, None, None), (2, "", "x"), (3, "a " * 50_000, "x")], "doc_id long, text string, density string")
    scores = toxicity(docs, Lexicon({"idiot": 3.0}, -3.0, 2.0)).collect()
    assert len(scores) == 5 and {r.score > 0.5 for r in scores if r.doc_id == 1} == {True}
    assert len({r.score for r in scores if r.doc_id != 1}) == 1
    nothing = learned_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity(docs, nothing).collect()} == {0.0}
