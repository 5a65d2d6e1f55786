"""Exact cases for current files, splitting rules and both inverted indexes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import doc_id_from_name, postings_from_text, split_fields, split_lines, words

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def test_word_and_field_rules(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), ("a\x0bb",), ("\ta  b\t",)], "line STRING")
    got = [(r["w"], r["f"]) for r in df.select(words(F.col("line")).alias("w"), split_fields(F.col("line")).alias("f")).collect()]
    assert got == [
        (["a", "b"], ["", "a", "b"]),
        ([], [""]),
        ([], []),
        (["a\x0bb"], ["a", "b"]),
        (["a", "b"], ["", "a", "b"]),
    ]


def test_line_splitting(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd",), ("a\n",), ("",), ("\n",), ("a\n\nb",)], "body STRING")
    got = [r[0] for r in df.select(split_lines(F.col("body"))).collect()]
    assert got == [["a", "b", "c", "d"], ["a"], [], [""], ["a", "", "b"]]


def test_doc_ids_from_names(spark):
    df = spark.createDataFrame(
        [("file 1.txt",), ("v2_part03.txt",), ("notes.txt",), ("notes 00001234.txt",), ("v00_chapter000187.txt",),
         ("d99999999999999999999.txt",), ("x٣.txt",)],
        "name STRING",
    )
    assert [r[0] for r in df.select(doc_id_from_name(F.col("name"))).collect()] == [1, 203, None, 1234, 187, None, None]


@pytest.mark.parametrize("text", ["{1, x}", "{1,2}", "1, 2", "{ 1}", ""])
def test_a_malformed_postings_text_stops_the_query(spark, text):
    with pytest.raises(Exception, match="not a list of document ids"):
        spark.createDataFrame([(text,)], "t STRING").select(postings_from_text(F.col("t"))).collect()
