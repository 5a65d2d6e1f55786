"""Round trips through the readers and writers, on small files written by each test."""

from __future__ import annotations

import json
import os

import pytest

from tessera.sources.csv import csv_scan, csv_scan_inferred, csv_scan_typed


def write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_scan_keeps_text_and_doubled_quotes(spark, scratch_dir):
    # Made-up catalogue rows: a title with doubled quotes and a comma, and an empty field.
    write(
        os.path.join(scratch_dir, "movies.csv"),
        'movieId,title,genres\n1,"A ""B"", C",Drama\n2,Plain,\n 3 ,x,Comedy|Drama\n',
    )
    df = csv_scan(spark, scratch_dir)
    assert [f.dataType.simpleString() for f in df.schema] == ["string"] * 3
    rows = {r.movieId: (r.title, r.genres) for r in df.collect()}
    assert rows["1"] == ('A "B", C', "Drama")
    assert rows["2"] == ("Plain", None)
    assert rows[" 3 "] == ("x", "Comedy|Drama")


def test_csv_scan_inferred_and_typed(spark, scratch_dir):
    write(os.path.join(scratch_dir, "visits.csv"), "age,new_user,total_pages_visited\n25,1,4\n40,0,12\n")
    inferred = csv_scan_inferred(spark, scratch_dir)
    assert [f.dataType.simpleString() for f in inferred.schema] == ["int", "int", "int"]
    typed = csv_scan_typed(spark, scratch_dir, "total_pages_visited BIGINT, age INT, new_user INT")
    got = sorted((r.age, r.new_user, r.total_pages_visited) for r in typed.collect())
    assert got == [(25, 1, 4), (40, 0, 12)]
