"""Licence notices are found with their family, also in unseen wording, and ordinary text is left alone."""

from __future__ import annotations

import re

from tessera.llm.licenses import NOTICES, STEP, STRETCH, license_notices, trained_classifier


def test_notices_of_the_table_are_found(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    # The licence lines of the table, told apart by plain words.
    names = {"apache": "Apache License", "gpl": "GNU General", "mit": "MIT License", "cc": r"under CC BY"}
    want = {(r.doc_id, k, f) for r in docs.collect() for k, line in enumerate(r.text.split("\n")) for f, name in names.items() if re.search(name, line)}
    found = {(r.doc_id, r.place, r.family) for r in license_notices(docs).collect()}
    assert len(want) > 10 and want <= found
    assert len(found - want) <= 0.02 * len(want)


def test_notices_in_long_lines_are_found(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = trained_classifier(docs)
    text = " ".join(r.text for r in docs.where("not regexp_like(lower(text), 'licen|rights|gpl|cc by')").orderBy("doc_id").limit(40).collect()).split()
    notices = {f: own for f, own in NOTICES.items() if f != "other"}
    assert len(text) > 3000 and max(len(n.split()) for own in notices.values() for n in own) <= STRETCH - STEP
    # Lines made up for the test: each notice after, between and before ordinary words.
    rows, want = [], set()
    for family, own in notices.items():
        for notice in own:
            for before, after in ((1000, 0), (500, 517), (0, 2000), (2999, 1)):
                want.add((len(rows), family))
                rows.append((len(rows), " ".join([*text[:before], notice, *text[:after]])))
    both = " ".join([*text[:300], NOTICES["mit"][0], NOTICES["apache"][0], *text[:300], NOTICES["gpl"][0]])
    want |= {(len(rows), f) for f in ("mit", "apache", "gpl")}
    rows += [(len(rows), both), (len(rows) + 1, " ".join(text[:3000]))]
    found = [(r.doc_id, r.family) for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()]
    assert sorted(found) == sorted(want)


def test_other_wordings_and_odd_rows(spark, sf01):
    model = trained_classifier(spark.read.parquet(f"{sf01}/documents.parquet"))
    rows = [
        (1, "In the house.\nthis file is released under the MIT license", "x"),
        (2, "This work is licensed under the Example Public License, version 7.", "x"),
        (None, "Licensed under the Apache License, Version 2.0.", None),
        (3, None, "x"),
        (4, "", "x"),
        (5, "the of and in " * 20_000, "x"),
        (6, "\n\n123", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string")
    found = {(r.doc_id, r.place, r.family) for r in license_notices(docs, model).collect()}
    assert found == {(1, 1, "mit"), (2, 0, "unknown"), (None, 0, "apache")}
    assert license_notices(docs.limit(0), model).collect() == []


def test_similar_families_are_told_apart_and_invented_ones_are_unknown(spark, sf01):
    classifier = trained_classifier(spark.read.parquet(f"{sf01}/documents.parquet"))
    # Notices in wordings that the library does not list, and licences made up for the test.
    want = {
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.": "agpl",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.": "gpl",
        "The code is released under the ISC License.": "isc",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at eclipse.org.": "epl",
        "Distributed under the Boost Software License, Version 1.0. See the accompanying file.": "boost",
        "The data is released under CC0 1.0.": "cc0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under the Walrus Public License, version 7.": "unknown",
        "Licensed under the Teapot Software License, version 1.1.": "unknown",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    assert sorted((r.doc_id, r.family) for r in license_notices(docs, classifier).collect()) == list(enumerate(want.values()))


def test_a_table_of_nothing_but_notices(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in license_notices(docs).collect()] == [(1, "mit")]
    assert license_notices(docs.limit(0)).collect() == []
