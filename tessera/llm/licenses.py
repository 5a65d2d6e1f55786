"""Licence notices: a trained classifier reads every paragraph, and known notices confirm its answer.

Paragraphs are read in overlapping stretches, so a notice stands out in a long one
too.  A stretch's words and word pairs feed a multinomial logistic regression over
the licence families, "other" notices and ordinary text.  It learns from the
notices below, alone and after stretches of the corpus.  As most stretches are
plainly ordinary text, a plainer regression on single words reads them all first
and passes on whatever is doubtful.  Of a stretch that reads
like a notice, each family is reported of which it holds most of a notice; if there
is none, the notice is unknown.
"""

from __future__ import annotations

from math import isfinite
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.session import saved
from tessera.sources.tables import read_table

#: Usual notices of each family.  "other" stands for licences outside the list.
NOTICES = {
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the AGPL, version 3.0.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License. You may obtain a copy of the License at apache.org.",
        "This project is available under the Apache 2.0 license.",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Boost Software License.",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    "cc": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution International License.",
    ),
    "cc0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal dedication.",
    ),
    "epl": (
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 1.0.",
        "Licensed under the EPL, version 2.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL, version 2 or later.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "isc": (
        "Released under the ISC License.",
        "Licensed under the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the LGPL, version 3 or later.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
        "Licensed under the MPL, version 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
    "other": (
        "All rights reserved. No part may be reproduced without permission.",
        "Licensed under the terms of the agreement.",
        "Released under a proprietary license.",
        "This work is licensed under the following license.",
        "Use is subject to license terms.",
        "Distributed under the terms of the software license, version 5.",
        "Licensed under the public license of the publisher, version 1.2.",
    ),
}
#: Words and word pairs of which a notice of each family holds one; much else is the same in several families.
NAMES = {
    "agpl": ("gnu affero", "agpl"),
    "apache": ("apache license", "apache 2"),
    "boost": ("boost software",),
    "bsd": ("bsd license", "bsd 3", "bsd 2", "binary forms"),
    "cc": ("cc by", "commons attribution"),
    "cc0": ("cc0",),
    "epl": ("eclipse public", "epl"),
    "gpl": ("gnu general", "gpl"),
    "isc": ("isc license", "distribute this"),
    "lgpl": ("gnu lesser", "gnu library", "lgpl"),
    "mit": ("mit license", "person obtaining"),
    "mpl": ("mozilla public", "mpl"),
    "unlicense": ("unencumbered software", "unlicense"),
}
FAMILIES = ["text", *NOTICES]
#: Words that are read together, and how far apart two stretches begin.  What they share is longer than any notice above.
STRETCH, STEP = 60, 30
#: Documents whose paragraphs the classifier learns ordinary text from at most: those whose ids have the lowest hashes.
MOST_SAMPLED = 400
FEATURES = 1 << 14
#: Share of a notice's words, weighing them equally, that a stretch must hold to confirm its family.
LEAST_SHARED = 0.8
#: How far below the least notice of the sample the first reading still passes stretches on, in log odds.
DOUBT = 2.0
#: The classifier's log odds of a notice from which a stretch is held against the known ones.
LEAST_ODDS = -3.0
#: Calibrated chance of being a notice from which a stretch that none of them confirms is an unknown one.
LEAST_UNKNOWN = 0.5


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def terms_of(words: Column) -> Column:
    """The words and word pairs of a text's words."""
    return bind(words, lambda w: F.concat(w, F.transform(F.slice(w, 2, F.size(w)), lambda b, k: F.concat_ws(" ", w[k], b))))


def with_terms(stretches: DataFrame) -> DataFrame:
    return stretches.withColumn("terms", terms_of(F.col("words")))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """(doc_id, place, paragraph): the lines that hold a letter, counted from 0 with all lines."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "paragraph"))
    return lines.where(F.regexp_like("paragraph", F.lit(r"\p{L}")))


def stretches_of(paragraphs: DataFrame) -> DataFrame:
    """The paragraphs' columns but for the text, with ``start`` and ``words`` of each stretch; together they hold every word."""

    def cut(words: Column) -> Column:
        last = F.greatest(F.ceil(F.size(words) / STEP).cast("int") - 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct((k * STEP).alias("start"), F.slice(words, k * STEP + 1, F.lit(STRETCH)).alias("words")))

    return paragraphs.select(*(c for c in paragraphs.columns if c != "paragraph"), F.inline(bind(words_of(F.col("paragraph")), cut)))


def bucket(word: Column) -> Column:
    """Where the first reading counts a word."""
    return F.pmod(F.hash(word), F.lit(FEATURES))


class FirstReading(NamedTuple):
    """The log odds of a notice by bucket, as numbers joined by spaces, and the least sum that is worth a second reading."""

    weights: str
    least: float

    def doubtful(self, words: Column) -> Column:
        weights = F.split(F.lit(self.weights), " ").cast("array<double>")
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.get(weights, bucket(w))) >= self.least


def trained_first_reading(sample: DataFrame) -> FirstReading:
    """Learn from ``sample`` (label, words) to tell notices, whose label is above 0, from text; without text, all is doubtful."""
    counts = CountVectorizerModel.from_vocabulary([str(b) for b in range(FEATURES)], inputCol="buckets", outputCol="features")
    rows = counts.transform(sample.select((F.col("label") > 0).cast("double").alias("label"), F.transform("words", lambda w: bucket(w).cast("string")).alias("buckets")))
    fitted = LogisticRegression(regParam=0.001, maxIter=20, standardization=False).fit(rows)
    least = fitted.transform(rows.where("label = 1")).agg(F.min(vector_to_array("rawPrediction")[1])).first()[0]
    least = least - fitted.intercept - DOUBT if isfinite(fitted.intercept) else float("-inf")
    return FirstReading(" ".join(f"{w:.5f}" for w in fitted.coefficients), least)


class Classifier(NamedTuple):
    """``model`` gives each stretch the probabilities of FAMILIES; the calibrated chance of a notice is the logistic of ``base`` + ``slope`` * its log odds.

    It is meant for the stretches that ``first`` finds doubtful.
    """

    first: FirstReading
    model: PipelineModel
    base: float
    slope: float

    def chance(self, odds: Column) -> Column:
        return 1 / (1 + F.exp(-(F.lit(self.base) + F.lit(self.slope) * odds)))


def log_odds() -> Column:
    """Of being any notice rather than ordinary text, by the classifier's raw scores."""

    def odds(scores: Column) -> Column:
        return F.log(sum(F.exp(scores[k] - scores[0]) for k in range(1, len(FAMILIES))))

    return bind(vector_to_array("rawPrediction"), odds)


def trained_classifier(docs: DataFrame) -> Classifier:
    """Learn from the notices, alone and after a corpus stretch, and from the stretches of a bounded sample of documents.

    A quarter of these is held out from the classifier and calibrates its
    chances: among stretches with a calibrated chance of x, a share of x are notices.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_SAMPLED)
    sampled = stretches_of(paragraphs_of(docs.join(F.broadcast(ids), "doc_id")))
    cues = F.regexp_like(F.array_join("words", " "), F.lit(r"licen[cs]e|copyright|rights|gpl|\bcc by"))
    text = sampled.where(~cues).select("words").distinct().orderBy(F.xxhash64("words")).limit(10 * MOST_SAMPLED)
    notices = spark.createDataFrame([(float(FAMILIES.index(f)), n) for f, own in NOTICES.items() for n in own], "label double, notice string").select("label", words_of(F.col("notice")).alias("notice"))
    # Notices stand after any number of ordinary words, as in lines of any length.
    before = F.slice("words", F.lit(1), F.pmod(F.xxhash64("words", "notice"), F.lit(STRETCH)).cast("int"))
    inside = notices.crossJoin(F.broadcast(text.limit(100))).select("label", F.concat(before, "notice").alias("words"))
    rows = text.select(F.lit(0.0).alias("label"), "words").union(inside).union(notices.select("label", "notice"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    # The sample is small and read again in every step of the fit, so one task is quickest.
    counted = saved(hashing.transform(with_terms(rows)).select("label", "words", "features", (F.pmod(F.xxhash64("words"), F.lit(4)) == 0).alias("held_out")).coalesce(1), "licence-sample")
    fitted = LogisticRegression(family="multinomial", regParam=0.0005, maxIter=60).fit(counted.where("not held_out"))
    scored = fitted.transform(counted.where("held_out")).select((F.col("label") > 0).cast("double").alias("label"), array_to_vector(F.array(log_odds())).alias("features"))
    scale = LogisticRegression(regParam=0.01).fit(scored)
    return Classifier(trained_first_reading(counted), PipelineModel([hashing, fitted]), scale.intercept, float(scale.coefficients[0]))


def shared_with(family: str) -> Column:
    """The largest share of any of the family's notices whose words and pairs the stretch holds; 0 without one of its names."""
    notices = [terms_of(words_of(F.lit(n))) for n in NOTICES[family]]
    share = F.greatest(*(F.size(F.array_intersect("terms", n)) / F.size(F.array_distinct(n)) for n in notices))
    return F.when(F.arrays_overlap("terms", F.array(*map(F.lit, NAMES[family]))), share).otherwise(0.0) if family in NAMES else share


def license_notices(docs: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """(doc_id, place, family, probability, shared): the licence families of which the paragraphs of ``docs`` hold a notice.

    ``family`` is a key of NOTICES, or "unknown" for a notice that no known one
    confirms and whose calibrated ``probability`` of being a notice at all is at
    least one half, unless a known one stands in the words around it.  A paragraph
    has one row for each of its families.  ``shared`` is the share of the closest
    notice, like ``probability`` of the best stretch.
    Texts that are NULL, empty or without letters have none.  Repeated rows give
    repeated results.  Other columns are not read.
    """
    classifier = classifier or trained_classifier(docs)
    # The number tells paragraphs apart whose documents share an id.
    numbered = paragraphs_of(docs).withColumn("paragraph_number", F.monotonically_increasing_id())
    doubtful = stretches_of(numbered).where(classifier.first.doubtful(F.col("words")))
    scored = classifier.model.transform(with_terms(doubtful))
    shares = F.array(*(F.struct(F.lit(f).alias("family"), shared_with(f).alias("shared")) for f in NOTICES))

    def likely(odds: Column) -> Column:
        """One row if the stretch may be a notice, so that the classifier runs once for each stretch."""
        return F.when(odds >= LEAST_ODDS, F.array(F.struct("paragraph_number", "doc_id", "place", "start", classifier.chance(odds).alias("probability"), shares.alias("shares"))))

    found = scored.select(F.inline(bind(log_odds(), likely)))
    known = found.withColumn("known", F.filter("shares", lambda s: (s.shared >= LEAST_SHARED) & (s.family != "other")))
    # A stretch that cuts a known notice reads like an unknown one; its neighbour holds the whole notice.
    around = Window.partitionBy("paragraph_number").orderBy("start").rangeBetween(-STEP, STEP)
    unknown = F.array(F.struct(F.lit("unknown").alias("family"), F.array_max(F.transform("shares", lambda s: s.shared)).alias("shared")))
    named = known.withColumn("near", F.max(F.size("known")).over(around)).withColumn("answers", F.when(F.col("near") > 0, F.col("known")).when(F.col("probability") >= LEAST_UNKNOWN, unknown))
    answers = named.select("paragraph_number", "doc_id", "place", "probability", F.inline("answers"))
    best = answers.groupBy("paragraph_number", "doc_id", "place", "family").agg(F.max("probability").alias("probability"), F.max("shared").alias("shared"))
    return best.select("doc_id", "place", "family", "probability", "shared")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_notices(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
