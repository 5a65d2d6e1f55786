"""Quality measures equal a plain count in Python; known good and bad texts end up on the right side."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tessera.llm.quality_rules import document_quality, quality_measures

SCRAPS = ["a", "b", "c", "d#", "é", "$%&", "\n", "\x0b", " ", "\xa0", "the", "of", "in", "\n\n", "x"]


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(SCRAPS[: rng.randint(1, 15)], k=rng.randint(0, 90))) for _ in range(400)] + ["", None, "w " * 30_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    found = quality_measures(docs, spark.createDataFrame([(1,)], "doc_id long")).collect()
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found}
    assert got == {k: plain_measures(t or "") for k, t in enumerate(texts)}
    assert quality_measures(docs.limit(0), docs.select("doc_id")).collect() == []


def test_labelled_documents_are_told_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in found if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.1 * len(bad)
