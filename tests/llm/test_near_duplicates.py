"""Near-duplicate groups equal those of comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import tessera.llm.near_duplicates as near
from tessera.llm.near_duplicates import document_duplicates, near_duplicates


def plain_groups(texts: dict, length: int) -> dict:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    owners: dict = {}
    for k, s in sets.items():
        for gram in s:
            owners.setdefault(gram, []).append(k)
    for k, s in sets.items():
        for other in {o for gram in s for o in owners[gram] if o < k}:
            shared = len(s & sets[other])
            if 100 * shared >= 80 * (len(s) + len(sets[other]) - shared):
                a, b = sorted((find(k), find(other)))
                root[b] = a
    return {k: (len(sets[k]), find(k), find(k) == k) for k in texts}


def edited_copies() -> dict:
    rng, texts = random.Random(8), {}
    for _ in range(40):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([2, 6, 30, 200, 900]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 9)}"
            texts[len(texts) * 3 + 1] = " ".join(copy).title()
    return texts | {2: None, 5: "", 8: " \n", 11: "One", 14: "one", 17: "é", 20: "É"}


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    texts = edited_copies()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string")
    want = plain_groups(texts, 4)
    for size in (near.SHINGLES_AT_A_TIME, 3000):  # the second cuts clusters into blocks
        monkeypatch.setattr(near, "SHINGLES_AT_A_TIME", size)
        assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, length=4).collect()} == want


def test_groups_of_the_table_equal_comparing_all_pairs(spark, sf01):
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id: tuple(r)[1:] for r in document_duplicates(spark, sf01).collect()} == plain_groups(texts, 4)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (4, "A b c d e f"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicates(docs).collect())))
    assert got == sorted(map(str, [(1, 2, 1, True)] * 2 + [(None, 2, None, True), (None, 0, None, True), (4, 2, 1, False), (7, 0, 7, True)]))
    assert near_duplicates(docs.limit(0)).collect() == []
