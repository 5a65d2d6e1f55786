"""Exact and edited copies of test items are found at their place, and other texts are left alone."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import tessera.llm.decontamination as dec
from tessera.llm.decontamination import alignment, contaminated


def plain_alignment(item: list, words: list) -> float:
    rows = [[0.0] * (len(words) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(words):
            rows[i + 1][j + 1] = max(0, rows[i][j] + (1 if a == b else -0.5), rows[i][j + 1] - 0.5, rows[i + 1][j] - 0.5)
    return max(map(max, rows))


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(6)
    for _ in range(300):
        item, words = ([rng.randint(0, 5) for _ in range(rng.randint(1, 14))] for _ in range(2))
        assert alignment(np.array(item), np.array(words))[0] == plain_alignment(item, words)


def test_copies_are_found_and_others_are_not(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 5)))
    items = {k: [word() for _ in range(rng.randint(15, 60))] for k in range(30)}
    docs, want = [], set()
    for k in range(300):
        filler = [word() for _ in range(rng.randint(0, 400))]
        if k % 3 == 0:
            item = list(items[k % 30])
            for _ in range(len(item) // 10 * (k % 2)):
                item[rng.randrange(len(item))] = word()
            at = rng.randint(0, len(filler))
            filler[at:at] = [w.upper() + "," for w in item]
            want.add((k, k % 30, at))
        docs.append((k, " ".join(filler), "x"))
    docs = spark.createDataFrame(docs, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    for size in (dec.ITEMS_AT_A_TIME, 11):
        monkeypatch.setattr(dec, "ITEMS_AT_A_TIME", size)
        found = contaminated(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {w[:2] for w in want}
    places = {r.doc_id: r.first_word for r in found}
    assert all(places[k] == at for k, _, at in want if k % 2 == 0)


def test_heavily_edited_copies_are_found_beside_exact_ones(spark):
    # Items and edits are made up for the test.
    items = {k: [f"item{k}word{j}" for j in range(40)] for k in range(4)}
    edits = {
        "every fifth word changed": lambda j, w: "new" if j % 5 == 4 else w,
        "every fourth word changed": lambda j, w: "new" if j % 4 == 3 else w,
        "every third word changed": lambda j, w: "new" if j % 3 == 2 else w,
        "a word put after each": lambda j, w: f"{w} new",
    }
    copies = [(f"{k} {name}", " ".join(edit(j, w) for j, w in enumerate(words))) for k, words in items.items() for name, edit in edits.items()]
    texts = [text for _, text in copies] + [" ".join(words) for words in items.values()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {r.doc_id for r in contaminated(docs, benchmark).collect()}
    assert [name for k, (name, _) in enumerate(copies) if k not in found] == []
    assert len(found) == len(texts)


def test_no_copy_that_the_alignment_accepts_is_passed_over():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 30))) for _ in range(20)]
    known = dec.prepared(list(range(20)), texts)
    accepted = 0
    for _ in range(1000):
        words = [w for w in rng.choice(texts).split() for w in rng.choice([[w], [w], [w, "new"], ["new"], []])]
        words, ends = dec.word_hashes(pa.array(["", " ".join(rng.choices("abcxyz", k=9) + words), None]), dec.IN_PLAIN_WORD)
        near = {item: words[start:end] for _, item, start, end in dec.stretches(words, ends, known)}
        for item, whole in enumerate(known.words):
            best = alignment(whole, words)[0]
            if best >= dec.least_score(len(whole)):
                accepted += 1
                assert alignment(whole, near[item])[0] == best
    assert accepted > 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "one two three four five"), (2, ""), (3, "x " * 50_000 + "One two three four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five."), (None, "x"), (2, None), (3, "x x"), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.score) for r in contaminated(docs, benchmark).collect()} == {(None, 1, 1.0), (3, 1, 1.0)}
    assert contaminated(docs.limit(0), benchmark).collect() == []
    assert contaminated(docs, benchmark.limit(0)).collect() == []
