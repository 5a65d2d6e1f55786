"""Neighbour classes equal a plain search, whatever the blocks, with copies, ties and odd vectors."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.operators import neighbors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def _plain(asked, known, k):
    predicted = {}
    for vec_id, vector, _ in asked:
        near = sorted((sum((a - b) ** 2 for a, b in zip(vector, other)), i, label) for i, other, label in known if len(other) == len(vector))[:k]
        labels = [label for *_, label in near]
        predicted[vec_id] = max(labels, key=lambda x: (Counter(labels)[x], -labels.index(x))) if labels else None
    return predicted


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(neighbors, "BLOCK", block)
    rng = random.Random(3)
    # Small whole numbers make many ties; a third of the vectors are the same one.
    vectors = [(i, [1.0, 1.0] if i % 3 == 0 else [float(rng.randrange(5)) for _ in range(2 + i % 2)], rng.randrange(3)) for i in range(90)]
    asked, known = vectors[:30] + [(100, [1.0] * 5, 1)], vectors[30:]
    found = neighbors.classify_by_neighbors(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(known, SCHEMA)).collect()
    assert {r.vec_id: r.predicted for r in found} == _plain(asked, known, 5)
    assert {r.vec_id: r.label for r in found} == {i: label for i, _, label in asked}


def test_unusable_vectors_and_no_known_ones(spark):
    rows = [(1, [1.0, 2.0], None), (2, [], 1), (3, None, 1), (4, [1.0, None], 1), (5, [float("nan")], 1), (6, [float("-inf")], 1)]
    usable = neighbors.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in neighbors.classify_by_neighbors(usable, usable.limit(0)).collect()] == [(1, None, None)]
