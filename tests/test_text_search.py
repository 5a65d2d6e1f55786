"""Ranked search lists the same documents as scoring every document for every search."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tessera.operators import text_search


def _plain_search(documents: dict[int, str], searches: list[str], k: int) -> dict[tuple, tuple]:
    counts = {d: Counter(text.split()) for d, text in documents.items() if text.split()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    df = Counter(w for c in counts.values() for w in c)
    listed = {}
    for search in searches:
        scores = {}
        for d, c in counts.items():
            shared = [w for w in set(search.split()) if w in c]
            if shared:
                brake = 1.2 * (0.25 + 0.75 * c.total() / mean)
                scores[d] = round(sum(math.log(1 + (len(counts) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w] / (c[w] + brake) for w in shared), 6)
        for place, d in enumerate(sorted(scores, key=lambda d: (-scores[d], d))[:k], 1):
            listed[search, place] = (d, scores[d])
    return listed


def test_no_more_than_the_best_leave_a_block():
    copies = pd.DataFrame({"term": [1] * 500 + [2], "doc_id": [*range(500, 0, -1), 7], "weight": [0.5] * 501})
    searches = pd.DataFrame({"id": [10, 11, 12], "terms": [np.array([1, 2]), np.array([1]), np.array([3])]})
    found = text_search._best(searches, copies, 3)
    assert list(found.itertuples(index=False, name=None)) == [(10, 7, 1.0), (10, 1, 0.5), (10, 2, 0.5), (11, 1, 0.5), (11, 2, 0.5), (11, 3, 0.5)]
