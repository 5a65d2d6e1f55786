"""Classes of vectors by their nearest neighbours.

Vectors are compared block by block: each task gets one block of vectors to
classify and one of known vectors, and keeps the nearest few of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, about.
BLOCK = 4096

_FOUND = "vec_id BIGINT, other_id BIGINT, distance DOUBLE, other_label INT"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, label`` of the rows whose embedding has numbers only, and at least one."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & usable).select("vec_id", entries.alias("embedding"), "label")


def _nearest(k: int):
    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(known):
            mine, others = np.stack(asked["embedding"]), np.stack(known["embedding"])
            ids, labels = known["vec_id"].to_numpy(), known["label"].to_numpy()
            lengths, own = (others**2).sum(axis=1), (mine**2).sum(axis=1)
            # A matrix product finds the candidates; its rounding error is far below the slack.
            rough = lengths - 2 * mine @ others.T
            slack = 1e-9 * (own + lengths.max())
            last = np.partition(rough, min(k, len(known)) - 1, axis=1)[:, min(k, len(known)) - 1]
            for i, vec_id in enumerate(asked["vec_id"]):
                near = np.flatnonzero(~(rough[i] > last[i] + slack[i]))
                distance = ((others[near] - mine[i]) ** 2).sum(axis=1)
                first = np.lexsort((ids[near], distance))[:k]
                found += zip([vec_id] * k, ids[near][first], distance[first], labels[near][first])
        return pd.DataFrame(found, columns=["vec_id", "other_id", "distance", "other_label"])

    return search


def _in_blocks(vectors: DataFrame, own: str, other: str, blocks: dict[str, int]) -> DataFrame:
    """Each vector with its block, once for every block of the other side."""
    block: Column = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")
    return vectors.select("*", F.size("embedding").alias("size"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other))


def classify_by_neighbors(asked: DataFrame, known: DataFrame, k: int = 5) -> DataFrame:
    """The commonest label among the ``k`` nearest ``known`` vectors of each ``asked`` one: ``vec_id, label, predicted``.

    Both come from :func:`usable_vectors`.  Distances are Euclidean, between
    vectors of equal size; ties go to the smaller ``vec_id``.  Of labels equally
    common, the one met first wins.  ``predicted`` is NULL if nothing compares.
    """
    blocks = {"asked_block": asked.count() // BLOCK + 1, "known_block": known.count() // BLOCK + 1}
    pair = ["size", "asked_block", "known_block"]
    mine = _in_blocks(asked.drop("label"), "asked_block", "known_block", blocks).groupBy(*pair)
    others = _in_blocks(known, "known_block", "asked_block", blocks).groupBy(*pair)
    found = mine.cogroup(others).applyInPandas(_nearest(k), _FOUND)
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "other_id"))
    votes = found.withColumn("place", place).where(F.col("place") <= k).groupBy("vec_id", "other_label").agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("first"))
    winners = votes.groupBy("vec_id").agg(F.max_by("other_label", F.struct("votes", -F.col("first"))).alias("predicted"))
    return asked.select("vec_id", "label").join(winners, "vec_id", "left")
