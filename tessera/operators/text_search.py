"""Ranked search: the documents that use a search's words often, its rarer words above all.

Documents are scored by BM25.  A common word stands in nearly every document, so
searches and documents with a word in common are far more than either.  They are
never written out: groups of searches meet blocks of documents in one task, and
only the best documents of the block leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.operators.text_index import word_documents_flat
from tessera.session import saved

#: How soon repeating a word stops adding to the score, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Scores are compared after rounding to this many digits.
DIGITS = 6
#: About as many searches, and weights of words in documents, meet in one task.
SEARCHES, WEIGHTS = 32_768, 1_000_000


def word_weights(current: DataFrame) -> DataFrame:
    """What each word adds to the score of each document that has it: ``word, doc_id, weight``."""
    counts = saved(word_documents_flat(current), "search-counts")
    lengths = counts.groupBy("doc_id").agg(F.sum("occurrences").alias("length"))
    documents, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    brake = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + brake)
    return counts.join(lengths, "doc_id").join(spread, "word").select("word", "doc_id", weight.alias("weight"))


def _best(searches: pd.DataFrame, weights: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of these documents for each search; ties go to the smaller ``doc_id``."""
    weights = weights.sort_values("term")
    documents, place = np.unique(weights["doc_id"].to_numpy(), return_inverse=True)
    terms, start = np.unique(weights["term"].to_numpy(), return_index=True)
    within = dict(zip(terms, zip(np.split(place, start[1:]), np.split(weights["weight"].to_numpy(), start[1:]))))
    listed = []
    for asked in searches["terms"]:
        total = np.zeros(len(documents))
        for where, weight in (within[term] for term in asked if term in within):
            total[where] += weight
        found = np.flatnonzero(total)
        scores = np.round(total[found], DIGITS)
        if len(found) > k:
            enough = scores >= np.partition(scores, -k)[-k]
            found, scores = found[enough], scores[enough]
        order = np.argsort(-scores, kind="stable")[:k]
        listed.append((found[order], scores[order]))
    places, scores = map(np.concatenate, zip(*listed))
    return pd.DataFrame({"id": np.repeat(searches["id"].to_numpy(), [len(x) for x, _ in listed]), "doc_id": documents[places], "score": scores})


def search_documents(current: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text in ``searches.search``: ``search, position, doc_id, score``.

    Order and repeats of a search's words don't matter; ties go to the smaller
    ``doc_id``.  A search whose words are in no document has no row.
    """
    texts = saved(searches.select("search").distinct().withColumn("id", F.monotonically_increasing_id()), "searches")
    asked = texts.select("id", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    terms = saved(asked.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "search-terms")
    weights = saved(word_weights(current).join(terms, "word").select("term", "doc_id", "weight"), "search-weights")
    numbers = saved(asked.join(terms, "word").groupBy("id").agg(F.sort_array(F.collect_list("term")).alias("terms")), "search-numbers")

    groups, blocks = numbers.count() // SEARCHES + 1, weights.count() // WEIGHTS + 1
    every_group, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, blocks))
    some = numbers.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), every_block.alias("block"))
    dealt = weights.select("*", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), every_group.alias("group"))

    def meet(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        return _best(mine, theirs, k) if len(mine) and len(theirs) else pd.DataFrame({"id": [], "doc_id": [], "score": []})

    scores = some.groupBy("group", "block").cogroup(dealt.groupBy("group", "block")).applyInPandas(meet, "id LONG, doc_id LONG, score DOUBLE")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "doc_id")
    listed = scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return listed.join(texts, "id").select("search", "position", "doc_id", "score")
