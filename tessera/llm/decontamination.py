"""Benchmark decontamination: find copies of test items in training documents, edited ones included.

Smith-Waterman alignment of the words measures how much of an item a document
repeats.  Only documents that can reach the least score are aligned.  In such an
alignment, matched words must often follow each other with one edit between them
at most.  Those word pairs are an item's seeds.  Enough of them have to meet in
one stretch of the document that some must be among the item's rarer ones, so the
commonest are not looked up, and no copy is missed for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import BASE, IN_PLAIN_WORD, in_parts, mixed, word_hashes
from tessera.sources.tables import read_table

#: Test items that are looked for in one pass over the documents; more of them take more passes.
ITEMS_AT_A_TIME = 50_000
#: Share of an item's words that an alignment must match, less one word for every two edits.
LEAST_SCORE = 0.5
#: The same in words: a shorter match says nothing, even if it is half of a short item.
LEAST_WORDS = 4
FILTER_BITS = 22


def least_score(size: int) -> float:
    """The least alignment score, in words, that makes a copy of an item of ``size`` words."""
    return max(LEAST_SCORE * size, LEAST_WORDS)


class Items(NamedTuple):
    """Word hashes of test items, and their seeds: sorted, each with its item.

    A copy holds at least ``met`` of its item's seeds, at different places within ``reach`` words.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    filter: np.ndarray
    met: np.ndarray
    reach: np.ndarray


def pairs(words: np.ndarray, step: int) -> np.ndarray:
    """A hash of each word with the one ``step`` places on."""
    return mixed(words[:-step] * BASE + words[step:])


def prepared(ids: list[int], texts: list[str]) -> Items:
    """Choose each item's seeds.

    An alignment of score s has m matched words and at most 2(m - s) edits, so at
    most m - s of the m - 1 gaps between matches hold two edits or more, and s - 1
    gaps hold one at most.  Each of those begins at another word of the item.  If
    all but the ``left_out`` commonest beginnings are seeds, s - 1 - left_out are met.
    """
    words, ends = word_hashes(pa.array(texts, pa.string()), IN_PLAIN_WORD)
    split = [words[a:b] for a, b in zip(ends[:-1], ends[1:])]
    both = [(pairs(w, 1), pairs(w, 2)) for w in split]
    known, counts = np.unique(np.concatenate([words[:0], *(p for own in both for p in own)]), return_counts=True)
    met, reach, grams = np.ones(len(ids), np.int64), np.zeros(len(ids), np.int64), []
    for k, (near, apart) in enumerate(both):
        least = least_score(len(split[k]))
        if len(split[k]) < least:
            grams.append(words[:0])
            continue
        gaps = ceil(least - 1)
        left_out = gaps // 2
        met[k], reach[k] = gaps - left_out, int(3 * len(split[k]) - 2 * least)
        common = counts[np.searchsorted(known, near)]
        common[:-1] += counts[np.searchsorted(known, apart)]
        rare = np.sort(np.argsort(common, kind="stable")[: len(near) - left_out])
        grams.append(np.unique(np.concatenate([near[rare], apart[rare[rare < len(apart)]]])))
    seeds, owners = np.concatenate([words[:0], *grams]), np.repeat(np.arange(len(ids)), np.array([len(g) for g in grams], np.int64))
    order = np.argsort(seeds, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[seeds >> np.uint64(64 - FILTER_BITS)] = True
    return Items(np.array(ids, np.int64), split, seeds[order], owners[order], seen, met, reach)


def stretches(words: np.ndarray, ends: np.ndarray, known: Items) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, start, end): the words in which a document may repeat an item.

    ``words`` holds the documents' words one after another, ``ends`` where each document starts and ends.
    """
    found = []
    for step in (1, 2):
        grams = pairs(words, step)
        at = np.flatnonzero(known.filter[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(known.seeds, grams[at], side) for side in ("left", "right"))
        inside = (high > low) & (at + step < ends[np.searchsorted(ends, at, "right")])
        found.append(np.stack([at, low, high])[:, inside])
    hits = np.concatenate(found, axis=1)
    at, low, high = hits[:, np.argsort(hits[0], kind="stable")]
    cuts = np.searchsorted(at, ends)
    for doc in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[doc], cuts[doc + 1])
        sizes = high[own] - low[own]
        owners = known.owners[np.repeat(low[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        item, place = np.divmod(np.unique(owners * len(words) + np.repeat(at[own], sizes)), len(words))
        last = np.arange(len(item)) + known.met[item] - 1
        first = np.flatnonzero(last < len(item))
        last = last[first]
        enough = (item[last] == item[first]) & (place[last] - place[first] < known.reach[item[first]])
        first, last = first[enough], last[enough]
        items, begin = np.unique(item[first], return_index=True)
        for k, a, b in zip(items.tolist(), begin, [*begin[1:], len(first)]):
            start, end = place[first[a]] - known.reach[k], place[last[b - 1]] + known.reach[k] + 1
            yield doc, k, max(int(ends[doc]), int(start)), min(int(ends[doc + 1]), int(end))


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, and where it ends in ``words``: a word matched is worth 1, a word changed, added or left out -1/2."""
    steps = np.arange(len(words) + 1) / 2
    row, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - 0.5, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -0.5))
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def copies(docs: DataFrame, items) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of the documents that repeat enough of an item of ``items``, a broadcast ``Items``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Items = items.value
        for part in in_parts(batches, 1):
            words, ends = word_hashes(part.column(1), IN_PLAIN_WORD)
            rows = []
            for doc, item, start, stop in stretches(words, ends, known):
                whole, near = known.words[item], words[start:stop]
                best, end = alignment(whole, near)
                if best >= least_score(len(whole)):
                    length = alignment(whole[::-1], near[:end][::-1])[1]
                    last = start - int(ends[doc]) + end - 1
                    rows.append((part.column(0)[doc].as_py(), int(known.ids[item]), best / len(whole), last - length + 1, last))
            names = ["doc_id", "item_id", "score", "first_word", "last_word"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, score double, first_word long, last_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): each document that repeats a test item, with the best place.

    Words are compared in lower case and without ASCII punctuation; word places
    count from 0.  A copy scores LEAST_SCORE and LEAST_WORDS words at least.  Items
    of fewer words, or without text or id, match nothing; so do NULL and empty texts.  Repeated documents and items give
    repeated rows.  The test items, not the documents, pass through the driver,
    ITEMS_AT_A_TIME at a time.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_A_TIME))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(prepared([r.item_id for r in own], [r.text for r in own]))
        found.append(copies(docs.select(F.col("doc_id").cast("long"), "text"), known))
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, exactly or with edits."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return contaminated(docs, read_table(spark, tables_dir, "benchmark"))
