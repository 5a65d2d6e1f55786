"""Periodic runs: passages of a few words repeated over and over, found and collapsed to their first repetition.

A run with period q holds each of its words once in every q words, so at least
LEAST_TIMES times.  Words that occur less often in a text cannot belong to any
run and cut it into segments; within a segment, other words become rare and cut
it again, until nothing changes.  Ordinary prose leaves next to nothing.  What is
left is scanned lag by lag: a run with period q shows at the places 0, q, 2q, ...
of its segment as equal words in a row, which take few looks to check, and only
such places are followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import in_parts

#: A run repeats its period so often, and has so many words, at least.
LEAST_TIMES, LEAST_WORDS = 4, 6


def times(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def segments_of(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, stop) of the stretches that can hold runs.

    ``words`` are the words of several texts as numbers, ``ends`` where each text starts and ends.
    """
    at, segment = np.arange(len(words)), np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    while len(at):
        often = times(segment * (words.max() + 1) + words[at]) >= LEAST_TIMES
        sizes = np.bincount(segment)
        at, segment = at[often], segment[often]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, len(at)))
        whole = lengths == sizes[segment[starts]]
        for k in np.flatnonzero(whole & (lengths >= LEAST_WORDS)).tolist():
            yield int(at[starts[k]]), int(at[starts[k]] + lengths[k])
        again = np.repeat(~whole & (lengths >= LEAST_WORDS), lengths)
        at, segment = at[again], (np.cumsum(first) - 1)[again]


def equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many words at the start of ``left`` and ``right`` agree, looking at ever longer stretches."""
    done, step = 0, 64
    while done < len(left):
        unequal = left[done : done + step] != right[done : done + step]
        if unequal.any():
            return done + int(unequal.argmax())
        done, step = done + step, 2 * step
    return len(left)


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in one segment.

    Periods are tried in rising order.  ``reach`` tells for each word how far a
    period may go there before a known run stops explaining the repetition, so
    multiples of a run's period are passed over.
    """
    n, found, reach = len(words), [], np.zeros(len(words), np.int64)
    least = 1
    while least <= n // LEAST_TIMES:
        periods = np.arange(least, min(2 * least, n // LEAST_TIMES + 1))
        places = np.arange(-(-n // least)) * periods[:, None]
        looked = words[np.minimum(places, n - 1)]
        same = (looked[:, 1:] == looked[:, :-1]) & (places[:, 1:] < n)
        row, column = np.nonzero(same[:, :-2] & same[:, 1:-1] & same[:, 2:])
        period, start = periods[row], places[row, column]
        new = reach[start] < start + period
        for q, k in zip(period[new].tolist(), start[new].tolist()):
            if reach[k] >= k + q:
                continue
            right = k + equal_ahead(words[k : n - q], words[k + q :])
            left = k - equal_ahead(words[:k][::-1], words[q : k + q][::-1])
            length = right - left + q
            # A run holds three such places in a row; a place near its end was found by chance equality further on.
            if right > k + 2 * q and length >= max(LEAST_WORDS, LEAST_TIMES * q):
                found.append((left, length, q))
                reach[left : left + length] = np.maximum(reach[left : left + length], left + length - q)
        least *= 2
    return found


def runs_and_rest(texts: list[bytes]) -> Iterator[tuple[list[dict[str, int]], bytes]]:
    """For each text its runs and its words, joined by spaces, without the repetitions."""
    split = [t.split() for t in texts]
    ends = np.cumsum([0, *map(len, split)])
    codes = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, stop in segments_of(codes, ends):
        text = int(np.searchsorted(ends, start, "right")) - 1
        runs[text] += [(start - int(ends[text]) + at, length, period) for at, length, period in runs_in(codes[start:stop])]
    for words, own in zip(split, runs):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        yield [{"start": s, "length": n, "period": p} for s, n, p in sorted(own, key=lambda r: (r[0], r[2]))], b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of words with a smallest ``period``, at least four times as long as
    that and at least six words long, that cannot go on at either end.  ``runs``
    are ordered by start, then period; ``collapsed`` is the text without what
    follows the first repetition of a run, its words joined by single spaces.

    NULL and empty texts have no runs and collapse to an empty text.  Repeated
    rows and NULL ids give one result row each.  Other columns are not read.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1):
            runs, rest = zip(*runs_and_rest([t or b"" for t in part.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, pa.list_(run)), pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(find, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256): the longest run, and all in a size that is easy to compare."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    named = found.withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return named.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "length",
        "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
