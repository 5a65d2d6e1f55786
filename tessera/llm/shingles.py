"""Hashed word shingles of texts, computed on whole Arrow columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed at a time; a longer text is hashed alone.
BYTES_AT_A_TIME = 4_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_bytes = np.arange(256, dtype=np.uint8)
IN_WORD = ~np.isin(_bytes, [9, 10, 11, 12, 13, 32])
#: Like IN_WORD, but ASCII punctuation separates words too.
IN_PLAIN_WORD = IN_WORD & ~((_bytes < 48) | ((_bytes > 57) & (_bytes < 65)) | ((_bytes > 90) & (_bytes < 97)) | ((_bytes > 122) & (_bytes < 128)))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint64) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, with A-Z in lower case, and where each text's words start and end among them.

    Words are runs of the bytes that ``in_word`` marks.  NULL texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = in_word[letters]
    first = np.ones(len(letters), bool)
    first[1:] = ~inside[:-1]
    first[ends[:-1][ends[:-1] < len(letters)]] = True
    starts = np.flatnonzero(first & inside)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # A word's hash is a polynomial in BASE over its letters; dividing by the power at its start makes it the same anywhere.
    powers = np.multiply.accumulate(np.full(len(letters), BASE))
    sums = np.add.reduceat(np.where(inside, LOWER[letters] * powers, np.uint64(0)), starts)
    shifts = np.multiply.accumulate(np.full(len(letters), BASE_INVERSE))[starts]
    return mixed(sums * shifts), np.searchsorted(starts, ends)


def joined_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on; the last positions hold fewer words."""
    found = words.copy()
    for k in range(1, min(length, len(words))):
        found[: len(words) - k] = mixed(found[: len(words) - k] * BASE + words[k:])
    return found


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's shingles start and end.

    A text with fewer words than ``length`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, ends = word_hashes(texts)
    grams = joined_hashes(words, length)
    sets = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= length:
            sets.append(np.unique(grams[start : end - length + 1]))
        elif end > start:
            sets.append(joined_hashes(words[start:end], end - start)[:1] + np.uint64(end - start))
        else:
            sets.append(words[:0])
    return np.concatenate(sets) if sets else words, np.cumsum([0, *map(len, sets)])


def in_parts(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each part have BYTES_AT_A_TIME bytes together, or are one text."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(text_column)])
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_A_TIME, "right")))
            yield batch.slice(start, stop - start)
            start = stop
