"""Encoding and decoding with a word-level BPE vocabulary: propose, check, and merge only what fails.

Every new word is first cut greedily into the longest vocabulary entries.  Such
a proposal is the true encoding exactly when every entry encodes to itself and
every two neighbours stay apart when the two are encoded together: the first
merge that crosses a border would involve only the two entries beside it.  The
checks of all neighbours in a batch run together, as array operations.  Only
words with a failing pair go through exact merging.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tokenizer_files import WHITE, byte_letters, read_definition
from tessera.sources.tables import read_table

#: Words whose encodings a worker remembers; it starts afresh beyond that, so its memory is bounded.
MEMO_WORDS = 600_000
#: Texts encoded at a time, so that a batch of long texts stays small.
TEXTS_AT_A_TIME = 200
WORD_END = "</w>"
#: Stands for the word end while entries are looked up; no letter of a byte is written like this.
END = "\n"
SPACED = re.compile(f"[^{WHITE}]+")


class WordEncoder:
    """Encodes texts as the tokenizers library does with the same definition."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        if model["end_of_word_suffix"] != WORD_END or settings["decoder"] is not None:
            raise ValueError(f"only BPE vocabularies with the word end {WORD_END} and no decoder are supported")
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.units = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE))
        self.marks = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.mark_split = re.compile(f"({'|'.join(map(re.escape, self.marks))})")
        self.ids = dict(model["vocab"])
        self.names = {i: t for t, i in (self.ids | self.marks).items()}
        self.rank = {tuple(m): k for k, m in enumerate(model["merges"])}
        self.letters = byte_letters()
        self.library = Tokenizer.from_str(definition)
        #: Finds the longest entries from left to right; END stands for the word end.
        self.entries = ahocorasick.Automaton()
        for entry, i in self.ids.items():
            text = entry.replace(WORD_END, END)
            self.entries.add_word(text, (i << 16) + len(text))
        self.entries.make_automaton()
        size = max(self.names) + 1
        self.ends = [self.names.get(i, "").endswith(WORD_END) for i in range(size)]
        merges = np.array([[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in self.rank])
        #: For each entry the rank of the merge that makes it (-1 for letters), and the two entries that it is made of.
        self.made, self.head, self.tail = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made[merges[:, 2]], self.head[merges[:, 2]], self.tail[merges[:, 2]] = np.arange(len(merges)), merges[:, 0], merges[:, 1]
        pairs = merges[:, 0] * size + merges[:, 1]
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        #: Whether each entry's text encodes to just this entry.
        self.whole = self.made < 0
        alone = self.stay_apart(merges[:, 0], merges[:, 1], np.arange(len(merges)))
        for (left, right, entry), good in zip(merges.tolist(), alone.tolist()):
            self.whole[entry] = good and self.whole[left] and self.whole[right]
        #: For each word seen its ids, as the bytes of 32-bit integers, and the text that they decode to.
        self.word_ids: dict[str, bytes] = {}
        self.word_texts: dict[str, str] = {}

    def symbols(self, entry: str) -> list[str]:
        """The entry's single letters, the last one with the word end if the entry has it."""
        if entry.endswith(WORD_END):
            letters = entry[: -len(WORD_END)]
            return [*letters[:-1], letters[-1] + WORD_END]
        return list(entry)

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact BPE: the best-ranked neighbours merge first, from the left."""
        symbols, rank, none = list(symbols), self.rank.get, len(self.rank)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), none)
        return [self.ids[s] for s in symbols]

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest vocabulary entries of each word from left to right, the word of each entry, and which words they cover to the end."""
        text = END.join(words) + END
        found = np.fromiter(chain.from_iterable(self.entries.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(x) + 1 for x in words])
        owner = np.searchsorted(ends, found[:, 0], "right")
        covered = np.bincount(owner, found[:, 1] & 0xFFFF, len(words)) == np.diff(ends, prepend=0)
        return found[:, 1] >> 16, owner, covered

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each two entries whether no merge ranked below ``before`` joins what stands at the border of their texts.

        Both entries are taken apart again, the later merge first, and at each
        step the two parts at the border must not have a merge that would have
        come sooner.
        """
        apart, at = np.ones(len(left), bool), np.arange(len(left))
        while len(at):
            pair = left * len(self.made) + right
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joins = (self.pairs[place] == pair) & (self.by_pair[place] < before)
            apart[at[joins]] = False
            on = ~joins & (np.maximum(self.made[left], self.made[right]) >= 0)
            at, left, right = at[on], left[on], right[on]
            # Of equal merges the left one comes first, so the right one is undone first, and the border's own merge would precede it.
            undo_right = self.made[right] >= self.made[left]
            before = np.where(undo_right, self.made[right] + 1, self.made[left])
            left, right = np.where(undo_right, left, self.tail[left]), np.where(undo_right, self.head[right], right)
        return apart

    def encode_units(self, units: list[str]) -> dict[str, tuple[bytes, str]]:
        """For distinct words, already split and in lower case, their ids and the text that these decode to."""
        if not units:
            return {}
        letters = [u.encode().decode("latin-1").translate(self.letters) for u in units]
        ids, owner, good = self.propose(letters)
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        apart = self.stay_apart(ids[beside], ids[beside + 1], np.full(len(beside), len(self.rank)))
        good[owner[beside[~apart]]] = False
        good[owner[~self.whole[ids]]] = False
        merged = dict(zip(np.flatnonzero(~good).tolist(), self.merge_all([(units[k], letters[k]) for k in np.flatnonzero(~good).tolist()])))
        names, stored = list(map(self.names.__getitem__, ids.tolist())), ids.astype(np.int32).tobytes()
        starts = np.searchsorted(owner, np.arange(len(units) + 1)).tolist()
        found = {}
        for k, unit in enumerate(units):
            exact = merged.get(k)
            if exact is None:
                found[unit] = stored[4 * starts[k] : 4 * starts[k + 1]], " ".join(names[starts[k] : starts[k + 1]])
            else:
                found[unit] = np.array(exact, np.int32).tobytes(), self.decode(exact)
        return found

    def merge_all(self, words: list[tuple[str, str]]) -> list[list[int]]:
        """Exact BPE of (word, its letters).  The library merges them together, and the word ends tell them apart again.

        Words that normalising would change once more are merged here.
        """
        steady = [w.isascii() or self.normalised(w) == w for w, _ in words]
        found = [[] if s else self.merge(self.symbols(x + WORD_END)) for s, (_, x) in zip(steady, words)]
        plain = (f for f, s in zip(found, steady) if s)
        ids = self.library.encode_batch_fast([" ".join(w for s, (w, _) in zip(steady, words) if s)], add_special_tokens=False)[0].ids
        word = next(plain, None)
        for i in ids:
            word.append(i)
            if self.ends[i]:
                word = next(plain, None)
        return found

    def normalised(self, text: str) -> str:
        """Composed letters in lower case, each letter on its own (so a capital sigma never becomes a final one)."""
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def words(self, text: str) -> list[str]:
        """White-space separated words of the text; strings of added tokens stand alone."""
        if "<" not in text or not self.mark_split.search(text):
            return SPACED.findall(self.normalised(text))
        parts = enumerate(self.mark_split.split(text))
        return [w for k, part in parts for w in ([part] if k % 2 else SPACED.findall(self.normalised(part)))]

    def encode_all(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        """The ids of each text and the text that they decode to."""
        split = [self.words(t) for t in texts]
        if len(self.word_ids) > MEMO_WORDS:
            self.word_ids.clear()
            self.word_texts.clear()
        new = {w: self.units.findall(w) for w in set().union(*split) if w not in self.word_ids and w not in self.marks}
        units = self.encode_units(list({u for found in new.values() for u in found}))
        for word, found in new.items():
            ids, texts = zip(*map(units.__getitem__, found)) if found else ((), ())
            self.word_ids[word], self.word_texts[word] = b"".join(ids), " ".join(texts)
        for mark, i in self.marks.items():
            self.word_ids[mark], self.word_texts[mark] = np.array([i], np.int32).tobytes(), mark
        for words in split:
            yield np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), np.int32), " ".join(map(self.word_texts.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The entries joined by spaces, as the library joins them where a definition names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``: token ids of the whole text and the text they decode to.

    Ids and decoded text are those of the tokenizers library without added
    begin or end tokens; strings of special tokens inside a text become their
    ids.  A NULL, empty or blank text has no ids and decodes to an empty text.
    Repeated rows and NULL ids give one result row each.  Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.slice(start, TEXTS_AT_A_TIME)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, decoded = zip(*encoder.encode_all(texts))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): the encodings in a size that is easy to compare."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_file: str = "word_bpe_49k.json") -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encoding_digests(encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file))
