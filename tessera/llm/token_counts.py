"""Token counts of whole documents under a byte-level BPE tokenizer.

Short texts are encoded in one go.  A huge text is encoded in overlapping
chunks: two neighbouring chunks are joined at a boundary that both found
inside their overlap, and the overlap is widened when they found none.

Why such a boundary is safe: the tokenizer first cuts a text into pieces (a
run of non-space characters with the one space before it, or white space) and
merges bytes only within a piece.  Where a piece ends depends on nothing but
the piece and what directly follows, so a piece start that the left chunk found
some way before its end is a piece start of the whole text; and from a piece
start on, the cutting depends only on what follows, so the right chunk is right
from there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizer_files import WHITE, byte_letters, read_definition
from tessera.sources.tables import read_table

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
#: How byte-level tokenizers cut a text before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library does with the same definition.

    The definition's merges are handed to tiktoken, which gives the same tokens
    in a third of the time.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        before = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("only byte-level tokenizers without a normalizer or an added first space are supported")
        byte = {letter: b for b, letter in byte_letters().items()}
        added = {t["content"] for t in settings["added_tokens"]}
        entries = {bytes(map(byte.__getitem__, t)): i for t, i in settings["model"]["vocab"].items() if t not in added}
        merged = [entries[bytes(map(byte.__getitem__, "".join(pair)))] for pair in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("only vocabularies in the order of their merges are supported")
        self.encoding = tiktoken.Encoding("merges", pat_str=WORD, mergeable_ranks=entries, special_tokens={})
        self.sizes = np.zeros(max(entries.values()) + 1, np.int64)
        self.sizes[list(entries.values())] = list(map(len, entries))
        self.marks = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        #: So much text after a boundary must be seen to know that it is one: white space before an added token is cut differently.
        self.ahead = max([1, *map(len, added)])

    def parts(self, text: str) -> list[str]:
        """The text cut around strings of added tokens, which stand at the odd places."""
        return self.marks.split(text) if self.marks is not None else [text]

    def tokens(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def count(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        if len(text) <= chunk:
            return sum(1 if k % 2 else len(self.tokens(part)) for k, part in enumerate(self.parts(text)))
        total, start, end = 0, 0, chunk
        left = self.boundaries(text, start, end)
        while end < len(text):
            wide, shared = overlap, None
            while shared is None:
                # A start inside a piece would be taken for a boundary, so the first one of the right chunk never counts.
                begin, stop = max(start, end - wide), min(len(text), end + chunk)
                right = self.boundaries(text, begin, stop)
                shared = max((p for p in right if begin < p <= end - self.ahead and p in left), default=None)
                if shared is None:
                    if begin == start:  # one piece fills the whole left chunk: take both as one chunk
                        left, end, shared = right, stop, None
                        break
                    wide *= 4
            else:
                total += left[shared]
                left = {p: n - right[shared] for p, n in right.items() if p >= shared}
                start, end = shared, stop
        return total + left[end]

    def boundaries(self, text: str, start: int, end: int) -> dict[int, int]:
        """Tokens before each piece start of text[start:end] and before its end."""
        found, before = {start: 0}, 0
        for k, part in enumerate(self.parts(text[start:end])):
            if k % 2:
                start, before = start + len(part), before + 1
                found[start] = before
                continue
            pieces = PIECE.findall(part)
            token_ends = np.cumsum(self.sizes[self.tokens(part)])
            piece_ends = np.cumsum([len(p.encode()) for p in pieces], dtype=np.int64)
            counts = before + np.searchsorted(token_ends, piece_ends, "right")
            found |= zip(accumulate(map(len, pieces), initial=start), [before, *counts.tolist()])
            start, before = start + len(part), before + len(token_ends)
        return found


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``, over its whole text.

    Counts are those of the tokenizers library without added begin or end
    tokens; strings of special tokens inside a text count as one token each.
    A NULL or empty text has 0 bytes and 0 tokens.  Repeated rows and NULL ids
    give one result row each.  Only ``doc_id`` and ``text`` are read, so other
    columns may have any name.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for batch in batches:
            tokens = [counter.count(t.as_py(), chunk_chars, overlap_chars) if t.is_valid else 0 for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_file: str = "byte_bpe_50k.json", limit: int = 1024
) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context window of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
