"""Token counts equal those of the tokenizers library, however a text is cut into chunks."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tessera.llm.token_counts import TokenCounter, count_tokens
from tessera.llm.tokenizer_files import read_definition

FILE = "byte_bpe_50k.json"
# Made-up scraps that meet the awkward places of the split: white space runs, contractions, whole and cut-off special strings.
SCRAPS = ["a", "bé", " ", "  ", "\n", "\t", "'s", "it", "<|endoftext|>", "<|endof", "text|>", "12", "日", "　", "\x1c", " the", "\xa0", "\r\n"]


def test_any_chunking_gives_the_library_count():
    definition = read_definition(FILE)
    counter, library = TokenCounter(definition), Tokenizer.from_str(definition)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(SCRAPS, k=rng.randint(0, 60)))
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert [counter.count(text, *size) for size in ((10**9, 1), (30, 8), (15, 2))] == [want] * 3, text


def test_one_endless_word_is_counted_whole():
    counter = TokenCounter(read_definition(FILE))
    text = "xyz" * 5000
    assert counter.count(text, 100, 10) == len(Tokenizer.from_str(read_definition(FILE)).encode(text).ids)


def test_odd_rows(spark):
    rows = [(1, "it is", "x"), (1, "it is", "x"), (2, None, None), (None, "", "y"), (3, "é " * 40_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_tokens(docs, FILE).collect()), key=str)
    library = Tokenizer.from_str(read_definition(FILE))
    assert got == sorted([(1, 5, 2), (1, 5, 2), (2, 0, 0), (None, 0, 0), (3, 120_000, len(library.encode("é " * 40_000).ids))], key=str)
    assert count_tokens(docs.limit(0), FILE).collect() == []
