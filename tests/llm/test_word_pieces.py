"""Encodings and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tessera.llm.tokenizer_files import read_definition
from tessera.llm.word_pieces import WordEncoder, encode_documents, encoding_digests

FILE = "word_bpe_49k.json"
# Made-up scraps: words that greedy matching cuts wrongly, odd letters and cut-off special strings.
SCRAPS = ["a", "b", " ", "\n", "'s", "it", "é", "é", "<|endoftext|>", "<|endof", "12", "日", "\x1c", "!!", "ing", "TION", "Σ", "İ", "ß", "an", "th", "²", "😀"]


def test_random_texts_encode_as_the_library_does():
    definition = read_definition(FILE)
    library, rng = Tokenizer.from_str(definition), random.Random(5)
    texts = ["".join(rng.choices(SCRAPS, k=rng.randint(0, 40))) for _ in range(4000)]
    for text, (ids, decoded) in zip(texts, WordEncoder(definition).encode_all(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_odd_rows(spark):
    rows = [(1, "It is", "x"), (1, "It is", "x"), (2, None, None), (None, "", "y"), (3, "zqxj " * 30_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {(r.doc_id, len(r.ids), r.decoded[:14]) for r in encode_documents(docs, FILE).collect()}
    assert {(1, 2, "it</w> is</w>"), (2, 0, ""), (None, 0, "")} <= got and len(got) == 4
    assert encoding_digests(encode_documents(docs, FILE)).count() == 5
    assert encode_documents(docs.limit(0), FILE).collect() == []
