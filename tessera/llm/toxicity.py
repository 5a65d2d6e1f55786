"""Toxicity: a weighted lexicon of word beginnings, matched by Aho-Corasick in texts whose disguises are folded away.

The lexicon and the scale of the scores are learned from labelled documents.
Folding turns letters that only look Latin, accents and digits used as letters
into plain letters, so "id1ot" and "іdíot" both read "idiot".
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import in_parts
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

#: Labelled documents to learn from at most: those whose ids have the lowest hashes.
MOST_LABELLED = 8_000
#: Terms of the lexicon at most: the heaviest.
MOST_TERMS = 2_000
TERM_LETTERS = range(4, 13)
#: A term must begin a word in so many toxic documents, and be e^2 times as common there.
LEAST_TOXIC, LEAST_WEIGHT = 6, 2.0
#: Phrases in which a listed word means no harm.
EXCEPTIONS = ("clown fish", "idiot proof", "trash bag", "trash bin", "trash can", "worthless check")

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = dict(zip("авсԁеһіјкӏмнорԛѕтухαβεικνορτυχ0134578@$", "abcdehijklmhopqstyxabeiknoptuxoieastbas"))


@lru_cache(maxsize=1)
def folding() -> dict[int, str]:
    """For every letter of a decomposed text its plain letter; accents and invisible signs vanish, and what else is no letter becomes a space."""

    def plain(letter: str) -> str:
        if unicodedata.category(letter) in ("Mn", "Me", "Cf"):
            return ""
        base = "".join(LOOKALIKES.get(c, c) for c in letter.lower() if not unicodedata.combining(c))
        return base if base.isalpha() else " "

    # Beyond these, letters stay as they are.
    return {k: plain(chr(k)) for k in (*range(0x3000), *range(0xFE00, 0x10000), *range(0xE0000, 0xE0200))}


def folded(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return " " + " ".join(text.translate(folding()).split()) + " "


class Lexicon(NamedTuple):
    """``terms`` are word beginnings with weights; a text's probability is the logistic of ``base`` + ``slope`` * its density."""

    terms: dict[str, float]
    base: float
    slope: float


@lru_cache(maxsize=2)
def automaton(terms: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(" " + term, (len(term), weight))
    for phrase in EXCEPTIONS:
        found.add_word(f" {phrase} ", (len(phrase) + 1, -math.inf))
    found.make_automaton()
    return found


def density(text: str, terms: tuple[tuple[str, float], ...]) -> float:
    """log(1 + weight of the listed words per 100 words); of several terms that begin a word the heaviest counts."""
    plain = folded(text)
    words: dict[int, float] = {}
    for end, (length, weight) in automaton(terms).iter(plain):
        start = end - length
        words[start] = -math.inf if -math.inf in (weight, words.get(start)) else max(weight, words.get(start, 0.0))
    total = sum(w for w in words.values() if w > 0)
    return math.log1p(100 * total / max(1, plain.count(" ") - 1))


def densities(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    """(doc_id, density) of each row."""
    listed = tuple(sorted(terms.items()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1):
            found = [density(t or "", listed) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "density"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, density double")


def word_beginnings(docs: DataFrame) -> DataFrame:
    """(toxic, term): the distinct beginnings of each document's folded words."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1):
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                terms = list({w[:n] for w in set(folded(text or "").split()) for n in TERM_LETTERS if n <= len(w)})
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(terms), pa.int32()), pa.array(terms, pa.string())], ["toxic", "term"])

    return docs.select("toxic", "text").mapInArrow(begin, "toxic int, term string")


def learned_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms, weights and scale from the documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most MOST_LABELLED labels are used, half of them for the terms and half
    for the scale.  Without labels of both kinds every text scores 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64("doc_id")
    marked = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = marked.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(MOST_LABELLED)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint()
    half = F.pmod(order, F.lit(2)) == 0
    sizes = {r.toxic: r["count"] for r in known.where(half).groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, -math.inf, 0.0)
    counts = word_beginnings(known.where(half)).groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (sizes[1] + 1)) - F.log((F.col("good") + 0.5) / (sizes[0] + 1))
    heavy = counts.where(F.col("bad") >= LEAST_TOXIC).select("term", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    terms = {r.term: r.weight for r in heavy.orderBy(F.desc("weight"), "term").limit(MOST_TERMS).collect()}
    measured = densities(known.where(~half), terms).join(F.broadcast(sample), "doc_id")
    fitted = LogisticRegression(labelCol="toxic", regParam=0.001).fit(measured.select("toxic", array_to_vector(F.array("density")).alias("features")))
    return Lexicon(terms, fitted.intercept, float(fitted.coefficients[0]))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; the score, from 0 to 1, is the probability that the text is toxic.

    NULL and empty texts have no listed words and score like any clean text.
    Other columns are not read.
    """
    logit = F.lit(lexicon.base) + F.lit(lexicon.slope) * F.col("density")
    return densities(docs, lexicon.terms).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned without the quarter of the ids that is held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = learned_lexicon(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out))
    scored = toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
