"""Quality rules: keep documents that read more like trusted texts than like the corpus as a whole.

Words and neighbouring word pairs are hashed into buckets.  Counting them over
the trusted documents and over all documents gives two multinomials; a document
scores the mean log-likelihood ratio of its own words and pairs.  Before that,
plain measures reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.sources.tables import read_table

BUCKETS = 1 << 16
#: Trusted documents that the target counts are taken from at most, so that their ids can be sent to every task.
MOST_TRUSTED = 20_000
#: Trusted texts score about 0; tables, shouting and symbol noise mostly below -0.2.
LEAST_SCORE = -0.09
PRIOR_COUNT = 10
SPACE = r"[\x20\t-\r]+"
WINDOW = 8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def paired(hashes: Column, gap: int) -> Column:
    """For each position one hash of what stands there and ``gap`` later."""
    return F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + gap)))


def bucket(hash_: Column) -> Column:
    return hash_.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """A constant array: for each bucket log(share among trusted documents / share among all).

    Both sides of a bucket's ratio are raised by PRIOR_COUNT, so buckets that
    few trusted words could have reached say little, and without trusted
    documents all ratios are 0.

    All words and pairs of all documents are counted.  Of the ids in
    ``trusted``, the MOST_TRUSTED ones with the lowest hashes make the target.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids.withColumn("trusted", F.lit(1))), "doc_id", "left")
    hashed = bind(hashes_of(words_of(F.col("text"))), lambda h: F.concat(h, paired(h, 1)))
    seen = marked.select("trusted", F.explode(hashed).alias("hash")).groupBy(bucket(F.col("hash")).alias("bucket"))
    counts = seen.agg(F.count("trusted").alias("target"), F.count("*").alias("all"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    whole = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "target", "all"))).alias("b"), F.sum("target").alias("t"), F.sum("all").alias("a"))

    def expected(b: Column) -> Column:
        return F.col("t") * b["all"] / F.greatest("a", F.lit(1))

    ratio = F.transform("b", lambda b: F.log((b["target"] + PRIOR_COUNT) / (expected(b) + PRIOR_COUNT)))
    fitted = whole.select(F.array_join(F.transform(ratio, lambda r: F.round(r, 5).cast("string")), " ")).first()[0]
    return F.split(F.lit(fitted), " ").cast("array<double>")


def repeated_words(hashes: Column) -> Column:
    """Words that stand in a window of WINDOW words found twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = bind(placed, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
        lengths = bind(
            F.sort_array(F.transform(twice, lambda x: x["k"])),
            lambda at: F.transform(at, lambda k, n: F.least(F.lit(WINDOW), F.coalesce(F.get(at, n + 1) - k, F.lit(WINDOW)))),
        )
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)

    by_two = bind(hashes, lambda h: paired(h, 1))
    by_four = bind(by_two, lambda h: paired(h, 2))
    by_eight = bind(by_four, lambda h: paired(h, 4))
    windows = F.slice(by_eight, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))


def measured(text: Column, ratios: Column) -> Column:
    """A struct of the plain measures, the score and the verdict for one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\t-\r]")))

    def of(m: Column) -> Column:
        words, hashes = m["words"], m["hashes"]
        n = F.size(words).cast("long")
        total = F.aggregate(F.concat(hashes, paired(hashes, 1)), F.lit(0.0), lambda sum_, h: sum_ + F.get(ratios, bucket(h)))
        score = total / F.greatest(2 * n, F.lit(1))
        return F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).alias("n_repeat_words"),
            score.alias("score"),
        )

    return bind(bind(words_of(text), lambda w: F.struct(w.alias("words"), hashes_of(w).alias("hashes"))), of)


def quality_measures(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(row, n_words, ..., score, base_failed, kept): each row of ``docs`` as a struct beside its measures and verdict.

    ``trusted`` holds the ids (``doc_id``) of documents known to be good.  A text fails the
    base rule with fewer than 20 words or with over 30 % of its words in
    repeated windows; it is kept if it passes and scores LEAST_SCORE or more.
    NULL texts count as empty and fail.  Without trusted documents all scores
    are 0, so only the base rule decides.
    """
    ratios = log_ratios(docs, trusted)
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.select("row", measured(F.col("row.text"), ratios).alias("m")).select("row", "m.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= LEAST_SCORE))


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that were labelled as good."""
    return read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = quality_measures(docs, trusted_ids(spark, tables_dir))
    return found.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
