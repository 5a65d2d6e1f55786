"""Document quality with the help of the site: hierarchical empirical Bayes over documents, hosts and paths.

A small classifier, learned from labelled documents, gives each text a
probability of being good.  A host's share of good documents is estimated from
its documents and pulled towards the share in the whole corpus; a path's share
is pulled towards that of its host.  The pull is as strong as the spread
between sites suggests, so a site with few documents says little.  The path's
share, without the document itself, then corrects the document's probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

#: Labelled documents that the classifier learns from at most: those whose ids have the lowest hashes.
MOST_LABELLED = 8_000
FEATURES = ("words", "word_length", "distinct", "neighbours", "symbols", "capitals", "stops")
LEAST_QUALITY = 0.5
#: Limits for the strength of a pull, in documents.
WEAKEST, STRONGEST = 2.0, 10_000.0


def with_features(docs: DataFrame) -> DataFrame:
    """Add what the classifier looks at; an empty text has zeros."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))

    def measured(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        same = F.size(F.filter(w, lambda x, k: x == F.get(w, k + 1)))
        values = (F.log1p(F.size(w)), F.length(text) / n, F.size(F.array_distinct(w)) / n, same / n, share(r"[^#*$%&|<>!]+"), share(r"\P{Lu}+"), share(r"[^.,;]+"))
        return F.struct(*(v.cast("double").alias(c) for v, c in zip(values, FEATURES)))

    return docs.withColumn("seen", bind(words, measured)).select(*docs.columns, "seen.*")


def trained_classifier(docs: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """A logistic regression on the features of at most MOST_LABELLED documents of ``labels`` (doc_id, quality 0 or 1).

    None unless there are documents of both kinds.
    """
    marked = labels.where("doc_id is not null and quality is not null").dropDuplicates(["doc_id"]).select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    known = with_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=0.001)]
    return Pipeline(stages=steps).fit(known)


def pull(sites: DataFrame, mean: Column) -> Column:
    """How many documents the prior of a site weighs, from the spread of the sites' shares beyond what chance explains."""
    chance = F.avg(mean * (1 - mean) / F.col("n"))
    spread = F.avg(F.pow(F.col("good") / F.col("n") - mean, 2)) - chance
    strength = F.avg(mean * (1 - mean)) / F.greatest(spread, F.lit(1e-9)) - 1
    return F.least(F.greatest(strength, F.lit(WEAKEST)), F.lit(STRONGEST))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """(doc_id, evidence, host_quality, path_quality, quality, kept) for each row of ``docs``.

    ``host`` and ``path`` are expressions over ``docs``; a path belongs to its
    host, and NULLs form a site of their own.  ``evidence`` is the classifier's
    probability for the text alone, ``quality`` the one with the site's help.
    Unless ``labels`` holds documents of both kinds, every text's evidence is 0.5
    and all are kept.  NULL texts count as empty.
    """
    spark = docs.sparkSession
    model = trained_classifier(docs, labels)
    saved = new_work_dir(spark, "site-quality")
    rows = docs.select("doc_id", "text", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    seen = model.transform(with_features(rows)) if model else rows
    chance = vector_to_array("probability")[1] if model else F.lit(0.5)
    scored = seen.select("doc_id", "host", "path", F.least(F.greatest(chance, F.lit(1e-4)), F.lit(1 - 1e-4)).alias("evidence"))
    scored.write.parquet(f"{saved}/documents")
    scored = spark.read.parquet(f"{saved}/documents")

    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean = (hosts.agg(F.sum("good") / F.sum("n")).first()[0]) or 0.5
    host_pull = hosts.agg(pull(hosts, F.lit(mean))).first()[0] or STRONGEST
    hosts = hosts.select("host", ((F.col("good") + host_pull * mean) / (F.col("n") + host_pull)).alias("host_quality"))
    placed = paths.join(hosts, "host")
    path_pull = placed.agg(pull(placed, F.col("host_quality"))).first()[0] or STRONGEST
    # Written first, so that the join below can split a site with very many documents.
    placed.write.parquet(f"{saved}/sites")
    sites = spark.read.parquet(f"{saved}/sites")

    others = (F.col("good") - F.col("evidence") + path_pull * F.col("host_quality")) / (F.col("n") - 1 + path_pull)
    logit = lambda p: F.log(p / (1 - p))
    total = logit(F.col("evidence")) + logit(F.col("path_quality")) - logit(F.lit(mean))
    judged = scored.join(sites, ["host", "path"]).withColumn("path_quality", others).withColumn("quality", 1 / (1 + F.exp(-total)))
    return judged.select("doc_id", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def document_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, its source taken as the host and the source's languages as paths."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"])
    return site_quality(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]), F.col("source"), F.concat_ws("/", "source", "lang"))
