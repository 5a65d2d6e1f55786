"""Jobs over the ``embeddings`` table of vectors, some of them with a class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.neighbors import classify_by_neighbors, usable_vectors
from tessera.operators.recommend import SPLIT_SEED, TRAIN_SHARE, key_hash
from tessera.session import saved
from tessera.sources.tables import read_table


def knn_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify vectors by their five nearest neighbours of known class: ``vec_id, label, predicted``.

    A hash of ``vec_id`` holds out a fifth of the labelled vectors.  They are
    classified like those without a label, so that ``label`` and ``predicted``
    show how well it works.
    """
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
    is_known = F.col("label").isNotNull() & (key_hash(SPLIT_SEED, F.col("vec_id")) < TRAIN_SHARE)
    vectors = saved(vectors.withColumn("is_known", is_known), "vectors")
    return classify_by_neighbors(vectors.where("not is_known").drop("is_known"), vectors.where("is_known").drop("is_known"))


#: The five nearest known vectors of each classified one, by comparing all.
NEIGHBORS_SQL = """
WITH usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS v,
         ('0x' || substr(md5('1234:' || vec_id), 1, 8))::BIGINT / 4294967296.0 < 0.8 AND label IS NOT NULL AS is_known
  FROM embeddings WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
near AS (
  SELECT a.vec_id, k.label, row_number() OVER (PARTITION BY a.vec_id ORDER BY
         list_sum(list_transform(list_zip(a.v, k.v), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), k.vec_id) AS place
  FROM usable a JOIN usable k ON NOT a.is_known AND k.is_known AND len(a.v) = len(k.v) QUALIFY place <= 5),
votes AS (SELECT vec_id, label, count(*) AS n, min(place) AS first FROM near GROUP BY ALL),
won AS (SELECT vec_id, label AS predicted FROM votes QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY n DESC, first) = 1)
SELECT vec_id, label, predicted FROM usable LEFT JOIN won USING (vec_id) WHERE NOT is_known
"""
