"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for each node of ``edges`` (a, b), ``root`` being the smallest id that can be reached.

    In each round every node joins its smallest neighbour, and the edges move
    along; edges within a joined node vanish.  The rounds end when no edge is
    left, after about the logarithm of the longest path.  Each round is
    checkpointed in the shared folder, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joins = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")).checkpoint()
        left, right = (joins.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        roots = roots.join(joins, roots.root == joins.node, "left").select("id", F.coalesce("to", "root").alias("root")).checkpoint()
        moved = edges.join(left, "a").join(right, "b").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        edges = moved.where("a < b").distinct().checkpoint()
    return roots
