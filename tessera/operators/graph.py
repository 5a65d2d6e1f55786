"""Link analysis: edge parsing, graph profiles and fixed-round PageRank.

Input is a table of edge-list lines ``(file_name, line_no, line)``.  Two
parsers exist because the two PageRank variants treat bad lines differently:
the lenient one splits at Unicode whitespace and drops short lines, the
strict one splits at ASCII whitespace runs, keeps an empty first field for
an indented line and fails the job on a short line.

PageRank here is the simple, non-normalised variant: every node that sends
links starts at 1.0; each round a node's rank is split evenly over its
distinct targets and a node's new rank is ``base + damping * received``.  A
node that receives nothing in a round drops out (and its links fall silent)
and mass sent to dead ends is lost.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import split_fields, unicode_tokens
from tessera.operators.rows import in_shards, rows_where
from tessera.session import join_path, new_work_dir, saved
from tessera.sources import fs


# --------------------------------------------------------------------------- parsing


def edges_parse(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lenient edges: first two Unicode-whitespace tokens; shorter lines give no row.

    Keeps every other input column (such as ``file_name, line_no``).
    """
    tokens = unicode_tokens(F.col(line))
    keep = [c for c in lines.columns if c != line]
    return rows_where(
        lines.select(*keep, tokens.alias("_t")),
        F.size("_t") >= 2,
        [*map(F.col, keep), F.get("_t", 0).alias("src"), F.get("_t", 1).alias("dst")],
    )


def _strict_failure(lines: DataFrame, fields: Column, line: str) -> Column:
    where = [F.lit("line with fewer than two fields in ")]
    where.append(F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in lines.columns else F.lit("input"))
    if "line_no" in lines.columns:
        where += [F.lit(" at line "), F.col("line_no").cast("string")]
    where += [F.lit(": '"), F.col(line), F.lit("'")]
    return F.when(F.size(fields) < 2, F.raise_error(F.concat(*where))).otherwise(F.lit(True))


def edges_parse_strict(lines: DataFrame, line: str = "line") -> DataFrame:
    """Strict edges: fields 1 and 2 of the ASCII-whitespace split; a short line fails the job.

    The error names the file and line.  The check decides whether a line
    yields a row, so it runs for every line whatever columns a later step
    keeps.
    """
    fields = split_fields(F.col(line))
    keep = [c for c in lines.columns if c != line]
    return rows_where(
        lines.select(*keep, F.col(line), fields.alias("_f")),
        _strict_failure(lines, F.col("_f"), line),
        [*map(F.col, keep), F.get("_f", 0).alias("src"), F.get("_f", 1).alias("dst")],
    )


def link_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot form an edge: ``file_name, line_no, line, reason``.

    ``reason`` is ``empty`` (no token) or ``one_field``.
    """
    counted = lines.select("file_name", "line_no", "line", F.size(unicode_tokens(F.col("line"))).alias("_n"))
    return rows_where(
        counted,
        F.col("_n") < 2,
        [
            F.col("file_name"),
            F.col("line_no"),
            F.col("line"),
            F.when(F.col("_n") == 0, F.lit("empty")).otherwise(F.lit("one_field")).alias("reason"),
        ],
    )


# --------------------------------------------------------------------------- graph shape


def edges_distinct(edges: DataFrame) -> DataFrame:
    """Each distinct directed edge once: ``src, dst`` (self-loops kept)."""
    return edges.select("src", "dst").distinct()


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Distinct targets of every source: ``src, neighbors, out_degree``."""
    return (
        edges_distinct(edges)
        .groupBy("src")
        .agg(
            F.sort_array(F.collect_list("dst")).alias("neighbors"),
            F.count(F.lit(1)).alias("out_degree"),
        )
    )


def adjacency_shards(edges: DataFrame, max_neighbors: int) -> DataFrame:
    """The adjacency lists in rows of at most ``max_neighbors`` targets: ``src, shard, neighbors``.

    A hub's list spreads over many rows and tasks; joined in ascending shard
    order they are its list in :func:`adjacency_list`.
    """
    return in_shards(edges_distinct(edges), "src", ["dst"], F.col("dst"), max_neighbors, "neighbors")


def rank_init(edges: DataFrame) -> DataFrame:
    """Starting rank 1.0 for every node with an out-edge: ``node, rank``."""
    return edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def link_graph_profile(lines: DataFrame) -> DataFrame:
    """One-row summary of the link graph.

    Columns ``lines, edges, distinct_edges, nodes, sources, dead_ends,
    no_incoming, self_loops``.  The lines are read once: every line is
    grouped by its (src, dst) pair, short lines under a NULL pair, with a
    map-side partial count.  Line and edge figures fold that grouped table;
    node figures group its edge ends by node.  Both read the same shuffle
    output, and the one-row results are stacked with a union and folded with
    ``max``, so no join is needed.
    """
    tokens = unicode_tokens(F.col("line"))
    is_edge = F.size("_t") >= 2
    pairs = (
        lines.select(tokens.alias("_t"))
        .select(F.when(is_edge, F.get("_t", 0)).alias("src"), F.when(is_edge, F.get("_t", 1)).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    has_edge = F.col("src").isNotNull()
    edge_stats = pairs.agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(has_edge, F.col("n"))).alias("edges"),
        F.count_if(has_edge).alias("distinct_edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
    )
    # A projection, not a filter, drops the NULL pair, and it reads ``n``
    # (always positive): a key filter would be pushed below the grouping and
    # an unread count would be pruned, and either would stop both branches
    # from sharing one grouped scan.
    ends = pairs.select(
        F.explode(
            F.when(
                has_edge & (F.col("n") > 0),
                F.array(
                    F.struct(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inc")),
                    F.struct(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inc")),
                ),
            )
        ).alias("e")
    ).select("e.*")
    node_stats = (
        ends.groupBy("node")
        .agg(F.max("out").alias("out"), F.max("inc").alias("inc"))
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.sum("out").cast("bigint").alias("sources"),
            F.count_if(F.col("out") == 0).alias("dead_ends"),
            F.count_if(F.col("inc") == 0).alias("no_incoming"),
        )
    )
    cols = ["lines", "edges", "distinct_edges", "nodes", "sources", "dead_ends", "no_incoming", "self_loops"]
    stacked = edge_stats.unionByName(node_stats, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def link_degree_distribution(edges: DataFrame) -> DataFrame:
    """Pages per out-degree and per in-degree over the distinct edges: ``direction, degree, pages``."""
    def end(page: str, out: int) -> Column:
        return F.struct(F.col(page).alias("page"), F.lit(out).alias("out"), F.lit(1 - out).alias("in"))

    def degree(direction: str) -> Column:
        return F.struct(F.lit(direction).alias("direction"), F.col(direction).alias("degree"))

    ends = edges_distinct(edges).select(F.inline(F.array(end("src", 1), end("dst", 0))))
    degrees = ends.groupBy("page").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    return degrees.select(F.inline(F.array(degree("out"), degree("in")))).groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("pages"))


def click_depths(edges: DataFrame, start_pages: list[str]) -> DataFrame:
    """Fewest clicks from any of ``start_pages`` to each page: ``node, depth``, NULL where no path leads.

    Each round follows the links of the pages found last and writes the pages
    not seen before, until none is left.  So a link is followed once, and a
    lost executor repeats no finished round.  A start page without any link has
    no row.
    """
    spark = edges.sparkSession
    links = saved(edges_distinct(edges), "click-links")
    folder = new_work_dir(spark, "click-depths")

    def pages(depth: int | None = None) -> DataFrame:
        found = spark.read.schema("node STRING, depth INT").parquet(folder)
        return found if depth is None else found.where(F.col("depth") == depth)

    def write(found: DataFrame, depth: int) -> None:
        found.write.parquet(join_path(folder, f"depth={depth}"))

    write(spark.createDataFrame([(page,) for page in set(start_pages)], "node STRING"), 0)
    depth = 0
    while not pages(depth).isEmpty():
        last = pages(depth).select(F.col("node").alias("src"))
        reached = links.join(last, "src").select(F.col("dst").alias("node")).distinct()
        write(reached.join(pages(), "node", "left_anti"), depth + 1)
        depth += 1
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(pages(), "node", "left")


# --------------------------------------------------------------------------- PageRank


class PageRankState:
    """Folder layout of one PageRank run.

    ``settings``             bucket count and factors of the run
    ``edges``                distinct edges, parsed once from the input
    ``degrees_b<n>``         out-degree and salt count of every source node,
                             bucketed by src
    ``links_b<n>``           distinct edges, bucketed by (src, salt)
    ``ranks/iteration=k``    ``node, rank, out_degree, n_salts`` after round k
                             (k = 0 is the starting ranks)

    A round is finished when its folder holds ``_SUCCESS``; a rerun with the
    same folder resumes after the last finished round.
    """

    def __init__(self, spark: SparkSession, root: str, num_buckets: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.num_buckets = num_buckets
        self.edges = join_path(self.root, "edges")
        self.degrees = join_path(self.root, f"degrees_b{num_buckets}")
        self.links = join_path(self.root, f"links_b{num_buckets}")
        self.ranks = join_path(self.root, "ranks")
        run = uuid.uuid4().hex
        self.degrees_table = f"pagerank_degrees_{run}"
        self.links_table = f"pagerank_links_{run}"

    def round_path(self, k: int) -> str:
        return join_path(self.ranks, f"iteration={k}")

    def finished_rounds(self) -> list[int]:
        done = []
        for name in fs.list_subfolders(self.spark, self.ranks):
            if name.startswith("iteration=") and fs.is_committed(self.spark, self.round_path(int(name[10:]))):
                done.append(int(name[10:]))
        return sorted(done)

    def drop_tables(self) -> None:
        for table in (self.degrees_table, self.links_table):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _bucketed(df: DataFrame, state: PageRankState, table: str, path: str, keys: list[str]) -> None:
    """Write ``df`` once as a table bucketed and sorted by ``keys``, or register the finished files."""
    spark = state.spark
    if not fs.is_committed(spark, path):
        (
            df.repartition(state.num_buckets, *keys)
            .write.mode("overwrite")
            .bucketBy(state.num_buckets, *keys)
            .sortBy(*keys)
            .option("path", path)
            .saveAsTable(table)
        )
        return
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) INTO {state.num_buckets} BUCKETS "
        f"LOCATION '{path}'"
    )


def _edge_identity(distinct: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    return tuple(distinct.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _saved_buckets(spark: SparkSession, root: str, num_buckets: int, base: float, damping: float) -> int:
    """The bucket count the run in ``root`` began with, or ``num_buckets`` for a new run.

    Saved ranks name the salts that the bucket count gave each hub, so a
    resumed run has to keep it even if the session has other settings now.
    """
    path = join_path(root, "settings")
    if not fs.is_committed(spark, path):
        settings = spark.createDataFrame([(num_buckets, base, damping)], "num_buckets INT, base DOUBLE, damping DOUBLE")
        settings.write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path).first()
    if (found.base, found.damping) != (base, damping):
        raise ValueError(f"{root} holds a run with base {found.base} and damping {found.damping}")
    return found.num_buckets


def _prepare_links(state: PageRankState, edges: DataFrame) -> None:
    """Write the distinct edges, the bucketed out-degrees and the salted, bucketed links once.

    The input is parsed and de-duplicated in a single pass whose result is
    written to the state folder; degrees and links are derived from that
    file, so the raw lines are never read twice and its row count comes from
    Parquet footers.

    A source with more distinct targets than one bucket should hold (total
    edges / buckets) is split over several salts, chosen by a hash of the
    target, so a hub such as a portal page never lands in a single task.
    Ranks are later replicated once per salt of their node, which costs at
    most one extra row per bucket-sized slice of edges.
    """
    spark = state.spark
    own = edges_distinct(edges)
    if not fs.is_committed(spark, state.edges):
        own.write.mode("overwrite").parquet(state.edges)
    elif _edge_identity(own) != _edge_identity(spark.read.parquet(state.edges)):
        raise ValueError(f"{state.root} holds a run over other edges; give this run a folder of its own")
    distinct = spark.read.parquet(state.edges)
    total = distinct.count()
    per_bucket = max(1, math.ceil(total / state.num_buckets))
    degrees = (
        distinct.groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .withColumn(
            "n_salts",
            F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(per_bucket))).cast("int"),
        )
    )
    _bucketed(degrees, state, state.degrees_table, state.degrees, ["src"])
    # Only hubs carry more than one salt.  A hub has more than
    # total / num_buckets edges, so there are fewer than num_buckets of
    # them: a bounded table that is safe to broadcast.  Every other edge
    # keeps salt 0 without any join, so no task ever holds a whole hub.
    hubs = spark.table(state.degrees_table).where(F.col("n_salts") > 1).select("src", "n_salts")
    salted = distinct.join(F.broadcast(hubs), "src", "left").select(
        "src",
        F.pmod(F.xxhash64("dst"), F.coalesce(F.col("n_salts"), F.lit(1))).cast("int").alias("salt"),
        "dst",
    )
    _bucketed(salted, state, state.links_table, state.links, ["src", "salt"])


def _with_degrees(state: PageRankState, ranks: DataFrame) -> DataFrame:
    """Attach each node's out-degree and salt count (NULL for a node without links).

    The degrees table is bucketed by node with as many buckets as there are
    shuffle partitions, so a rank vector that was just grouped by node joins
    it without moving either side.
    """
    degrees = state.spark.table(state.degrees_table)
    return ranks.join(degrees, ranks["node"] == degrees["src"], "left").select(
        "node", "rank", "out_degree", "n_salts"
    )


def _rank_round(state: PageRankState, prev: DataFrame, base: float, damping: float) -> DataFrame:
    # A node without links has NULL n_salts: its sequence is NULL and it sends nothing.
    shares = prev.select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
        (F.col("rank") / F.col("out_degree")).alias("share"),
    )
    links = state.spark.table(state.links_table)
    received = links.join(shares, ["src", "salt"]).groupBy("dst").agg(F.sum("share").alias("total"))
    ranks = received.select(
        F.col("dst").alias("node"),
        (F.lit(base) + F.lit(damping) * F.col("total")).alias("rank"),
    )
    return _with_degrees(state, ranks)


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    iterations: int = 10,
    state_dir: str | None = None,
    base: float = 0.15,
    damping: float = 0.85,
    num_buckets: int | None = None,
) -> str:
    """Run ``iterations`` rounds of PageRank over ``edges (src, dst)``.

    Every round is written to ``state_dir`` (a fresh folder under the work
    root by default) and read back by the next, so each round's plan is
    short and a stopped run resumes from its last finished round when called
    again with the same ``state_dir``.  A resumed run keeps the bucket count it
    began with; other edges or factors than it began with are refused.  Returns ``state_dir``; read results
    with :func:`ranks_after` and :func:`rank_trace`.

    Per round the links are scanned from a bucketed table, so only the
    shares travel to meet them; the received shares are pre-aggregated on
    each task before the shuffle on the target node, and the new ranks meet
    the bucketed degrees where that shuffle left them.  Each written round
    carries its nodes' degrees, so the next round sends shares without a
    join.
    """
    if iterations < 0:
        raise ValueError("iterations must be non-negative")
    state_dir = state_dir or new_work_dir(spark, "pagerank")
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = PageRankState(spark, state_dir, _saved_buckets(spark, state_dir, buckets, base, damping))
    try:
        _prepare_links(state, edges)
        finished = [k for k in state.finished_rounds() if k <= iterations]
        if 0 not in finished:
            spark.table(state.degrees_table).select(
                F.col("src").alias("node"), F.lit(1.0).alias("rank"), "out_degree", "n_salts"
            ).write.mode("overwrite").parquet(state.round_path(0))
            finished = [0]
        # Resume after the last round whose predecessors all finished.
        last = 0
        while last + 1 in finished:
            last += 1
        for k in range(last + 1, iterations + 1):
            prev = spark.read.parquet(state.round_path(k - 1))
            _rank_round(state, prev, base, damping).write.mode("overwrite").parquet(
                state.round_path(k)
            )
    finally:
        state.drop_tables()
    return state_dir


def ranks_after(spark: SparkSession, state_dir: str, iteration: int) -> DataFrame:
    """Ranks after round ``iteration`` of a run: ``node, rank``."""
    return spark.read.parquet(join_path(state_dir, "ranks", f"iteration={iteration}")).select("node", "rank")


def rank_trace(spark: SparkSession, state_dir: str, iterations: int) -> DataFrame:
    """Ranks after every round 1..iterations: ``iteration, node, rank``."""
    paths = [join_path(state_dir, "ranks", f"iteration={k}") for k in range(1, iterations + 1)]
    if not paths:
        return spark.createDataFrame([], "iteration INT, node STRING, rank DOUBLE")
    return (
        spark.read.option("basePath", join_path(state_dir, "ranks"))
        .parquet(*paths)
        .select(F.col("iteration").cast("int"), "node", "rank")
    )


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ranks, ties by node: ``position, node, rank``.

    The limit runs as a distributed top-k; only ``n`` rows reach the final
    numbering step.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(n)
    w = Window.orderBy(F.desc("rank"), F.asc("node"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "node", "rank")
