"""Link-analysis jobs over the ``link_lines`` table of edge-list lines.

Run ``python -m tessera.plans.graph_jobs INPUT OUTPUT ITERATIONS`` to rank the
pages of a folder of edge-list text files with the strict parser and write
``(node,rank)`` lines.
"""

from __future__ import annotations

import sys

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.session import new_work_dir
from tessera.sources import fs
from tessera.sources.sinks import tuple_text_sink
from tessera.sources.tables import read_table
from tessera.sources.text import text_scan_with_file, tuple_text_scan

LINK_COLUMNS = ["file_name", "line_no", "line"]


def read_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines", LINK_COLUMNS)


def edges_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient (src, dst) edges of every usable link line."""
    return g.edges_parse(read_link_lines(spark, tables_dir))


def edges_parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict (src, dst) edges; a line with fewer than two fields fails the query."""
    return g.edges_parse_strict(read_link_lines(spark, tables_dir))


def edges_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.edges_distinct(g.edges_parse(read_link_lines(spark, tables_dir)))


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.adjacency_list(g.edges_parse(read_link_lines(spark, tables_dir)))


def adjacency_list_shards(spark: SparkSession, tables_dir: str, max_neighbors: int = 1000) -> DataFrame:
    """The adjacency lists in rows of bounded size, however many links a hub has: ``src, shard, neighbors``."""
    return g.adjacency_shards(g.edges_parse(read_link_lines(spark, tables_dir)), max_neighbors)


def rank_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.rank_init(g.edges_parse(read_link_lines(spark, tables_dir)))


def link_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.link_quarantine(read_link_lines(spark, tables_dir))


def link_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.link_graph_profile(read_link_lines(spark, tables_dir))


def link_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages have each out-degree and each in-degree."""
    return g.link_degree_distribution(g.edges_parse(read_link_lines(spark, tables_dir)))


def link_click_depth_job(spark: SparkSession, tables_dir: str, start_pages: list[str] | None = None) -> DataFrame:
    """How many clicks each page is away from ``start_pages``, by default the page ``portal``: ``node, depth``."""
    edges = g.edges_parse(read_table(spark, tables_dir, "link_lines", ["line"]))
    return g.click_depths(edges, ["portal"] if start_pages is None else start_pages)


def pagerank_strict_trace(
    spark: SparkSession, tables_dir: str, iterations: int = 10, state_dir: str | None = None
) -> DataFrame:
    """Ranks after every round over the checked link files; a line with fewer than two fields fails the job."""
    lines = read_table(spark, tables_dir, "checked_link_lines", LINK_COLUMNS)
    state = g.pagerank(spark, g.edges_parse_strict(lines), iterations, state_dir=state_dir)
    return g.rank_trace(spark, state, iterations)


def _lenient_run(spark: SparkSession, tables_dir: str, iterations: int, state_dir: str | None) -> str:
    edges = g.edges_parse(read_table(spark, tables_dir, "link_lines", ["line"]))
    return g.pagerank(spark, edges, iterations, state_dir=state_dir)


def pagerank_lenient_job(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Ranks after ten rounds with the lenient parser: ``node, rank``.

    Every round is kept in ``state_dir``; calling again with the same folder
    resumes after the last finished round.
    """
    state = _lenient_run(spark, tables_dir, iterations, state_dir)
    return g.ranks_after(spark, state, iterations)


def pagerank_trace(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Ranks after each of the ten rounds: ``iteration, node, rank``."""
    state = _lenient_run(spark, tables_dir, iterations, state_dir)
    return g.rank_trace(spark, state, iterations)


def pagerank_top_nodes(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, n: int = 100
) -> DataFrame:
    """The 100 highest-ranked pages after ten rounds: ``position, node, rank``."""
    state = _lenient_run(spark, tables_dir, 10, state_dir)
    return g.top_ranked(g.ranks_after(spark, state, 10), n)


def pagerank_strict(
    spark: SparkSession,
    lines: DataFrame,
    iterations: int,
    output: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Strictly parsed PageRank over a DataFrame of lines; optional ``(node,rank)`` output."""
    if output and fs.exists(spark, output):
        raise PySparkException(message=f"{output} exists already")
    edges = g.edges_parse_strict(lines)
    state = g.pagerank(spark, edges, iterations, state_dir=state_dir)
    ranks = g.ranks_after(spark, state, iterations)
    if output:
        tuple_text_sink(ranks, "node", "rank", output)
    return ranks


def pagerank_strict_job(
    spark: SparkSession,
    tables_dir: str,
    iterations: int = 10,
    output: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds; any line with fewer than two fields fails the job."""
    return pagerank_strict(spark, read_link_lines(spark, tables_dir), iterations, output, state_dir)


def pagerank_ranks_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ranks of the checked link files after ten rounds, as their written ``(node,rank)`` lines say: ``node, rank``.

    The lines go to ``output``, which must not exist yet, or to a new work folder.
    """
    output = output or new_work_dir(spark, "ranks")
    pagerank_strict(spark, read_table(spark, tables_dir, "checked_link_lines", LINK_COLUMNS), 10, output)
    return tuple_text_scan(spark, output).select(F.col("key").alias("node"), F.col("value").cast("double").alias("rank"))


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        raise SystemExit("usage: graph_jobs INPUT OUTPUT ITERATIONS")
    spark = SparkSession.builder.appName("pagerank").getOrCreate()
    lines = text_scan_with_file(spark, args[0])
    pagerank_strict(spark, lines, int(args[2]), output=args[1])


if __name__ == "__main__":
    main()


# --------------------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the tables that state what the lenient jobs return.

# Unicode White_Space characters, as an RE2 class body.
_UNICODE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

LINE_TOKENS_SQL = rf"""
SELECT file_name, line_no, line, regexp_extract_all(line, '[^{_UNICODE_SPACE}]+') AS tok FROM link_lines
"""

EDGES_SQL = rf"""
SELECT file_name, line_no, tok[1] AS src, tok[2] AS dst FROM ({LINE_TOKENS_SQL}) WHERE len(tok) >= 2
"""

DISTINCT_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({EDGES_SQL})"

DEGREES_SQL = f"""
WITH d AS ({DISTINCT_EDGES_SQL}),
pages AS (SELECT page, sum(o)::BIGINT AS o, sum(i)::BIGINT AS i FROM
          (SELECT src AS page, 1 AS o, 0 AS i FROM d UNION ALL SELECT dst, 0, 1 FROM d) GROUP BY page)
SELECT 'out' AS direction, o AS degree, count(*) AS pages FROM pages GROUP BY o
UNION ALL SELECT 'in', i, count(*) FROM pages GROUP BY i
"""

CLICK_DEPTH_SQL = f"""
WITH RECURSIVE d AS ({DISTINCT_EDGES_SQL}),
found AS (SELECT 'portal' AS node, 0 AS depth
          UNION SELECT dst, min(depth) + 1 FROM found JOIN d ON src = node
          WHERE dst NOT IN (SELECT node FROM recurring.found) GROUP BY dst)
SELECT node, min(depth) AS depth FROM (SELECT src AS node FROM d UNION SELECT dst FROM d) LEFT JOIN found USING (node) GROUP BY node
"""

ADJACENCY_SQL = f"""
SELECT src, list(dst ORDER BY dst) AS neighbors, count(*) AS out_degree FROM ({DISTINCT_EDGES_SQL}) GROUP BY src
"""

RANK_INIT_SQL = f"SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM ({EDGES_SQL})"

LINK_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, CASE WHEN len(tok) = 0 THEN 'empty' ELSE 'one_field' END AS reason
FROM ({LINE_TOKENS_SQL}) WHERE len(tok) < 2
"""

LINK_PROFILE_SQL = f"""
WITH d AS ({DISTINCT_EDGES_SQL}),
nodes AS (SELECT node, max(o) AS o, max(i) AS i FROM
          (SELECT src AS node, 1 AS o, 0 AS i FROM d UNION ALL SELECT dst, 0, 1 FROM d) GROUP BY node)
SELECT (SELECT count(*) FROM link_lines) AS lines,
       (SELECT count(*) FROM ({EDGES_SQL})) AS edges,
       (SELECT count(*) FROM d) AS distinct_edges,
       (SELECT count(*) FROM nodes) AS nodes,
       (SELECT count(*) FROM nodes WHERE o = 1) AS sources,
       (SELECT count(*) FROM nodes WHERE o = 0) AS dead_ends,
       (SELECT count(*) FROM nodes WHERE i = 0) AS no_incoming,
       (SELECT count(*) FROM d WHERE src = dst) AS self_loops
"""


def _pagerank_rounds_sql(rounds: int) -> str:
    ctes = [
        f"e AS ({DISTINCT_EDGES_SQL})",
        "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
        "r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM deg)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(p.rank / deg.d) AS rank "
            f"FROM r{k - 1} p JOIN deg ON p.node = deg.src JOIN e ON e.src = p.node GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes)


PAGERANK_SQL = _pagerank_rounds_sql(10) + "\nSELECT node, rank FROM r10"

PAGERANK_TRACE_SQL = _pagerank_rounds_sql(10) + "\n" + "\nUNION ALL ".join(
    f"SELECT {k} AS iteration, node, rank FROM r{k}" for k in range(1, 11)
)

PAGERANK_TOP_SQL = (
    _pagerank_rounds_sql(10)
    + "\nSELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank "
    + "FROM r10 ORDER BY rank DESC, node LIMIT 100"
)
