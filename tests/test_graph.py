"""PageRank rounds, parsing rules, resume after a stop and hub salting."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tessera.operators import graph as g
from tessera.plans import graph_jobs


def lines(spark, texts):
    return spark.createDataFrame(
        [("f.txt", i + 1, t) for i, t in enumerate(texts)], "file_name STRING, line_no INT, line STRING"
    )


def brute_pagerank(edges, rounds, base=0.15, damping=0.85):
    distinct = sorted(set(edges))
    out = {}
    for s, d in distinct:
        out.setdefault(s, []).append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        received = {}
        for node, rank in ranks.items():
            for d in out.get(node, []):
                received[d] = received.get(d, 0.0) + rank / len(out[node])
        ranks = {n: base + damping * v for n, v in received.items()}
    return ranks


def ranks_of(spark, edges_df, rounds, **kw):
    state = g.pagerank(spark, edges_df, rounds, **kw)
    return {r["node"]: r["rank"] for r in g.ranks_after(spark, state, rounds).collect()}, state


def test_three_node_rounds(spark):
    e = g.edges_parse(lines(spark, ["A B", "A C", "B C", "C A", "A B"]))
    expected = {1: (1.0, 0.575, 1.425), 2: (1.36125, 0.575, 1.06375), 10: (1.166739, 0.643249, 1.190011)}
    for rounds, (a, b, c) in expected.items():
        got, _ = ranks_of(spark, e, rounds)
        assert got == pytest.approx({"A": a, "B": b, "C": c}, abs=1e-6)


def test_zero_rounds_gives_start_ranks(spark):
    e = g.edges_parse(lines(spark, ["A B", "B C"]))
    got, _ = ranks_of(spark, e, 0)
    assert got == {"A": 1.0, "B": 1.0}


def test_chain_empties(spark):
    e = g.edges_parse(lines(spark, ["A B", "B C"]))
    assert ranks_of(spark, e, 1)[0] == pytest.approx({"B": 1.0, "C": 1.0})
    assert ranks_of(spark, e, 2)[0] == pytest.approx({"C": 1.0})
    assert ranks_of(spark, e, 3)[0] == {}


def test_trace_numbers_rounds(spark):
    e = g.edges_parse(lines(spark, ["A B", "B C"]))
    state = g.pagerank(spark, e, 3)
    trace = sorted((r["iteration"], r["node"]) for r in g.rank_trace(spark, state, 3).collect())
    assert trace == [(1, "B"), (1, "C"), (2, "C")]


def test_lenient_and_strict_parsing(spark):
    df = lines(spark, ["A", "A B C", " A B", "# crawl batch x", "a\x0bb c", ""])
    lenient = [(r["src"], r["dst"]) for r in g.edges_parse(df).orderBy("line_no").collect()]
    assert lenient == [("A", "B"), ("A", "B"), ("#", "crawl"), ("a", "b")]
    ok = lines(spark, ["A B C", " A B", "x\ty"])
    strict = [(r["src"], r["dst"]) for r in g.edges_parse_strict(ok).orderBy("line_no").collect()]
    assert strict == [("A", "B"), ("", "A"), ("x", "y")]
    for bad in ["A", "", "   "]:
        with pytest.raises(PySparkException, match="fewer than two fields"):
            g.edges_parse_strict(lines(spark, ["A B", bad])).select("src").collect()


def test_quarantine_reasons(spark):
    df = lines(spark, ["A", "", "  \t", "A B"])
    got = [(r["line_no"], r["reason"]) for r in g.link_quarantine(df).orderBy("line_no").collect()]
    assert got == [(1, "one_field"), (2, "empty"), (3, "empty")]


def test_profile_counts(spark):
    df = lines(spark, ["A B", "A B", "B B", "B C", "x"])
    row = g.link_graph_profile(df).collect()[0].asDict()
    assert row == {"lines": 5, "edges": 4, "distinct_edges": 3, "nodes": 3, "sources": 2,
                   "dead_ends": 1, "no_incoming": 1, "self_loops": 1}


def test_hub_salting_matches_brute_force(spark):
    # A hub with far more targets than one bucket holds is split over salts.
    edges = [("hub", f"n{i}") for i in range(200)] + [(f"n{i}", "hub") for i in range(0, 200, 3)]
    edges += [(f"n{i}", f"n{(i * 7) % 200}") for i in range(200)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got, state = ranks_of(spark, df, 6, num_buckets=16)
    degrees = spark.read.parquet(g.PageRankState(spark, state, 16).degrees).where("src = 'hub'").collect()[0]
    assert degrees["n_salts"] > 1
    want = brute_pagerank(edges, 6)
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_resume_after_stop(spark, scratch_dir):
    edges = [(f"p{i}", f"p{(i * 3 + 1) % 50}") for i in range(50)] + [(f"p{i}", f"p{(i + 5) % 50}") for i in range(50)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    state = scratch_dir + "/pr"
    g.pagerank(spark, df, 4, state_dir=state)
    assert sorted(g.PageRankState(spark, state, 8).finished_rounds()) == [0, 1, 2, 3, 4]
    g.pagerank(spark, df, 10, state_dir=state)
    resumed = {r["node"]: r["rank"] for r in g.ranks_after(spark, state, 10).collect()}
    want = brute_pagerank(edges, 10)
    assert resumed == pytest.approx(want, rel=1e-9)


def test_top_ranked_orders_and_numbers(spark):
    ranks = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 3.0), ("d", 1.0)], "node STRING, rank DOUBLE")
    got = [(r["position"], r["node"]) for r in g.top_ranked(ranks, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_strict_job_fails_on_link_lines(spark, sf001, scratch_dir):
    from tessera.plans.graph_jobs import pagerank_strict_job

    with pytest.raises(PySparkException, match="fewer than two fields"):
        pagerank_strict_job(spark, sf001, 10, output=scratch_dir + "/ranks")


def test_strict_text_output(spark, scratch_dir):
    from tessera.plans.graph_jobs import pagerank_strict

    out = scratch_dir + "/ranks"
    pagerank_strict(spark, lines(spark, ["A B", "A C", "B C", "C A"]), 1, output=out)
    got = {}
    for (text,) in spark.read.text(out).collect():
        assert text.startswith("(") and text.endswith(")")
        node, rank = text[1:-1].split(",")
        got[node] = float(rank)
    assert got == pytest.approx({"A": 1.0, "B": 0.575, "C": 1.425})
    with pytest.raises(PySparkException):
        pagerank_strict(spark, lines(spark, ["A B"]), 1, output=out)


def test_adjacency_sorted_by_code_point(spark):
    df = spark.createDataFrame([("s", "b"), ("s", "B"), ("s", "é"), ("s", "b")], "src STRING, dst STRING")
    row = g.adjacency_list(df).collect()[0]
    assert row["neighbors"] == ["B", "b", "é"] and row["out_degree"] == 3


def test_bucketed_rounds_without_broadcasts(spark):
    # With broadcasts off, rounds join the bucketed links and degrees in place,
    # as they do at scale; the ranks must still equal the brute-force rounds.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        edges = [("hub", f"n{i}") for i in range(120)] + [(f"n{i}", "hub") for i in range(0, 120, 4)]
        edges += [(f"n{i}", f"n{(i * 11) % 120}") for i in range(120)] + [("n1", "dead")]
        df = spark.createDataFrame(edges, "src STRING, dst STRING")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        got, _ = ranks_of(spark, df, 5, num_buckets=buckets)
        want = brute_pagerank(edges, 5)
        assert set(got) == set(want)
        assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("most", [1, 7, 10_000])
def test_shards_of_a_hub_join_to_its_list(spark, sf001, most):
    shards = graph_jobs.adjacency_list_shards(spark, sf001, max_neighbors=most).collect()
    assert all(1 <= len(x["neighbors"]) <= most for x in shards)
    joined: dict[str, list[str]] = {}
    for x in sorted(shards, key=lambda x: x["shard"]):
        joined.setdefault(x["src"], []).extend(x["neighbors"])
    assert joined == {x["src"]: x["neighbors"] for x in graph_jobs.adjacency_list(spark, sf001).collect()}


def test_click_depths(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "d"), ("d", "d"), ("a", "b"), ("s", "c"), ("y", "z")]
    edges = spark.createDataFrame(links, "src STRING, dst STRING")
    depths = lambda starts: {r.node: r.depth for r in g.click_depths(edges, starts).collect()}
    assert depths(["a"]) == {"a": 0, "b": 1, "c": 2, "d": 3, "x": None, "s": None, "y": None, "z": None}
    assert depths(["a", "s", "s", "unlinked"]) == {"a": 0, "s": 0, "b": 1, "c": 1, "d": 2, "x": None, "y": None, "z": None}
    assert set(depths([]).values()) == {None}
