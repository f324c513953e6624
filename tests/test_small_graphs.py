"""Exact counts, estimators and parsing on small graphs the tests build."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trigon.operators.edges import canonical_edges, degrees, parse_edges, bad_lines
from trigon.operators.sampling import balanced_partitions, check_params, trial_params
from trigon.operators.skew import salted_join
from trigon.operators.triangles import (
    count_in_groups,
    count_triangles,
    list_triangles,
    orient,
    ordered_wedges,
    triangles_per_edge,
    triangles_per_vertex,
    wedge_counts,
)

MAX_ID = 9223372036854775807

GRAPHS = {
    "empty": ([], 0),
    "triangle": ([(1, 2), (2, 3), (1, 3)], 1),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    "star": ([(5, 1), (5, 2), (5, 8), (5, 9)], 0),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 2),
    "bowtie": ([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)], 2),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 1),
    "negative": ([(-7, -3), (-3, 1), (-7, 1)], 1),
    "congruent": ([(0, 8191), (8191, 16382), (0, 16382)], 1),
    "extreme": ([(0, 1), (1, MAX_ID), (0, MAX_ID)], 1),
    "k5": ([(a, b) for a in range(5) for b in range(a + 1, 5)], 10),
}


def raw_pairs(spark, graphs: dict[int, list[tuple[int, int]]]):
    rows = [(g, s, d) for g, edges in graphs.items() for s, d in edges]
    return spark.createDataFrame(rows, "graph_id bigint, src bigint, dst bigint")


def brute_force(edges: list[tuple[int, int]]) -> int:
    simple = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    verts = sorted({x for e in simple for x in e})
    return sum(
        1 for a, b, c in itertools.combinations(verts, 3)
        if (a, b) in simple and (b, c) in simple and (a, c) in simple
    )


@pytest.fixture(scope="module")
def named(spark):
    ids = {name: i for i, name in enumerate(GRAPHS)}
    raw = raw_pairs(spark, {ids[n]: e for n, (e, _) in GRAPHS.items()})
    return ids, raw


def test_exact_counts(spark, named):
    ids, raw = named
    got = {r.graph_id: r.triangles for r in count_triangles(canonical_edges(raw)).collect()}
    for name, (_, expected) in GRAPHS.items():
        assert got.get(ids[name], 0) == expected, name


def test_listing_and_supports_agree(spark, named):
    ids, raw = named
    edges = canonical_edges(raw)
    listed = list_triangles(edges).collect()
    assert all(r.u < r.v < r.w for r in listed)
    per_graph = {}
    for r in listed:
        per_graph[r.graph_id] = per_graph.get(r.graph_id, 0) + 1
    support = triangles_per_edge(edges).groupBy("graph_id").agg(F.sum("triangles").alias("s")).collect()
    vertex = triangles_per_vertex(edges).groupBy("graph_id").agg(F.sum("triangles").alias("s")).collect()
    for rows in (support, vertex):
        for r in rows:
            assert r.s == 3 * per_graph.get(r.graph_id, 0)


def test_wedges(spark, named):
    ids, raw = named
    edges = canonical_edges(raw)
    counts = {r.graph_id: (r.wedges, r.ordered_wedges) for r in wedge_counts(edges).collect()}
    assert counts[ids["k5"]] == (30, 10)
    assert counts[ids["star"]] == (6, 4)
    listed = ordered_wedges(edges).where(F.col("graph_id") == ids["square"]).collect()
    assert sorted((r.u, r.v, r.w) for r in listed) == [(1, 2, 3), (2, 3, 4)]


def test_hub_is_salted_and_exact(spark):
    """A wheel: hub 500 joined to a ring of 300 vertices; 300 triangles."""
    n = 300
    ring = [(i, i % n + 1) for i in range(1, n + 1)]
    spokes = [(500, i) for i in range(1, n + 1)] + [(i, 500) for i in range(1, n + 1, 7)]
    raw = raw_pairs(spark, {1: ring + spokes})
    edges = canonical_edges(raw)
    spark.conf.set("trigon.hotDegree", "40")
    try:
        oriented = orient(edges)
        hot = oriented.hot.collect()
        assert [(r.vertex, r._salts) for r in hot] == [(500, 8)]
        assert count_in_groups(oriented).collect()[0].triangles == n
        assert list_triangles(edges).count() == n
        assert ordered_wedges(edges).count() == brute_wedges(ring + spokes)
    finally:
        spark.conf.unset("trigon.hotDegree")


def brute_wedges(edges):
    simple = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    lower, higher = {}, {}
    for a, b in simple:
        higher[a] = higher.get(a, 0) + 1
        lower[b] = lower.get(b, 0) + 1
    return sum(lower.get(v, 0) * higher.get(v, 0) for v in set(lower) | set(higher))


EXPLICIT = [
    ("k5", 2, 1, 0, 4),
    ("triangle", 4, 1, 0, 0),
    ("negative", 4, 1, 7, 16),
    ("negative", 4, 1, 0, 0),
    ("congruent", 8, 3909, 6280, 64),
    ("extreme", 1, 8190, 1, 1),
]


def test_settings_are_rejected_before_work():
    for bad in ((0, 1), (1, 0), (9000, 1), (-2, 3)):
        with pytest.raises(ValueError):
            check_params(*bad)
    check_params(9000, 1, coloring=False)


def test_trial_coefficients(spark):
    rows = trial_params(spark, 5, 42).orderBy("run").collect()
    assert [(r.a, r.b) for r in rows] == [(3909, 6280), (4400, 3024), (6323, 637), (1030, 4246), (258, 1968)]


def test_balanced_partitions(spark):
    edges = spark.range(1, 2001).select(
        F.lit(1).cast("bigint").alias("graph_id"), F.col("id").alias("u"), (F.col("id") + 5000).alias("v")
    )
    sizes = balanced_partitions(edges, 7).groupBy("grp").count().collect()
    counts = sorted(r["count"] for r in sizes)
    assert len(counts) == 7 and sum(counts) == 2000 and counts[-1] - counts[0] <= 1


# (graph -> edge list) with repeats, reversals and self-loops, ids in a small range.
graph_lists = st.lists(
    st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=30),
    min_size=1, max_size=8,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph_lists)
def test_exact_count_matches_brute_force(spark, graphs):
    raw = raw_pairs(spark, dict(enumerate(graphs)))
    got = {r.graph_id: r.triangles for r in count_triangles(canonical_edges(raw)).collect()}
    for g, edges in enumerate(graphs):
        assert got.get(g, 0) == brute_force(edges)


PARSE_CASES = [
    ("1,2", (1, 2), (1, 2), None),
    ("-5, +6", (-5, 6), (-5, 6), None),
    ("007,\t8 \r", (7, 8), (7, 8), None),
    ("4_000_123_456,1", (4000123456, 1), (4000123456, 1), None),
    ("-9223372036854775808,9223372036854775807", (-9223372036854775808, MAX_ID), (-9223372036854775808, MAX_ID), None),
    ("1,2,3", None, (1, 2), "field_count"),
    ("12,34,", None, (12, 34), "field_count"),
    ("", None, None, "blank"),
    (" \t ", None, None, "blank"),
    ("7", None, None, "field_count"),
    ("src,dst", None, None, "not_integer"),
    ("1 2", None, None, "field_count"),
    ("1;2", None, None, "field_count"),
    ("1.0,2", None, None, "not_integer"),
    ("0x1f,2", None, None, "not_integer"),
    ("1__0,2", None, None, "not_integer"),
    ("_1,2", None, None, "not_integer"),
    ("1_,2", None, None, "not_integer"),
    ("- 5,2", None, None, "not_integer"),
    ("+-5,2", None, None, "not_integer"),
    ("NULL,2", None, None, "not_integer"),
    ("1 0,2", None, None, "not_integer"),
    ("１２,3", None, None, "not_integer"),
    (" 12,3", None, None, "not_integer"),
    ("12​,3", None, None, "not_integer"),
    ("9223372036854775808,1", None, None, "out_of_range"),
    ("1,-9223372036854775809", None, None, "out_of_range"),
    ("<html><body>upstream error</body></html>", None, None, "field_count"),
]


def test_parser_cases(spark):
    lines = spark.createDataFrame(
        [(i, v) for i, (v, *_rest) in enumerate(PARSE_CASES)], "line_id bigint, value string"
    )
    strict = {r.line_id: (r.src, r.dst) for r in parse_edges(lines).collect()}
    loose = {r.line_id: (r.src, r.dst) for r in parse_edges(lines, extra_fields="ignore").collect()}
    reasons = {r.line_id: r.reason for r in bad_lines(lines).collect()}
    for i, (value, want_strict, want_loose, reason) in enumerate(PARSE_CASES):
        assert strict.get(i) == want_strict, value
        assert loose.get(i) == want_loose, value
        assert reasons.get(i) == reason, value


def test_degrees_count_distinct_neighbours(spark, named):
    ids, raw = named
    deg = {(r.graph_id, r.vertex): r.degree for r in degrees(canonical_edges(raw)).collect()}
    assert deg[(ids["dirty"], 1)] == 2 and (ids["dirty"], 3) in deg
    assert deg[(ids["star"], 5)] == 4


def test_joins_on_a_vertex_sort_by_it_first(spark):
    edges = spark.createDataFrame([(1, 2, 3), (1, 2, 4), (1, 3, 4)], "graph_id long, u long, v long")
    oriented = orient(edges)
    sizes = oriented.degrees.withColumnRenamed("vertex", "v")
    joined = salted_join(edges, sizes, oriented.hot, ["graph_id"], "v", spread=["u"])
    assert joined.columns[0] == "v"
    assert sorted(r.degree for r in joined.collect()) == [2, 2, 2]
