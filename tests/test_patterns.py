"""Patterns, cores, reach and sampling on small graphs the tests build, against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from trigon.operators import patterns
from trigon.operators.accuracy import colors_for_error, colour_survival
from trigon.operators.patterns import four_vertex_motifs, suggest_links
from trigon.operators.triangles import common_heads, orient
from trigon.operators.wedge_sampling import wedge_sample
from trigon.session import HOT_DEGREE_CONF, materialize


def drawn(seed: int, n: int, share: float) -> list[tuple[int, int]]:
    draw = random.Random(seed)
    return [pair for pair in itertools.combinations(range(-3, n - 3), 2) if draw.random() < share]


GRAPHS = {
    1: list(itertools.combinations(range(6), 2)),
    2: drawn(1, 16, 0.45),
    3: drawn(2, 30, 0.15) + [(100, v) for v in range(-3, 27)],  # a hub next to everything
    4: [*itertools.combinations(range(4), 2), *itertools.combinations(range(3, 8), 2)],  # two cliques with a common vertex
    5: [(1, 2), (2, 3), (3, 4), (4, 1)],
}


def neighbours(edges) -> dict[int, set[int]]:
    out = defaultdict(set)
    for u, v in edges:
        out[u].add(v)
        out[v].add(u)
    return out


@pytest.fixture(scope="module")
def edges(spark):
    """All graphs in one table; vertices of five neighbours already count as hubs."""
    spark.conf.set(HOT_DEGREE_CONF, "5")
    rows = [(g, min(e), max(e)) for g, graph in GRAPHS.items() for e in graph]
    yield materialize(spark.createDataFrame(rows, "graph_id long, u long, v long"))
    spark.conf.unset(HOT_DEGREE_CONF)


def peeled(graph) -> dict[tuple[int, int], int]:
    """Trussness by taking off edges one at a time."""
    left, out, k = {(min(e), max(e)) for e in graph}, {}, 2
    while left:
        near = neighbours(left)
        weak = [(u, v) for u, v in left if len(near[u] & near[v]) < k - 1]
        out |= dict.fromkeys(weak, k)
        left -= set(weak)
        k += not weak
    return out


def test_link_suggestions_equal_brute_force(edges):
    found = sorted(map(tuple, suggest_links(edges, 3).collect()))
    expected = []
    for g, graph in GRAPHS.items():
        near = neighbours(graph)
        for v in near:
            shared = [(-len(near[v] & near[c]), c) for c in near if c != v and c not in near[v] and near[v] & near[c]]
            expected += [(g, v, rank, c, -n) for rank, (n, c) in enumerate(sorted(shared)[:3], 1)]
    assert found == sorted(expected)


def test_four_vertex_shapes_equal_brute_force(edges):
    names = {(3, 2): "paths", (3, 3): "stars", (4, 2): "cycles", (4, 3): "tailed_triangles", (5, 3): "diamonds", (6, 3): "cliques"}
    found = {r.graph_id: r.asDict() for r in four_vertex_motifs(orient(edges)).collect()}
    for g, graph in GRAPHS.items():
        near, count = neighbours(graph), Counter()
        for four in itertools.combinations(near, 4):
            inside = [len(near[v] & set(four)) for v in four]
            if min(inside) and not (sum(inside) == 4):  # two separate edges are not connected
                count[names[sum(inside) // 2, max(inside)]] += 1
        assert {n: found[g][n] for n in names.values()} == {n: count[n] for n in names.values()}


def triangles_of(graph) -> list[tuple[int, ...]]:
    near = neighbours(graph)
    return [t for t in itertools.combinations(sorted(near), 3) if all(b in near[a] for a, b in itertools.combinations(t, 2))]


def test_wedge_samples_are_uniform_and_repeatable(edges):
    first, again = (sorted(map(tuple, wedge_sample(edges, 4000, 7).collect())) for _ in range(2))
    assert first == again
    for g, wedges, draws, closed, estimate, low, high in first:
        exact = len(triangles_of(GRAPHS[g]))
        assert wedges == sum(math.comb(len(n), 2) for n in neighbours(GRAPHS[g]).values()) and draws == 4000
        share = 3 * exact / wedges
        assert abs(closed - draws * share) <= 5 * math.sqrt(draws * share * (1 - share))
        assert low <= estimate <= high and estimate == pytest.approx(wedges * closed / draws / 3)


def test_colour_survival_equals_trying_shifts(spark):
    made_up = [(1, 0, 1, 2), (2, 5, 5 + 8191, 5 - 8191), (3, -7, -7 + 8191, 40), (3, 1, 2, 3)]
    found = {(r.graph_id, r.colors): r for r in colour_survival(spark.createDataFrame(made_up, "graph_id long, u long, v long, w long"), [1, 4, 5]).collect()}
    assert found[1, 4].bias == pytest.approx(1.998, abs=5e-4)
    assert all(found[g, 1].survival == 1 for g in (1, 2, 3)) and found[2, 5].survival == 1
    kept = 0
    for a in random.Random(4).sample(range(1, 8191), 60):  # a sample of the multipliers, with all shifts
        for b in range(8191):
            kept += sum(len({(a * x + b) % 8191 % 5 for x in triangle}) == 1 for triangle in ((-7, -7 + 8191, 40), (1, 2, 3)))
    assert found[3, 5].survival == pytest.approx(kept / (60 * 8191 * 2), rel=0.1)


def test_one_more_colour_breaks_the_error_bound(spark):
    rows = [(1, 0, 0), (2, 1, 0), (3, 1200, 0), (4, 1200, 90_000), (5, 10**13, 10**16), (6, 6000, 3)]
    found = colors_for_error(spark.createDataFrame(rows, "graph_id long, triangles long, shared_pairs long"), "0.1", 5).collect()
    assert len(found) == 12

    def breaks(t: int, pairs: int, c: int) -> bool:
        return 20 * (t * (c * c - 1) + 2 * pairs * (c - 1)) > t * t

    for r in found:
        if r.triangles == 0:
            assert r.colors is None and r.expected_error is None
            continue
        pairs = r.shared_pairs if r.method == "node_colors" else 0
        assert not breaks(r.triangles, pairs, r.colors) and r.expected_error <= 0.1
        assert breaks(r.triangles, pairs, r.colors + 1) or (r.method, r.colors) == ("node_colors", 8191)


def test_common_neighbours_hold_each_triangle_once_in_order(edges):
    found = common_heads(orient(edges)).collect()
    for g, graph in GRAPHS.items():
        near = neighbours(graph)
        place = {v: (len(near[v]), v) for v in near}
        rows = [[r.x, r.y, *r.common] for r in found if r.graph_id == g]
        assert all(row == sorted(row, key=place.get) for row in rows)
        triangles = Counter(frozenset((x, y, z)) for x, y, *common in rows for z in common)
        every = {frozenset((u, v, w)) for u, v in graph for w in near[u] & near[v]}
        assert triangles == Counter(every)


def test_many_shared_neighbours_are_counted_in_many_tasks(spark, monkeypatch):
    """A star of ten leaves joins 45 pairs of them."""
    monkeypatch.setattr(patterns, "PAIRS_PER_TASK", 3)
    star = spark.createDataFrame([(1, 0, leaf) for leaf in range(1, 11)], "graph_id long, u long, v long")
    found = patterns.shared_neighbors(star)
    assert found.rdd.getNumPartitions() == 15
    assert {(r.a, r.b): r.common_neighbors for r in found.collect()} == {(a, b): 1 for a in range(1, 11) for b in range(a + 1, 11)}
