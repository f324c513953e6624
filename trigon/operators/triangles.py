"""Exact triangle counting and listing on canonical edges.

Plan: orient every canonical edge from its lower to its higher endpoint in
the order ``(degree, id)``. Each vertex then has at most ``sqrt(2m)``
out-neighbours, and each triangle has exactly one vertex ``x`` pointing to
both others ``y -> z``: it is found once, on edge ``x -> y``, as an element
of ``N+(x) ∩ N+(y)``.

The count joins each oriented edge to the out-neighbour arrays of both
ends and sums ``size(array_intersect(...))``. No wedge is ever a row, so the
shuffles carry edges and bounded arrays. The join on the head ``y`` (whose
in-degree is unbounded for a hub) is salted; the join on the tail ``x``
holds at most ``sqrt(2m)`` rows per key.

Grouped counting (per colour class, per edge bucket, per run) reuses one
orientation of the whole graph: any total order counts every triangle of a
subgraph exactly once, and out-degrees in a subgraph are no larger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.edges import degrees as vertex_degrees
from trigon.operators.skew import hot_vertices, salted_join


@dataclass(frozen=True)
class Oriented:
    """A degree-oriented graph: edges ``[*keys, x, y]`` from lower to higher.

    ``canonical``, ``edges``, ``degrees`` and ``hot`` are materialized in the
    shared checkpoint folder: every count reads them from there instead of
    recomputing the parse, the dedup and the degree joins once per plan
    branch.
    """

    canonical: DataFrame
    edges: DataFrame
    degrees: DataFrame
    hot: DataFrame
    keys: tuple[str, ...]

    @cached_property
    def triangles(self) -> DataFrame:
        """``[*keys, triangles]`` of the whole graph, counted once for all its readers."""
        return session.materialize(count_in_groups(self))


def orient(edges: DataFrame, keys: Sequence[str] = ("graph_id",),
           hot_degree: int | None = None, max_hot: int | None = None) -> Oriented:
    """Orient canonical edges ``[*keys, u, v]`` by ``(degree, id)``.

    Extra columns of ``edges`` are carried to the oriented rows.
    """
    spark = edges.sparkSession
    keys = tuple(keys)
    hot_degree = hot_degree or session.hot_degree(spark)
    max_hot = max_hot or session.max_hot_vertices(spark)
    edges = session.materialize(edges)
    deg = session.materialize(vertex_degrees(edges.select(*keys, "u", "v"), keys))
    hot = session.materialize(hot_vertices(deg, keys, hot_degree, max_hot))
    du = deg.select(*keys, F.col("vertex").alias("u"), F.col("degree").alias("_du"))
    dv = deg.select(*keys, F.col("vertex").alias("v"), F.col("degree").alias("_dv"))
    with_du = salted_join(edges, du, hot, keys, "u", spread=["v"])
    with_both = salted_join(with_du, dv, hot, keys, "v", spread=["u"])
    u, v, d_u, d_v = F.col("u"), F.col("v"), F.col("_du"), F.col("_dv")
    u_first = (d_u < d_v) | ((d_u == d_v) & (u < v))
    extra = [c for c in edges.columns if c not in (*keys, "u", "v")]
    oriented = with_both.select(
        *keys,
        F.when(u_first, u).otherwise(v).alias("x"),
        F.when(u_first, v).otherwise(u).alias("y"),
        F.when(u_first, d_v).otherwise(d_u).alias("y_degree"),
        *extra,
    )
    return Oriented(edges, session.materialize(oriented), deg, hot, keys)


def by_tail(oriented: Oriented) -> DataFrame:
    """``oriented.edges`` hash-partitioned by ``[*keys, x]``, before any expansion.

    Grouping a tail's out-edges then needs no shuffle, also after crossing
    with a broadcast trial table (which keeps the partitioning of its big
    side): the estimators shuffle ``m`` edges once instead of ``m`` times
    the number of trials. A tail has at most ``sqrt(2m)`` out-edges, so no
    partition key is a hub.

    The partition count is given explicitly (``trigon.tailPartitions``,
    by default ``spark.sql.shuffle.partitions``): adaptive execution would
    size the partitions by the edges shuffled here, but each task then does
    the work of every trial.
    """
    keys = list(oriented.keys)
    partitions = session.tail_partitions(oriented.edges.sparkSession)
    return oriented.edges.repartition(partitions, *keys, "x")


def out_neighbors(edges: DataFrame, gkeys: Sequence[str]) -> DataFrame:
    """``[*gkeys, x, _out]``: each tail's heads in every group, sorted like the orientation, by (degree, id).

    Spark sorts the edges to group them. With ``x`` first, most comparisons end at that column.
    """
    ranked = F.sort_array(F.collect_list(F.struct("y_degree", "y")))
    return edges.groupBy("x", *gkeys).agg(ranked.alias("_ranked")).select(*gkeys, "x", F.col("_ranked.y").alias("_out"))


def _closing_arrays(oriented: Oriented, edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Oriented edges ``[*keys, *group_keys, x, y, nx, ny]`` with out-neighbour arrays.

    Out-neighbours are sorted like the orientation, by (degree, id). A triangle
    through ``x -> y`` closes at a later one, so ``nx`` holds only those after
    ``y``, and the last edge of each ``x`` is not sent at all.
    """
    keys = list(oriented.keys)
    gkeys = keys + list(group_keys)
    # Both sides of the closing join read these arrays; stored, they are built once.
    out = session.materialize(out_neighbors(edges, gkeys))
    head = out.select(*gkeys, F.col("x").alias("y"), F.col("_out").alias("ny"))
    # Exploding each tail's array gives back its edges with N+(x) attached,
    # so no join on x is needed; only tails with two out-edges can close.
    tails = (
        out.where(F.size("_out") >= 2)
        .select(*gkeys, "x", "_out", F.posexplode("_out").alias("_at", "y"))
        .where(F.col("_at") < F.size("_out") - 1)
        .select(*gkeys, "x", F.expr("slice(_out, _at + 2, size(_out) - _at - 1)").alias("nx"), "y")
    )
    return salted_join(tails, head, oriented.hot, keys, "y", spread=["x"], extra_keys=group_keys)


def count_in_groups(oriented: Oriented, edges: DataFrame | None = None,
                    group_keys: Sequence[str] = ()) -> DataFrame:
    """``[*keys, *group_keys, triangles]`` counting triangles inside each group.

    ``edges`` are rows of ``oriented.edges`` (possibly repeated per run and
    filtered) carrying ``group_keys``; a triangle counts in a group when all
    three of its edges carry that group. Groups whose edges close no
    triangle are absent; callers left-join them from their group list.
    """
    edges = oriented.edges if edges is None else edges
    gkeys = list(oriented.keys) + list(group_keys)
    closing = _closing_arrays(oriented, edges, group_keys)
    return closing.groupBy(*gkeys).agg(
        F.sum(F.size(F.array_intersect("nx", "ny"))).cast("bigint").alias("triangles")
    )


def common_heads(oriented: Oriented, edges: DataFrame | None = None,
                 group_keys: Sequence[str] = ()) -> DataFrame:
    """``[*keys, *group_keys, x, y, common]``: the vertices that both ends of an edge point to, sorted like the orientation.

    Each triangle is one element of one ``common``; edges that close none have no row.
    """
    closing = _closing_arrays(oriented, oriented.edges if edges is None else edges, group_keys)
    found = closing.select(*oriented.keys, *group_keys, "x", "y", F.array_intersect("nx", "ny").alias("common"))
    return found.where(F.size("common") > 0)


def list_heads(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``[*keys, u, v, w]``: the triangles of ``common_heads``, each once, ``u < v < w`` by id."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    low = F.least(x, y, z)
    high = F.greatest(x, y, z)
    mid = F.greatest(F.least(x, y), F.least(F.greatest(x, y), z))
    each = found.select(*keys, "x", "y", F.explode("common").alias("z"))
    return each.select(*keys, low.alias("u"), mid.alias("v"), high.alias("w"))


def list_in_groups(oriented: Oriented, edges: DataFrame | None = None,
                   group_keys: Sequence[str] = ()) -> DataFrame:
    """``[*keys, *group_keys, u, v, w]``: each triangle once, ``u < v < w`` by id."""
    return list_heads(common_heads(oriented, edges, group_keys), [*oriented.keys, *group_keys])


def count_triangles(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, triangles]`` for canonical edges; keys without triangles are absent."""
    return count_in_groups(orient(edges, keys))


def list_triangles(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, u, v, w]``: every triangle of canonical edges once."""
    return list_in_groups(orient(edges, keys))


def triangles_per_vertex(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, vertex, degree, triangles]`` for every endpoint, 0 allowed."""
    keys = list(keys)
    oriented = orient(edges, keys)
    found = list_in_groups(oriented)
    per_vertex = (
        found.select(*keys, F.explode(F.array("u", "v", "w")).alias("vertex"))
        .groupBy(*keys, "vertex")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return oriented.degrees.join(per_vertex, keys + ["vertex"], "left").select(
        *keys, "vertex", "degree",
        F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles"),
    )


def triangles_per_edge(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, u, v, triangles]``: the support of every canonical edge, 0 allowed."""
    return edge_support(orient(edges, keys))


def edge_support(oriented: Oriented, triangles: DataFrame | None = None) -> DataFrame:
    """``triangles_per_edge`` of an oriented graph; ``triangles`` are its triangles if already listed."""
    keys = list(oriented.keys)
    found = list_in_groups(oriented) if triangles is None else triangles
    support = triangle_sides(found, keys).groupBy(*keys, "u", "v").agg(F.count(F.lit(1)).alias("triangles"))
    return oriented.canonical.select(*keys, "u", "v").join(support, keys + ["u", "v"], "left").select(
        *keys, "u", "v", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_sides(triangles: DataFrame, keys: Sequence[str], *extra: str) -> DataFrame:
    """``[*keys, u, v, *extra]``: one row for each edge of each triangle ``[*keys, u, v, w, *extra]``."""
    sides = F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (("u", "v"), ("u", "w"), ("v", "w"))])
    return triangles.select(*keys, *extra, F.inline(sides)).select(*keys, "u", "v", *extra)


def ordered_wedges(edges: DataFrame, keys: Sequence[str] = ("graph_id",),
                   spark: SparkSession | None = None) -> DataFrame:
    """``[*keys, u, v, w]``: every path ``u - v - w`` with ``u < v < w``.

    Its output is every pair of a lower and a higher neighbour of each
    middle vertex, so the join on the middle vertex is salted: a hub's lower
    edges are spread over tasks and its higher edges repeated per salt.
    """
    keys = list(keys)
    spark = spark or edges.sparkSession
    deg = vertex_degrees(edges.select(*keys, "u", "v"), keys)
    hot = hot_vertices(deg, keys, session.hot_degree(spark), session.max_hot_vertices(spark))
    lower = edges.select(*keys, F.col("u").alias("a"), F.col("v").alias("mid"))
    upper = edges.select(*keys, F.col("u").alias("mid"), F.col("v").alias("c"))
    paths = salted_join(lower, upper, hot, keys, "mid", spread=["a"])
    return paths.select(*keys, F.col("a").alias("u"), F.col("mid").alias("v"), F.col("c").alias("w"))


def wedge_counts(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, wedges, ordered_wedges]`` without listing any wedge.

    ``wedges`` sums ``d(d-1)/2``; ``ordered_wedges`` sums lower times higher
    neighbours of each vertex (paths centred strictly between their ends).
    """
    keys = list(keys)
    sides = F.array(
        F.struct(F.col("u").alias("vertex"), F.lit(0).alias("lower"), F.lit(1).alias("higher")),
        F.struct(F.col("v").alias("vertex"), F.lit(1).alias("lower"), F.lit(0).alias("higher")),
    )
    per_vertex = (
        edges.select(*keys, F.inline(sides))
        .groupBy(*keys, "vertex")
        .agg(F.sum("lower").cast("bigint").alias("lo"), F.sum("higher").cast("bigint").alias("hi"))
    )
    return per_vertex.groupBy(*keys).agg(
        F.sum(F.expr("(lo + hi) * (lo + hi - 1) div 2")).cast("bigint").alias("wedges"),
        F.sum(F.col("lo") * F.col("hi")).cast("bigint").alias("ordered_wedges"),
    )
