"""Small patterns beyond triangles: shared neighbours and connected sets of four vertices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.edges import degrees, endpoints
from trigon.operators.skew import hot_vertices, salted_join
from trigon.operators.triangles import Oriented, common_heads, edge_support, list_heads, out_neighbors


PAIRS_PER_TASK = 1_000_000
"""About so many pairs of neighbours are counted in one task."""


def shared_neighbors(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, a, b, common_neighbors]`` for every pair ``a < b`` two steps apart, joined or not.

    Each vertex brings together all pairs of its neighbours. A hub's list is
    cut into blocks: each block meets the whole list in a task of its own.

    There are far more pairs than edges, so their number decides on the number of
    tasks that count them. However large the graph, a task then needs the same memory.
    """
    keys = list(keys)
    spark = edges.sparkSession
    ends = session.materialize(endpoints(edges, keys))
    deg = ends.groupBy(*keys, "vertex").agg(F.count(F.lit(1)).alias("degree"))
    hot = session.materialize(hot_vertices(deg, keys, session.hot_degree(spark), session.max_hot_vertices(spark)))
    first, second = (ends.select(*keys, F.col("vertex").alias("middle"), F.col("other").alias(name)) for name in ("a", "b"))
    pairs = salted_join(first, second, hot, keys, "middle", spread=["a"]).where("a < b")
    found = deg.agg(F.sum(F.expr("degree * (degree - 1) div 2"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-found // PAIRS_PER_TASK))
    return pairs.repartition(tasks, *keys, "a", "b").groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("common_neighbors"))


def suggest_links(edges: DataFrame, k: int, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, vertex, rank, candidate, common_neighbors]``: up to ``k`` new links for each vertex.

    Candidates are not yet joined to the vertex. Those with the most shared
    neighbours come first, ties by ascending id.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    keys = list(keys)
    joined = edges.select(*keys, F.col("u").alias("a"), F.col("v").alias("b"))
    open_pairs = shared_neighbors(edges, keys).join(joined, [*keys, "a", "b"], "left_anti")
    both_ways = F.array(
        F.struct(F.col("a").alias("vertex"), F.col("b").alias("candidate")),
        F.struct(F.col("b").alias("vertex"), F.col("a").alias("candidate")),
    )
    order = Window.partitionBy(*keys, "vertex").orderBy(F.desc("common_neighbors"), "candidate")
    ranked = open_pairs.select(*keys, F.inline(both_ways), "common_neighbors").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*keys, "vertex", "rank", "candidate", "common_neighbors")


def edges_with_degrees(oriented: Oriented) -> DataFrame:
    """``[*keys, x, y, x_degree, y_degree]``: oriented edges with the degrees of both ends."""
    keys = list(oriented.keys)
    tails = oriented.degrees.select(*keys, F.col("vertex").alias("x"), F.col("degree").alias("x_degree"))
    return oriented.edges.join(tails, [*keys, "x"]).select(*keys, "x", "y", "x_degree", "y_degree")


def _four_cliques(oriented: Oriented, common: DataFrame) -> DataFrame:
    """``[*keys, cliques]``: each set of four mutual neighbours is found at its first two vertices.

    ``common`` is ``common_heads`` of the graph. Its arrays are sorted like the orientation,
    so the fourth vertex comes after the third: only the rest of the array is sent on.
    """
    keys = list(oriented.keys)
    thirds = common.select(*keys, "x", "y", "common", F.posexplode("common").alias("at", "z")).where(
        F.col("at") < F.size("common") - 1
    ).select(*keys, "x", "y", "z", F.expr("slice(common, at + 2, size(common) - at - 1)").alias("rest"))
    of_z = out_neighbors(oriented.edges, keys).select(*keys, F.col("x").alias("z"), F.col("_out").alias("after_z"))
    closed = salted_join(thirds, of_z, oriented.hot, keys, "z", spread=["x", "y"])
    return closed.groupBy(*keys).agg(F.sum(F.size(F.array_intersect("rest", "after_z"))).alias("cliques"))


def _four_cycles(oriented: Oriented, ends: DataFrame) -> DataFrame:
    """``[*keys, cycles]``: closed paths over four edges, with or without further edges inside.

    Each is counted at its highest vertex in the order by degree and id: any
    two paths of two edges from there to the same lower vertex make one. As
    paths start upwards, a hub has few of them.
    """
    keys = list(oriented.keys)
    upwards = ends.select(*keys, F.col("x").alias("middle"), F.col("y").alias("end"), F.col("y_degree").alias("degree"))
    downwards = ends.select(*keys, F.col("y"), F.col("x"), F.col("x_degree"))
    tops = upwards.withColumnsRenamed({"end": "top", "degree": "top_degree"})
    lower = (F.col("degree") < F.col("top_degree")) | ((F.col("degree") == F.col("top_degree")) & (F.col("end") < F.col("top")))
    paths = salted_join(upwards.unionAll(downwards), tops, oriented.hot, keys, "middle", spread=["end"]).where(lower)
    pairs = paths.groupBy(*keys, "top", "end").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(*keys).agg(F.sum(F.expr("n * (n - 1) div 2")).alias("cycles"))


def support_profile(oriented: Oriented, ends: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``[*keys, edges, triangles, shared_pairs, tails, walks]`` of each graph with edges.

    ``shared_pairs`` are pairs of triangles with a common edge, ``tails``
    triangles with one more edge at a corner, ``walks`` pairs of edges at both
    ends of an edge. ``triangles`` are the graph's triangles if already listed.
    """
    keys = list(oriented.keys)
    support = edge_support(oriented, triangles).withColumnsRenamed({"u": "low", "v": "high"})
    sized = ends.select(*keys, F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high"), "x_degree", "y_degree")
    n = F.col("triangles")
    return support.join(sized, [*keys, "low", "high"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("edges"),
        F.expr("sum(triangles) div 3").alias("triangles"),
        F.sum(F.expr("triangles * (triangles - 1) div 2")).alias("shared_pairs"),
        # A corner lies on two edges of its triangle.
        F.expr("sum(triangles * (x_degree + y_degree - 4)) div 2").alias("tails"),
        F.sum((F.col("x_degree") - 1) * (F.col("y_degree") - 1)).alias("walks"),
    )


def four_vertex_motifs(oriented: Oriented) -> DataFrame:
    """``[*keys, paths, stars, cycles, tailed_triangles, diamonds, cliques]`` of each graph with edges.

    Every connected set of four vertices counts once, by all edges among them.
    Patterns are first counted wherever their edges occur; then those that lie
    inside a denser pattern are taken off, the densest first.
    """
    keys = list(oriented.keys)
    ends = session.materialize(edges_with_degrees(oriented))
    d = F.col("degree").cast("decimal(19,0)")
    stars = oriented.degrees.groupBy(*keys).agg(F.sum(F.floor(d * (F.col("degree") - 1) * (F.col("degree") - 2) / 6)).cast("decimal(38,0)").alias("all_stars"))
    common = session.materialize(common_heads(oriented))
    found = support_profile(oriented, ends, list_heads(common, keys)).join(stars, keys)
    found = found.join(_four_cliques(oriented, common), keys, "left").join(_four_cycles(oriented, ends).withColumnRenamed("cycles", "all_cycles"), keys, "left")
    found = found.na.fill(0, ["cliques", "all_cycles"])
    found = found.withColumn("diamonds", F.expr("shared_pairs - 6 * cliques"))
    found = found.withColumn("cycles", F.expr("all_cycles - diamonds - 3 * cliques"))
    found = found.withColumn("tailed_triangles", F.expr("tails - 4 * diamonds - 12 * cliques"))
    return found.select(
        *keys,
        F.expr("walks - 3 * triangles - 4 * cycles - 2 * tailed_triangles - 6 * diamonds - 12 * cliques").alias("paths"),
        F.expr("all_stars - tailed_triangles - 2 * diamonds - 4 * cliques").cast("decimal(38,0)").alias("stars"),
        "cycles", "tailed_triangles", "diamonds", "cliques",
    )
