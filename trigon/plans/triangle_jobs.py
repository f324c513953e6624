"""Jobs that count, list and profile triangles and wedges.

Table graphs read ``edge_pairs``; text graphs read their delivered lines,
skipping bad ones. Counts use the degree-ordered neighbour intersection of
``trigon.operators.triangles``, which stays exact and balanced when one
vertex touches a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.hashing import residue
from trigon.operators.profile import local_clustering
from trigon.operators.triangles import (
    count_in_groups,
    count_triangles,
    list_triangles,
    ordered_wedges as wedge_paths,
    orient,
    triangles_per_edge as triangles_of_edges,
    triangles_per_vertex as vertex_triangles,
    wedge_counts,
)
from trigon.plans.common import (
    every_graph_edges,
    open_tables,
    quarantine_text_lines,
    table_edges,
    text_edges,
    zero_fill,
)
from trigon.sources.tables import TABLE, TEXT


def triangle_count_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact triangle count of each table graph; 0 for a graph without edges."""
    t = open_tables(spark, root)
    counts = count_triangles(table_edges(t))
    return zero_fill(t.graph_ids(TABLE).join(counts, "graph_id", "left"), "triangles")


def triangle_count_exact_text(spark: SparkSession, root: str,
                              quarantine: str | None = None) -> DataFrame:
    """Edges, vertices and exact triangles of each text graph from its raw lines.

    Bad lines are set aside in a quarantine table (``quarantine``, or a fresh
    folder under the shared root) and take no part in the count.
    """
    t = open_tables(spark, root)
    quarantine_text_lines(t, quarantine)
    oriented = orient(text_edges(t))
    sizes = oriented.canonical.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edges"))
    verts = oriented.degrees.groupBy("graph_id").agg(F.count(F.lit(1)).alias("vertices"))
    counts = count_in_groups(oriented)
    joined = (
        t.graph_ids(TEXT).join(sizes, "graph_id", "left").join(verts, "graph_id", "left")
        .join(counts, "graph_id", "left")
    )
    return zero_fill(joined, "edges", "vertices", "triangles").select(
        "graph_id", "edges", "vertices", "triangles"
    )


def closed_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Every triangle of each table graph once, ``u < v < w``."""
    return list_triangles(table_edges(open_tables(spark, root)))


def closed_triangles_text(spark: SparkSession, root: str) -> DataFrame:
    """Every triangle of each text graph once, from its raw delivered lines."""
    return list_triangles(text_edges(open_tables(spark, root)))


def triangles_per_vertex(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each vertex of each table graph, 0 allowed."""
    per_vertex = vertex_triangles(table_edges(open_tables(spark, root)))
    return per_vertex.select("graph_id", "vertex", "triangles")


def triangles_per_edge(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each canonical edge (its support), per table graph."""
    return triangles_of_edges(table_edges(open_tables(spark, root)))


def ordered_wedges(spark: SparkSession, root: str) -> DataFrame:
    """Every two-edge path ``u - v - w`` with ``u < v < w`` in each table graph."""
    return wedge_paths(table_edges(open_tables(spark, root)))


def wedge_count(spark: SparkSession, root: str) -> DataFrame:
    """Connected triples and id-ordered paths of every graph, text and table."""
    t = open_tables(spark, root)
    counts = wedge_counts(every_graph_edges(t))
    joined = t.graph_ids().join(counts, "graph_id", "left")
    return zero_fill(joined, "wedges", "ordered_wedges").select("graph_id", "wedges", "ordered_wedges")


def local_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are joined, per table graph."""
    per_vertex = vertex_triangles(table_edges(open_tables(spark, root)))
    return local_clustering(per_vertex).select(
        "graph_id", "vertex", "degree", "triangles", "coefficient"
    )


def global_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Transitivity ``3 T / wedges`` of every graph; null without wedges."""
    t = open_tables(spark, root)
    oriented = orient(every_graph_edges(t))
    tri = count_in_groups(oriented)
    wed = wedge_counts(oriented.canonical).select("graph_id", "wedges")
    joined = zero_fill(
        t.graph_ids().join(tri, "graph_id", "left").join(wed, "graph_id", "left"),
        "triangles", "wedges",
    )
    transitivity = F.when(F.col("wedges") > 0, 3 * F.col("triangles") / F.col("wedges"))
    return joined.select("graph_id", "triangles", "wedges", transitivity.cast("double").alias("transitivity"))


def congruent_edge_count(spark: SparkSession, root: str) -> DataFrame:
    """Edges and triangles whose vertices are congruent mod 8191, per graph.

    These survive every colouring of the colour hash. A triangle's vertices
    share one residue exactly when its three edges are congruent, so the
    triangles are counted on the congruent subgraph alone.
    """
    t = open_tables(spark, root)
    congruent = every_graph_edges(t).where(residue(F.col("u")) == residue(F.col("v")))
    sizes = congruent.groupBy("graph_id").agg(F.count(F.lit(1)).alias("congruent_edges"))
    tri = count_triangles(congruent).withColumnRenamed("triangles", "congruent_triangles")
    joined = t.graph_ids().join(sizes, "graph_id", "left").join(tri, "graph_id", "left")
    return zero_fill(joined, "congruent_edges", "congruent_triangles").select(
        "graph_id", "congruent_edges", "congruent_triangles"
    )
