"""Graph profiles: degrees, hubs, clustering, raw-row hygiene."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trigon.operators.edges import degrees


def degree_distribution(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, degree, vertices]``: how many vertices have each degree."""
    keys = list(keys)
    return degrees(edges, keys).groupBy(*keys, "degree").agg(
        F.count(F.lit(1)).alias("vertices")
    )


def top_degrees(vertex_degrees: DataFrame, k: int, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """The ``k`` vertices of highest degree per graph, ties to the smaller id, with ``rank``.

    Each graph's vertices are first ranked in many even slices. Only the ``k``
    best of each slice are ranked again, so one large graph never lands whole
    in one task.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    keys = list(keys)
    best_first = [F.col("degree").desc(), F.col("vertex")]
    slices = int(vertex_degrees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_slice = Window.partitionBy(*keys, F.pmod(F.xxhash64("vertex"), F.lit(slices))).orderBy(*best_first)
    columns = vertex_degrees.columns
    vertex_degrees = vertex_degrees.withColumn("_rank", F.row_number().over(in_slice)).where(F.col("_rank") <= k).select(*columns)
    order = Window.partitionBy(*keys).orderBy(*best_first)
    return vertex_degrees.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def local_clustering(per_vertex: DataFrame) -> DataFrame:
    """Adds ``coefficient = triangles / (d(d-1)/2)``, null when ``d = 1``."""
    d = F.col("degree")
    pairs = d * (d - 1) / 2
    return per_vertex.withColumn(
        "coefficient", F.when(d > 1, F.col("triangles") / pairs).cast("double")
    )


def raw_row_profile(pairs: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, rows, null_rows, self_loops, duplicate_rows, reversed_pairs]`` of raw rows.

    Repeats and reversals are found by aggregation on the pair, never by a
    self-join, so a pair copied a million times costs one partial aggregate.
    """
    keys = list(keys)
    src, dst = F.col("src"), F.col("dst")
    null_row = src.isNull() | dst.isNull()
    totals = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(null_row, F.lit(1))).alias("null_rows"),
        F.count(F.when(~null_row & (src == dst), F.lit(1))).alias("self_loops"),
    )
    proper = pairs.where(src.isNotNull() & dst.isNotNull() & (src != dst))
    ordered = proper.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    per_edge = ordered.groupBy(
        *keys, F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")
    ).agg(
        F.count(F.lit(1)).alias("directions"),
        F.sum("copies").alias("copies"),
    )
    per_graph = per_edge.groupBy(*keys).agg(
        F.sum(F.col("copies") - F.col("directions")).alias("duplicate_rows"),
        F.count(F.when(F.col("directions") == 2, F.lit(1))).alias("reversed_pairs"),
    )
    return totals.join(per_graph, keys, "left").select(
        *keys, "rows", "null_rows", "self_loops",
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("reversed_pairs"), F.lit(0)).cast("bigint").alias("reversed_pairs"),
    )


def canonical_profile(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, canonical_edges, vertices, max_degree]`` of canonical edges."""
    keys = list(keys)
    counts = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("canonical_edges"))
    deg = degrees(edges, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vertices"), F.max("degree").alias("max_degree")
    )
    return counts.join(deg, keys)
