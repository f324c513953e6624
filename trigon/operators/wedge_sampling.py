"""Triangle estimates from a uniform sample of two-edge paths, none of which is ever listed.

A vertex of degree d is the middle of d(d-1)/2 paths. Laid end to end, the paths
of all vertices of a graph are numbered without writing them down: a draw is a
number, which leads to a part of the vertices, a vertex in that part, and two
places in the vertex's list of neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.edges import degrees as vertex_degrees
from trigon.operators.edges import endpoints
from trigon.operators.skew import SALT, hot_vertices, with_salts

Z = 1.96
"""Half-width of the confidence interval in standard deviations: 95 %."""


def _before(sizes: str, *group: str, order: str) -> Column:
    """Sum of ``sizes`` over the rows before this one."""
    window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(sizes).over(window), F.lit(0)).cast("bigint")


def draw_wedges(degrees: DataFrame, draws: int, seed: int, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, draw, vertex, first, second]``: middles and neighbour places of ``draws`` paths for each graph."""
    keys = list(keys)
    spark = degrees.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = degrees.where("degree > 1").select(
        *keys, "vertex", F.expr("degree * (degree - 1) div 2").alias("paths"), F.pmod(F.xxhash64("vertex"), F.lit(parts)).alias("part")
    )
    # One row for each part of each graph: few enough to compare every draw with all of them.
    sizes = paths.groupBy(*keys, "part").agg(F.sum("paths").alias("part_paths"))
    starts = session.materialize(sizes.withColumn("start", _before("part_paths", *keys, order="part")))
    totals = starts.groupBy(*keys).agg(F.sum("part_paths").alias("total"))
    number = F.pmod(F.xxhash64(F.lit(seed), *keys, "draw"), F.col("total"))
    drawn = totals.crossJoin(spark.range(draws).withColumnRenamed("id", "draw")).select(*keys, "draw", number.alias("number"))
    at = starts.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    inside = (F.col("number") >= F.col("start")) & (F.col("number") < F.col("start") + F.col("part_paths"))
    in_part = drawn.join(at, [*same, inside]).select(*keys, "part", "draw", (F.col("number") - F.col("start")).alias("place"))
    # Within a part, a draw belongs to the last vertex that begins at or before its place.
    begins = paths.select(*keys, "part", F.lit(None).cast("bigint").alias("draw"), _before("paths", *keys, "part", order="vertex").alias("place"), "vertex")
    both = begins.unionByName(in_part.withColumn("vertex", F.lit(None).cast("bigint")))
    so_far = Window.partitionBy(*keys, "part").orderBy("place", F.asc_nulls_first("draw")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(
        *keys, "draw", F.last("vertex", True).over(so_far).alias("vertex"),
        (F.col("place") - F.last(F.when(F.col("draw").isNull(), F.col("place")), True).over(so_far)).alias("path"),
    ).where("draw IS NOT NULL")
    # Paths of a vertex are numbered (0,1), (0,2), (1,2), (0,3), ...; the root may be off by one.
    root = F.floor((1 + F.sqrt(1 + 8 * F.col("path").cast("double"))) / 2)
    found = found.withColumn("guess", root)
    second = F.expr("CASE WHEN guess * (guess - 1) div 2 > path THEN guess - 1 WHEN guess * (guess + 1) div 2 <= path THEN guess + 1 ELSE guess END")
    return found.withColumn("second", second).select(
        *keys, "draw", "vertex", F.expr("path - second * (second - 1) div 2").alias("first"), "second"
    )


def wedge_sample(edges: DataFrame, draws: int, seed: int, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, wedges, draws, closed, estimate, low, high]`` of each graph that has a two-edge path.

    ``closed`` are drawn paths whose ends are joined. The interval is Wilson's,
    scaled to triangles; it holds the exact count for about 95 % of seeds.
    """
    if draws < 1:
        raise ValueError(f"draws must be at least 1, got {draws}")
    keys = list(keys)
    spark = edges.sparkSession
    edges = session.materialize(edges.select(*keys, "u", "v"))
    degrees = session.materialize(vertex_degrees(edges, keys))
    hot = session.materialize(hot_vertices(degrees, keys, session.hot_degree(spark), session.max_hot_vertices(spark)))
    drawn = session.materialize(draw_wedges(degrees, draws, seed, keys))
    # Neighbours are numbered only where something was drawn. A hub's list is numbered in several pieces.
    ends = with_salts(endpoints(edges, keys).join(drawn.select(*keys, "vertex").distinct(), [*keys, "vertex"]), hot, keys, "vertex", "other")
    pieces = ends.groupBy(*keys, "vertex", SALT).agg(F.count(F.lit(1)).alias("n"))
    offsets = pieces.select(*keys, "vertex", SALT, _before("n", *keys, "vertex", order=SALT).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*keys, "vertex", SALT).orderBy("other")) - 1
    listed = ends.withColumn("within", within).join(offsets, [*keys, "vertex", SALT]).select(
        *keys, "vertex", (F.col("offset") + F.col("within")).alias("place"), "other"
    )
    places = drawn.select(*keys, "draw", "vertex", F.explode(F.array("first", "second")).alias("place"))
    pairs = places.join(listed, [*keys, "vertex", "place"]).groupBy(*keys, "draw").agg(F.min("other").alias("u"), F.max("other").alias("v"))
    closed = pairs.join(edges, [*keys, "u", "v"], "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("closed"))
    wedges = degrees.groupBy(*keys).agg(F.sum(F.expr("degree * (degree - 1) div 2")).alias("wedges")).where("wedges > 0")
    counted = wedges.join(closed, keys, "left").select(*keys, "wedges", F.lit(draws).cast("bigint").alias("draws"), F.coalesce("closed", F.lit(0)).alias("closed"))
    share, third = F.col("closed") / draws, F.col("wedges") / 3
    middle = (share + Z * Z / (2 * draws)) / (1 + Z * Z / draws)
    half = Z * F.sqrt(share * (1 - share) / draws + Z * Z / (4 * draws * draws)) / (1 + Z * Z / draws)
    return counted.select(
        *keys, "wedges", "draws", "closed", (third * share).alias("estimate"),
        # The interval holds the share itself, also where rounding would leave it out.
        (third * F.least(middle - half, share)).alias("low"), (third * F.greatest(middle + half, share)).alias("high"),
    )
