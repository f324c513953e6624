"""Triangle counts that follow a growing graph: only what new edges close is counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.skew import hot_vertices, salted_join


def closed_by_batch(edges: DataFrame, batch: int, keys: Sequence[str] = ("graph_id",), within: Sequence[str] = ()) -> DataFrame:
    """``[*keys, *within, triangles]``: the triangles whose last edge came in ``batch``.

    ``edges`` holds ``[*keys, u, v, batch, *within]``; repeated rows count once.
    Edges are ordered by ``(batch, *within, u, v)`` and a triangle belongs to its
    last one, so the counts of all batches add up to the exact count. Each new edge
    looks at the neighbours of whichever end has fewer.
    """
    keys, within = list(keys), list(within)
    spark = edges.sparkSession
    placed = edges.where(F.col("batch") <= batch).select(*keys, "u", "v", F.struct("batch", *within).alias("at"))
    ends = placed.select(*keys, F.col("u").alias("end"), F.col("v").alias("other"), "at").union(
        placed.select(*keys, "v", "u", "at")
    )
    degrees = session.materialize(ends.groupBy(*keys, F.col("end").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    hot = session.materialize(hot_vertices(degrees, keys, session.hot_degree(spark), session.max_hot_vertices(spark)))
    new = placed.where(F.col("at.batch") == batch).withColumnRenamed("at", "last")
    for end, far in (("u", "v"), ("v", "u")):
        sizes = degrees.select(*keys, F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree"))
        new = salted_join(new, sizes, hot, keys, end, spread=[far])
    u_first = F.col("u_degree") <= F.col("v_degree")
    new = new.select(
        *keys, "last", F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("end"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("far"),
    )

    def before_last(a: str, b: str) -> Column:
        """Whether edge ``a - b`` at ``at`` comes before ``end - far`` at ``last``; its ends decide between equal times."""
        this, that = ([F.least(*pair), F.greatest(*pair)] for pair in ((a, b), ("end", "far")))
        return F.struct("at", *this) < F.struct("last", *that)

    wedges = new.join(ends, ["end", *keys]).where(before_last("end", "other")).select(
        *keys, "last", "end", "far", "other", F.least("far", "other").alias("u"), F.greatest("far", "other").alias("v")
    )
    closed = wedges.join(placed, ["u", "v", *keys]).where(before_last("u", "v")).select(*keys, "last", "end", "far", "other").distinct()
    return closed.groupBy(*keys, *[F.col(f"last.{c}").alias(c) for c in within]).agg(F.count(F.lit(1)).alias("triangles"))
