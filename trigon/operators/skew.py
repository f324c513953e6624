"""Joins on vertex keys that stay balanced when one vertex is a hub.

A hub's rows would all hash to one shuffle partition and one task. Here the
vertices of highest degree are *hot*: on the side that holds many rows per
vertex, a hot vertex's rows get a salt in ``0..salts-1`` from a hash of
another column; on the side that holds one row per vertex, that row is
repeated once per salt. The join runs on ``(keys, vertex, salt)`` and every
task sees at most about ``hot_degree`` rows of any vertex.

The hot table is bounded by construction: a vertex is hot only from degree
``2m / max_hot`` on, and degrees add up to ``2m``, so at most ``max_hot``
vertices are. Broadcasting them is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def hot_vertices(degrees: DataFrame, keys: Sequence[str], hot_degree: int,
                 max_hot: int) -> DataFrame:
    """``[*keys, vertex, _salts]`` for the vertices of at least ``hot_degree`` and ``2m / max_hot``."""
    keys = list(keys)
    total = degrees.agg((F.sum("degree") / max_hot).alias("_least"))
    salts = F.ceil(F.col("degree") / F.greatest(F.lit(hot_degree), "_least")).cast("int")
    return (
        degrees.where(F.col("degree") >= hot_degree)
        .crossJoin(F.broadcast(total))
        .where(F.col("degree") >= F.col("_least"))
        .select(*keys, "vertex", salts.alias(SALTS))
    )


def with_salts(df: DataFrame, hot: DataFrame, keys: Sequence[str], vertex: str, spread: str) -> DataFrame:
    """Adds a salt from the hash of ``spread``: always 0, but for hot vertices, whose rows it spreads."""
    salt = F.pmod(F.xxhash64(spread), F.col(SALTS)).cast("int")
    return _with_salts(df, hot, list(keys), vertex).withColumn(SALT, salt).drop(SALTS)


def _with_salts(df: DataFrame, hot: DataFrame, keys: list[str], vertex: str) -> DataFrame:
    lookup = F.broadcast(hot.withColumnRenamed("vertex", vertex))
    return df.join(lookup, keys + [vertex], "left").withColumn(
        SALTS, F.coalesce(F.col(SALTS), F.lit(1))
    )


def salted_join(many: DataFrame, one: DataFrame, hot: DataFrame, keys: Sequence[str],
                vertex: str, spread: Sequence[str], extra_keys: Sequence[str] = (),
                how: str = "inner", partitions: int | None = None) -> DataFrame:
    """Join ``many`` to ``one`` on ``keys + extra_keys + [vertex]``.

    ``many`` may hold any number of rows per vertex; ``one`` should hold few
    (typically one). ``hot`` is keyed by ``keys + [vertex]`` (vertex column
    named ``vertex``). ``spread`` names columns of ``many`` whose hash spreads
    a hot vertex's rows over its salts.

    The vertex leads the join keys, as rows are sorted by them and few share a vertex.
    Give ``partitions`` where the result is far larger than both sides, by whose size
    Spark would otherwise choose the tasks.
    """
    keys, extra_keys = list(keys), list(extra_keys)
    salted_many = _with_salts(many, hot, keys, vertex).withColumn(
        SALT, F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col(SALTS)).cast("int")
    ).drop(SALTS)
    salted_one = _with_salts(one, hot, keys, vertex).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))
    ).drop(SALTS)
    on = [vertex, SALT, *extra_keys, *keys]
    if partitions:
        salted_many = salted_many.repartition(partitions, *on)
    return salted_many.join(salted_one, on, how).drop(SALT)
