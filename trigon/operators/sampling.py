"""Group assignment for the estimators: colourings, random buckets, balanced splits.

A *trial table* holds one row per repetition to run, keyed by trial columns
(``run``, ``coloring_id``, ``config_id`` ...) and carrying ``colors`` plus
either the colour coefficients ``a, b`` or the bucket ``seed``. Its size is
the number of requested repetitions, never the data, so it is broadcast in
blocks of a bounded size and crossed with the edges: every edge meets every
trial.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from trigon import session
from trigon.functions.hashing import MAX_COLORS, color, draw_a, draw_b, edge_bucket


def check_params(colors: int, repetitions: int = 1, coloring: bool = True) -> None:
    """Rejects settings no estimator accepts, before any work is planned."""
    if not isinstance(colors, int) or colors < 1:
        raise ValueError(f"colors must be an integer >= 1, got {colors!r}")
    if coloring and colors > MAX_COLORS:
        raise ValueError(f"colors must be at most {MAX_COLORS} for node colouring, got {colors}")
    if not isinstance(repetitions, int) or repetitions < 1:
        raise ValueError(f"repetitions must be an integer >= 1, got {repetitions!r}")


def trial_params(spark: SparkSession, repetitions: int, seed: int) -> DataFrame:
    """``[run, a, b]`` for runs ``0..repetitions-1``: fresh coefficients per run.

    ``a`` is uniform in 1..8190 and ``b`` in 0..8190, both drawn from the
    seeded hash, so a seed reproduces every run.
    """
    check_params(1, repetitions)
    return spark.range(repetitions).select(
        F.col("id").cast("int").alias("run"),
        draw_a(F.lit(seed), F.col("id")).alias("a"),
        draw_b(F.lit(seed), F.col("id")).alias("b"),
    )


def checked_rows(table: DataFrame, rows: int | None = None) -> int:
    """``rows`` when the caller knows the count from its parameters, else a count."""
    return table.count() if rows is None else rows


def trial_blocks(trials: DataFrame, rows: int | None = None) -> list[DataFrame]:
    """``trials`` in blocks of about the session's broadcast bound, each marked for broadcast.

    Trial tables built from parameters pass their known ``rows``; tables read
    from data (colourings, requested settings) are counted.
    """
    bound = session.max_broadcast_trials(trials.sparkSession)
    blocks = max(1, -(-checked_rows(trials, rows) // bound))
    if blocks == 1:
        return [F.broadcast(trials)]
    block = F.pmod(F.xxhash64(*trials.columns), F.lit(blocks))
    return [F.broadcast(trials.where(block == i)) for i in range(blocks)]


def with_trials(rows_of: DataFrame, trials: DataFrame, rows: int | None = None) -> DataFrame:
    """Every row once per trial: a cross join with each broadcast block of trials."""
    return reduce(DataFrame.unionAll, [rows_of.crossJoin(block) for block in trial_blocks(trials, rows)])


def color_edges(edges: DataFrame, trials: DataFrame, x: str = "x", y: str = "y",
                rows: int | None = None) -> DataFrame:
    """Monochromatic edges per trial, tagged ``grp`` with their colour.

    ``trials`` carries ``colors, a, b``. The colour test runs inside the
    join, so only surviving rows (about ``1/colors`` of them) leave it.
    """
    cx = color(F.col(x), F.col("colors"), F.col("a"), F.col("b"))
    cy = color(F.col(y), F.col("colors"), F.col("a"), F.col("b"))
    kept = [edges.join(block, cx == cy, "inner") for block in trial_blocks(trials, rows)]
    return reduce(DataFrame.unionAll, kept).withColumn("grp", F.coalesce(cx, F.lit(0)))


def bucket_edges(edges: DataFrame, trials: DataFrame, x: str = "x", y: str = "y",
                 run: str = "run", rows: int | None = None,
                 keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Every edge once per trial, with ``grp`` a uniform random bucket in ``0..colors-1``.

    ``trials`` carries ``seed`` and ``colors``. The bucket hashes the seed,
    the run, the graph and the canonical endpoints, so it does not depend on the
    orientation, the input order or the partitioning, and two edges sharing
    a vertex get independent buckets.
    """
    u = F.least(F.col(x), F.col(y))
    v = F.greatest(F.col(x), F.col(y))
    return with_trials(edges, trials, rows).withColumn(
        "grp", edge_bucket(F.col("seed"), F.col(run), [F.col(k) for k in keys], u, v, F.col("colors"))
    )


def balanced_partitions(edges: DataFrame, colors: int, keys: Sequence[str] = ("graph_id",),
                        sub_buckets: int | None = None) -> DataFrame:
    """Canonical edges with ``grp`` in ``0..colors-1``, balanced per graph to within one edge.

    Each graph's edges get a dense index ``0..m-1`` and ``grp = index mod
    colors``. The index is built without a global sort: edges fall into
    ``sub_buckets`` hash buckets, a small table of bucket sizes gives each
    bucket its offset, and a row number inside each bucket finishes it. The
    result is a pure function of the edges, so every use of it agrees.
    """
    check_params(colors, coloring=False)
    keys = list(keys)
    spark = edges.sparkSession
    if sub_buckets is None:
        sub_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    h = F.xxhash64(*[F.col(k) for k in keys], F.col("u"), F.col("v"))
    hashed = edges.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(sub_buckets)))
    sizes = hashed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys, "_b").orderBy("_h", "u", "v")
    ranked = hashed.withColumn("_rn", F.row_number().over(inside))
    return ranked.join(offsets, keys + ["_b"]).select(
        *[c for c in edges.columns],
        F.pmod(F.col("_offset") + F.col("_rn") - 1, F.lit(colors)).cast("int").alias("grp"),
    )
