"""Jobs of the two estimators: colourings, buckets, balanced splits, trial statistics.

Every job runs all of its repetitions in one Spark plan. The canonical
edges are oriented once per graph; the small trial table (one row per
repetition or colouring) is broadcast and crossed with them; trial columns
then join every key of the grouped triangle count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon import session
from trigon.functions.hashing import color, draw_a, draw_b
from trigon.operators.edges import degrees
from trigon.operators.estimate import (
    estimate_by_buckets,
    estimate_by_colors,
    floor_mean,
    median,
    scale_up,
)
from trigon.operators.sampling import (
    balanced_partitions,
    bucket_edges,
    check_params,
    color_edges,
    checked_rows,
    trial_params,
    with_trials,
)
from trigon.operators.triangles import by_tail, count_in_groups, orient
from trigon.operators.validation import (
    NODE_COLORS,
    PARTITIONS,
    coloring_checks,
    grid_checks,
    valid_colorings,
)
from trigon.plans.common import open_tables, table_edges, zero_fill
from trigon.sources.snapshots import write_snapshot
from trigon.sources.tables import TABLE


def coloring_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each explicit colouring with ``valid`` and its first failing ``reason``."""
    checked = coloring_checks(open_tables(spark, root).colorings())
    return checked.select("coloring_id", "valid", "reason")


def _vertices(edges: DataFrame) -> DataFrame:
    return degrees(edges).select("graph_id", "vertex")


def vertex_color(spark: SparkSession, root: str) -> DataFrame:
    """Colour of every table-graph vertex under every valid explicit colouring."""
    t = open_tables(spark, root)
    colorings = valid_colorings(t.colorings())
    verts = _vertices(table_edges(t)).transform(with_trials, colorings)
    return verts.select(
        "coloring_id", "graph_id", "vertex",
        color(F.col("vertex"), F.col("colors"), F.col("a"), F.col("b")).alias("color"),
    )


def monochromatic_edges(spark: SparkSession, root: str) -> DataFrame:
    """Canonical edges whose ends share a colour, per valid colouring, tagged ``grp``."""
    t = open_tables(spark, root)
    colorings = valid_colorings(t.colorings())
    mono = color_edges(table_edges(t), colorings, x="u", y="v")
    return mono.select("coloring_id", "graph_id", "u", "v", "grp")


def triangles_per_color(spark: SparkSession, root: str) -> DataFrame:
    """Exact triangles inside each colour class with edges, per valid colouring."""
    t = open_tables(spark, root)
    colorings = valid_colorings(t.colorings())
    oriented = orient(table_edges(t))
    mono = color_edges(by_tail(oriented), colorings).select("graph_id", "coloring_id", "grp", "x", "y", "y_degree")
    groups = mono.select("graph_id", "coloring_id", "grp").distinct()
    counts = count_in_groups(oriented, mono, group_keys=["coloring_id", "grp"])
    joined = groups.join(counts, ["graph_id", "coloring_id", "grp"], "left")
    return zero_fill(joined, "triangles").select("coloring_id", "graph_id", "grp", "triangles")


def _explicit_estimates(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    colorings = valid_colorings(t.colorings())
    oriented = orient(table_edges(t))
    return estimate_by_colors(oriented, t.graph_ids(TABLE), colorings, trial_keys=["coloring_id"])


def approx_triangles_node_colors_explicit(spark: SparkSession, root: str) -> DataFrame:
    """Estimator 1 under each valid explicit colouring, per table graph."""
    est = _explicit_estimates(spark, root)
    return est.select("coloring_id", "graph_id", F.col("colors").cast("int"), "triangles_kept", "estimate")


def trials_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of the explicit-colouring estimates sharing a ``colors`` value."""
    est = _explicit_estimates(spark, root)
    return est.groupBy("graph_id", F.col("colors").cast("int").alias("colors")).agg(
        F.count(F.lit(1)).alias("trials"), median("estimate").alias("median")
    )


def trials_floor_mean(spark: SparkSession, root: str) -> DataFrame:
    """Rounded-down mean of the explicit-colouring estimates sharing a ``colors`` value."""
    est = _explicit_estimates(spark, root)
    return est.groupBy("graph_id", F.col("colors").cast("int").alias("colors")).agg(
        F.count(F.lit(1)).alias("trials"), floor_mean("estimate").alias("floor_mean")
    )


def color_class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Vertices and monochromatic edges per colour, per valid colouring and table graph."""
    t = open_tables(spark, root)
    colorings = valid_colorings(t.colorings())
    edges = table_edges(t)
    keys = ["coloring_id", "graph_id", "color"]
    rows = checked_rows(colorings)
    verts = _vertices(edges).transform(with_trials, colorings, rows).select(
        "coloring_id", "graph_id",
        color(F.col("vertex"), F.col("colors"), F.col("a"), F.col("b")).alias("color"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("vertices"))
    mono = color_edges(edges, colorings, x="u", y="v", rows=rows).groupBy(
        "coloring_id", "graph_id", F.col("grp").alias("color")
    ).agg(F.count(F.lit(1)).alias("edges"))
    return zero_fill(verts.join(mono, keys, "left"), "edges").select(*keys, "vertices", "edges")


def approx_triangles_node_colors(spark: SparkSession, root: str, colors: int = 4,
                                 repetitions: int = 5, seed: int = 42) -> DataFrame:
    """Estimator 1: ``repetitions`` seeded node colourings per table graph."""
    check_params(colors, repetitions)
    t = open_tables(spark, root)
    trials = trial_params(spark, repetitions, seed).withColumn("colors", F.lit(colors))
    est = estimate_by_colors(orient(table_edges(t)), t.graph_ids(TABLE), trials, trial_rows=repetitions)
    return est.select("graph_id", "run", "a", "b", "estimate")


def _bucket_trials(spark: SparkSession, colors: int, repetitions: int, seed: int) -> DataFrame:
    return spark.range(repetitions).select(
        F.col("id").cast("int").alias("run"), F.lit(colors).alias("colors"),
        F.lit(seed).cast("bigint").alias("seed"),
    )


def edge_random_buckets(spark: SparkSession, root: str, colors: int = 4,
                        repetitions: int = 3, seed: int = 42) -> DataFrame:
    """Each canonical edge's random bucket in ``0..colors-1``, per run."""
    check_params(colors, repetitions, coloring=False)
    t = open_tables(spark, root)
    trials = _bucket_trials(spark, colors, repetitions, seed)
    return bucket_edges(table_edges(t), trials, x="u", y="v", rows=repetitions).select("run", "graph_id", "u", "v", "grp")


def edge_balanced_partitions(spark: SparkSession, root: str, colors: int = 4) -> DataFrame:
    """Each table graph's canonical edges spread evenly over ``colors`` groups."""
    edges = table_edges(open_tables(spark, root))
    return balanced_partitions(edges, colors).select("graph_id", "u", "v", "grp")


def triangles_per_partition(spark: SparkSession, root: str, colors: int = 4,
                            repetitions: int = 3, seed: int = 42) -> DataFrame:
    """Edges and exact triangles inside every random bucket, empty buckets included."""
    check_params(colors, repetitions, coloring=False)
    t = open_tables(spark, root)
    trials = _bucket_trials(spark, colors, repetitions, seed)
    oriented = orient(table_edges(t))
    bucketed = bucket_edges(by_tail(oriented), trials, rows=repetitions).select("graph_id", "run", "grp", "x", "y", "y_degree")
    sizes = bucketed.groupBy("graph_id", "run", "grp").agg(F.count(F.lit(1)).alias("edges"))
    counts = count_in_groups(oriented, bucketed, group_keys=["run", "grp"])
    present = oriented.edges.select("graph_id").distinct()
    grid = present.transform(with_trials, trials.select("run"), repetitions).crossJoin(
        spark.range(colors).select(F.col("id").cast("int").alias("grp"))
    )
    keys = ["graph_id", "run", "grp"]
    joined = grid.join(sizes, keys, "left").join(counts, keys, "left")
    return zero_fill(joined, "edges", "triangles").select("run", "graph_id", "grp", "edges", "triangles")


def approx_triangles_partitions(spark: SparkSession, root: str, colors: int = 4,
                                repetitions: int = 5, seed: int = 42) -> DataFrame:
    """Estimator 2: ``repetitions`` seeded random edge bucketings per table graph."""
    check_params(colors, repetitions, coloring=False)
    t = open_tables(spark, root)
    trials = _bucket_trials(spark, colors, repetitions, seed)
    est = estimate_by_buckets(orient(table_edges(t)), t.graph_ids(TABLE), trials, trial_rows=repetitions)
    return est.select("graph_id", "run", "estimate")


def scaled_group_sum(spark: SparkSession, root: str, colors: int = 4,
                     repetitions: int = 3, seed: int = 42) -> DataFrame:
    """The estimator's last step: per table graph and run, the per-bucket counts summed, times ``C²``.

    ``groups_with_triangles`` says how many of the ``colors`` buckets held
    any triangle; a graph without edges gives zeros for every run.
    """
    per_group = triangles_per_partition(spark, root, colors, repetitions, seed)
    kept = per_group.groupBy("graph_id", "run").agg(
        F.count(F.when(F.col("triangles") > 0, F.lit(1))).alias("groups_with_triangles"),
        F.sum("triangles").cast("bigint").alias("triangles_kept"),
    )
    trials = _bucket_trials(spark, colors, repetitions, seed)
    graphs = open_tables(spark, root).graph_ids(TABLE)
    est = scale_up(graphs, trials, kept, ["graph_id"], ["run"], rows=repetitions)
    return zero_fill(est, "groups_with_triangles").select(
        "graph_id", "run", "groups_with_triangles", "triangles_kept", "estimate"
    )


def repeated_trials(spark: SparkSession, root: str, colors: int = 4, repetitions: int = 5,
                    seed: int = 42) -> DataFrame:
    """Every repetition of both estimators per table graph, all in one plan.

    Runs ``0..repetitions-1`` of node colouring, each with fresh coefficients
    ``a, b``, and of random edge buckets (``a, b`` null), with the triangles
    each run kept and its estimate. The graph is oriented once for both.
    """
    check_params(colors, repetitions)
    t = open_tables(spark, root)
    oriented = orient(table_edges(t))
    graphs = t.graph_ids(TABLE)
    color_trials = trial_params(spark, repetitions, seed).withColumn("colors", F.lit(colors))
    by_colors = estimate_by_colors(oriented, graphs, color_trials, trial_rows=repetitions).select(
        "graph_id", F.lit(NODE_COLORS).alias("method"), "run", "a", "b", "triangles_kept", "estimate"
    )
    by_buckets = estimate_by_buckets(
        oriented, graphs, _bucket_trials(spark, colors, repetitions, seed), trial_rows=repetitions
    ).select(
        "graph_id", F.lit(PARTITIONS).alias("method"), "run",
        F.lit(None).cast("bigint").alias("a"), F.lit(None).cast("bigint").alias("b"),
        "triangles_kept", "estimate",
    )
    return by_colors.unionByName(by_buckets)


def approx_triangles_physical_partitions(spark: SparkSession, root: str,
                                         colors: int = 4) -> DataFrame:
    """Estimator 2 over balanced groups, as when counting inside physical partitions.

    The groups are the deterministic balanced split of ``edge_balanced_partitions``;
    unlike random buckets they carry no unbiasedness guarantee.
    """
    check_params(colors, coloring=False)
    t = open_tables(spark, root)
    oriented = orient(table_edges(t))
    ends = [F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")]
    grouped = balanced_partitions(oriented.edges.select("graph_id", *ends, "x", "y", "y_degree"), colors)
    counts = count_in_groups(oriented, grouped, group_keys=["grp"])
    kept = counts.groupBy("graph_id").agg(F.sum("triangles").alias("triangles_kept"))
    trials = spark.range(1).select(F.lit(colors).alias("colors"))
    est = scale_up(t.graph_ids(TABLE), trials, kept, ["graph_id"], [], rows=1)
    return est.select("graph_id", F.col("colors").cast("int"), "triangles_kept", "estimate")


def sweep_grid_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each requested estimator setting with its normalised method and first rejection."""
    checked = grid_checks(open_tables(spark, root).trial_grid())
    return checked.select("config_id", "method_norm", "colors", "repetitions", "valid", "reason")


def grid_trials(grid: DataFrame) -> DataFrame:
    """One row per valid setting and repetition: ``config_id, method, colors, run, seed, a, b``.

    A setting without a seed is seeded by its ``config_id``.
    """
    valid = grid_checks(grid).where("valid")
    seed = F.coalesce(F.col("seed"), F.col("config_id"))
    runs = valid.select(
        "config_id", F.col("method_norm").alias("method"), F.col("colors"), "repetitions",
        seed.alias("seed"), F.explode(F.sequence(F.lit(0), F.col("repetitions") - 1)).alias("run"),
    )
    return runs.withColumn("a", draw_a(F.col("seed"), F.col("run"))).withColumn(
        "b", draw_b(F.col("seed"), F.col("run"))
    )


def estimator_grid_runs(spark: SparkSession, root: str, skipped: str | None = None) -> DataFrame:
    """Every valid requested setting run on every table graph, with its run statistics.

    Settings that cannot run are written to the table ``skipped`` with the reason.
    """
    t = open_tables(spark, root)
    invalid = grid_checks(t.trial_grid()).where("NOT valid")
    write_snapshot(invalid.select("config_id", "method_norm", "colors", "repetitions", "reason"),
                   skipped or session.fresh_dir(spark, "skipped_settings"))
    trials = grid_trials(t.trial_grid())
    oriented = orient(table_edges(t))
    graphs = t.graph_ids(TABLE)
    keys = ["config_id", "run"]
    by_colors = estimate_by_colors(oriented, graphs, trials.where(F.col("method") == NODE_COLORS), keys)
    by_buckets = estimate_by_buckets(oriented, graphs, trials.where(F.col("method") == PARTITIONS), keys)
    runs = by_colors.unionByName(by_buckets)
    return runs.groupBy("config_id", "graph_id", "method", "colors", "repetitions").agg(
        median("estimate").alias("median"), floor_mean("estimate").alias("floor_mean")
    ).select("config_id", "graph_id", "method", F.col("colors").cast("int"),
             F.col("repetitions").cast("int"), "median", "floor_mean")


ERROR_COLORS = (1, 2, 4, 8)


def estimator_error_report(spark: SparkSession, root: str, repetitions: int = 5,
                           seed: int = 42) -> DataFrame:
    """Relative error of both estimators' medians against the exact count."""
    check_params(max(ERROR_COLORS), repetitions)
    t = open_tables(spark, root)
    oriented = orient(table_edges(t))
    graphs = t.graph_ids(TABLE)
    runs = trial_params(spark, repetitions, seed).withColumn("seed", F.lit(seed).cast("bigint"))
    trials = runs.crossJoin(spark.createDataFrame([(c,) for c in ERROR_COLORS], "colors int"))
    keys = ["colors", "run"]
    rows = repetitions * len(ERROR_COLORS)
    by_colors = estimate_by_colors(oriented, graphs, trials, keys, trial_rows=rows).withColumn(
        "method", F.lit(NODE_COLORS)
    )
    by_buckets = estimate_by_buckets(oriented, graphs, trials, keys, trial_rows=rows).withColumn(
        "method", F.lit(PARTITIONS)
    )
    est = by_colors.unionByName(by_buckets).groupBy("graph_id", "method", "colors").agg(
        median("estimate").alias("median_estimate")
    )
    exact = oriented.triangles.select("graph_id", F.col("triangles").alias("exact"))
    return est.join(exact.where(F.col("exact") > 0), "graph_id").select(
        "graph_id", "method", F.col("colors").cast("int"), "exact", "median_estimate",
        ((F.col("median_estimate") - F.col("exact")) / F.col("exact")).alias("rel_error"),
    )
