"""Checks of user-supplied settings and delivered files, as result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trigon.functions.hashing import A_RANGE, B_RANGE, MAX_COLORS
from trigon.functions.parse import WHITE

NODE_COLORS = "node_colors"
PARTITIONS = "partitions"
METHODS = (NODE_COLORS, PARTITIONS)


def _within(col: Column, low: int, high: int) -> Column:
    return F.coalesce(col.between(low, high), F.lit(False))


def coloring_checks(colorings: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing check or null) and ``valid`` to colourings."""
    reason = (
        F.when(~_within(F.col("colors"), 1, MAX_COLORS), F.lit("bad_colors"))
        .when(~_within(F.col("a"), *A_RANGE), F.lit("bad_a"))
        .when(~_within(F.col("b"), *B_RANGE), F.lit("bad_b"))
    )
    return colorings.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_colorings(colorings: DataFrame) -> DataFrame:
    """``coloring_id, colors, a, b`` of the colourings that pass every check."""
    return coloring_checks(colorings).where("valid").select("coloring_id", "colors", "a", "b")


def normalized_method(method: Column) -> Column:
    """Method name without surrounding white space, lower-cased."""
    pattern = r"\A" + WHITE + r"+|" + WHITE + r"+\z"
    return F.lower(F.regexp_replace(method, pattern, ""))


def grid_checks(grid: DataFrame) -> DataFrame:
    """Adds ``method_norm``, ``reason`` and ``valid`` to estimator settings."""
    method = F.col("method_norm")
    colors, reps = F.col("colors"), F.col("repetitions")
    reason = (
        F.when(~F.coalesce(method.isin(*METHODS), F.lit(False)), F.lit("unknown_method"))
        .when(
            F.coalesce((colors < 1) | ((colors > MAX_COLORS) & (method == NODE_COLORS)), F.lit(True)),
            F.lit("bad_colors"),
        )
        .when(F.coalesce(reps < 1, F.lit(True)), F.lit("bad_repetitions"))
    )
    return (
        grid.withColumn("method_norm", normalized_method(F.col("method")))
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def file_manifest(files: DataFrame, lines_with_reason: DataFrame) -> DataFrame:
    """One row per delivered file: line counts, first bad line, re-delivery, acceptance.

    ``lines_with_reason`` holds ``file_id, line_no, reason`` for every line.
    A file's counts are a partial-then-final aggregate, so one huge file is
    summed per map task before the shuffle.
    """
    bad = F.col("reason").isNotNull()
    per_file = lines_with_reason.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, F.lit(1))).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    )
    earlier = Window.partitionBy("path").orderBy("landed_at", "file_id")
    catalogue = files.withColumn("redelivery", F.row_number().over(earlier) > 1)
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint")
    return catalogue.join(per_file, "file_id", "left").select(
        "file_id", "graph_id", "path",
        lines.alias("lines"),
        (lines - bad_lines).alias("good_lines"),
        bad_lines.alias("bad_lines"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        "redelivery",
        (bad_lines == 0).alias("accepted"),
    )
