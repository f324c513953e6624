"""How well the estimators can do on a graph: bias of the colour hash, and colours for a target error."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.functions.hashing import MAX_COLORS, PRIME, residue


def _survivals(colors: int) -> Column:
    """How many of the 8191 colour shifts give three vertices one colour, when the other two are ``t`` and ``rt`` after the first.

    The remainders start again at 0 where a shifted one passes the prime, so the
    shifts fall into up to three ranges, each of which survives whole or not at all.
    """
    first, second = F.lit(PRIME) - F.col("t"), F.lit(PRIME) - F.col("rt")

    def same(wrapped: bool, column: str) -> Column:
        return F.pmod(F.col(column) - PRIME * int(wrapped), F.lit(colors)) == 0

    ranges = [
        (same(False, "t") & same(False, "rt"), F.least(first, second)),
        (same(True, "t") & same(True, "rt"), PRIME - F.greatest(first, second)),
        (same(True, "t") & same(False, "rt"), F.greatest(second - first, F.lit(0))),
        (same(False, "t") & same(True, "rt"), F.greatest(first - second, F.lit(0))),
    ]
    return sum((F.when(survives, shifts).otherwise(0) for survives, shifts in ranges), F.lit(0))


def colour_survival(triangles: DataFrame, colors: Sequence[int], keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, colors, triangles, survival, bias]``: the share of all colourings that keep a triangle, on average.

    Over all coefficients, what happens to a triangle depends only on the ratio
    of its vertices' distances modulo the prime. So triangles are counted by ratio,
    and each of the at most 8191 ratios is worked out once.
    """
    keys = list(keys)
    spark = triangles.sparkSession
    inverses = spark.createDataFrame([(d, pow(d, -1, PRIME)) for d in range(1, PRIME)], "first long, inverse long")
    x, y, z = (residue(F.col(c)) for c in ("u", "v", "w"))
    near, far = F.pmod(y - x, F.lit(PRIME)), F.pmod(z - x, F.lit(PRIME))
    # Which vertex comes first doesn't matter, so the first distance is 0 only if all three are congruent.
    distances = triangles.select(*keys, F.when(near == 0, far).otherwise(near).alias("first"), F.when(near == 0, near).otherwise(far).alias("second"))
    ratio = F.pmod(F.col("second") * F.col("inverse"), F.lit(PRIME)).alias("ratio")
    counted = distances.join(F.broadcast(inverses), "first", "left").select(*keys, ratio).groupBy(*keys, "ratio").agg(F.count(F.lit(1)).alias("n"))
    steps = spark.range(PRIME).withColumnRenamed("id", "ratio").select("ratio", F.explode(F.sequence(F.lit(1), F.lit(PRIME - 1))).alias("t"))
    steps = steps.withColumn("rt", F.pmod(F.col("ratio") * F.col("t"), F.lit(PRIME)))
    kept = steps.groupBy("ratio").agg(*[F.sum(_survivals(c)).alias(f"c{c}") for c in colors])
    every = PRIME * (PRIME - 1)
    rows = F.array(*[F.struct(F.lit(c).alias("colors"), F.coalesce(F.col(f"c{c}"), F.lit(every)).cast("decimal(38,0)").alias("kept")) for c in colors])
    sums = counted.join(kept, "ratio", "left").select(*keys, "n", F.inline(rows)).groupBy(*keys, "colors").agg(
        F.sum("n").alias("triangles"), F.sum(F.col("n") * F.col("kept")).cast("double").alias("kept")
    )
    survival = F.col("kept") / every / F.col("triangles")
    return sums.select(*keys, "colors", "triangles", survival.alias("survival"), (survival * F.col("colors") * F.col("colors")).alias("bias"))


def colors_for_error(profile: DataFrame, error: str, repetitions: int) -> DataFrame:
    """Adds ``method``, ``colors`` and ``expected_error`` to rows with ``triangles`` and ``shared_pairs``.

    ``colors`` is the largest number whose relative standard error over
    ``repetitions`` runs stays within ``error``, a decimal number as text. One run
    has variance ``T(C² - 1)``; with node colours, two triangles that share an edge
    vary together, which adds ``2(C - 1)`` for each such pair.
    """
    square = Fraction(error) ** 2 * repetitions
    if square <= 0:
        raise ValueError(f"error and repetitions must be above 0, got {error} and {repetitions}")
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(s).alias("share"), F.lit(most).alias("most")) for m, s, most in
                        (("node_colors", 1, MAX_COLORS), ("partitions", 0, (1 << 31) - 1))])
    rows = profile.select("*", F.inline(methods))
    t, s = F.col("triangles").cast("double"), (F.col("shared_pairs") * F.col("share")).cast("double")
    root = F.floor((F.sqrt(s * s + t * (t + 2 * s + float(square) * t * t)) - s) / t)
    # The root is right to within one; which number holds is decided in whole numbers.
    tried = F.explode_outer(F.when(t > 0, F.array(*[F.least(F.greatest(root + i, F.lit(1)), F.col("most")) for i in (-1, 0, 1)])))
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("triangles", "shared_pairs", "share", "tried")}
    variance = whole["triangles"] * (whole["tried"] * whole["tried"] - 1) + 2 * whole["shared_pairs"] * whole["share"] * (whole["tried"] - 1)
    allowed = F.lit(square.numerator) * whole["triangles"] * whole["triangles"]
    fits = rows.select("*", tried.alias("tried")).where(F.col("tried").isNull() | (F.lit(square.denominator) * variance <= allowed))
    chosen = fits.groupBy(*profile.columns, "method", "share").agg(F.max("tried").cast("int").alias("colors"))
    c = F.col("colors").cast("double")
    deviation = F.sqrt((t * (c * c - 1) + 2 * s * (c - 1)) / repetitions) / t
    return chosen.select(*profile.columns, "method", "colors", F.when(t > 0, F.least(deviation, F.lit(float(Fraction(error))))).alias("expected_error"))
