"""Edge-level operators: parsing, validation, canonical edges, degrees.

A *canonical* edge table has columns ``[*keys, u, v]`` with ``u < v``, one row
per unordered pair: direction, repeats, self-loops and null endpoints leave
no trace. Every counting operator reads canonical edges; only raw record
counts read the rows as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.functions.parse import line_numbers, reason_from


def _extracted(lines: DataFrame, extra_fields: str) -> DataFrame:
    """Lines with ``_t1, _t2`` (number texts, '' when malformed) and ``_src, _dst``.

    The two texts come from one regular expression over the line, evaluated
    once per line by a one-row generator. A generator's output is a real
    column to the optimizer, so later filters and projections refer to it
    instead of each repeating the regular expression.
    """
    first, second = line_numbers(F.col("value"), extra_fields)
    extracted = lines.select(
        "*", F.inline(F.array(F.struct(first.alias("_t1"), second.alias("_t2"))))
    )
    return extracted.withColumn(
        "_src", F.replace(F.col("_t1"), F.lit("_"), F.lit("")).try_cast("bigint")
    ).withColumn("_dst", F.replace(F.col("_t2"), F.lit("_"), F.lit("")).try_cast("bigint"))


def _good() -> Column:
    """A well-formed line whose two numbers fit 64 bits."""
    return (F.col("_t1") != "") & F.col("_src").isNotNull() & F.col("_dst").isNotNull()


_HELPERS = ["_t1", "_t2", "_src", "_dst"]


def with_parse(lines: DataFrame, extra_fields: str = "error") -> DataFrame:
    """Adds ``reason`` (null for a good line), ``src`` and ``dst`` to lines.

    Only malformed lines pay for the detailed checks behind ``reason``.
    """
    reason = reason_from(F.col("value"), F.col("_t1"), F.col("_src"), F.col("_dst"), extra_fields)
    return (
        _extracted(lines, extra_fields)
        .withColumn("reason", F.when(~_good(), reason))
        .withColumn("src", F.when(_good(), F.col("_src")))
        .withColumn("dst", F.when(_good(), F.col("_dst")))
        .drop(*_HELPERS)
    )


def parse_edges(lines: DataFrame, extra_fields: str = "error") -> DataFrame:
    """Good lines as typed ``(src, dst)``; direction and repeats kept.

    All other columns of ``lines`` except ``value`` are carried through.
    """
    keep = [c for c in lines.columns if c != "value"]
    return (
        _extracted(lines, extra_fields)
        .where(_good())
        .select(*keep, F.col("_src").alias("src"), F.col("_dst").alias("dst"))
    )


def bad_lines(lines: DataFrame, extra_fields: str = "error") -> DataFrame:
    """Lines that do not parse, with the first ``reason`` they fail."""
    keep = [c for c in lines.columns if c != "value"]
    reason = reason_from(F.col("value"), F.col("_t1"), F.col("_src"), F.col("_dst"), extra_fields)
    return (
        _extracted(lines, extra_fields)
        .where(~_good())
        .select(*keep, reason.alias("reason"), "value")
    )


def canonical_edges(pairs: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Simple undirected graph ``[*keys, u, v]`` with ``u < v`` from ``src, dst`` rows.

    Rows with a null endpoint or ``src = dst`` are dropped before ``least`` and
    ``greatest`` (which skip nulls). The distinct is a hash aggregate with a
    map-side combine, so a heavily repeated edge collapses before the shuffle.
    """
    keys = list(keys)
    src, dst = F.col("src"), F.col("dst")
    return (
        pairs.where(src.isNotNull() & dst.isNotNull() & (src != dst))
        .select(*keys, F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .distinct()
    )


def count_records(rows: DataFrame, groups: DataFrame, keys: Sequence[str] = ("graph_id",),
                  name: str = "edges") -> DataFrame:
    """Rows per group, 0 for a group of ``groups`` without rows."""
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return groups.select(*keys).join(counts, keys, "left").select(
        *keys, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def endpoints(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Both directions of each canonical edge: ``[*keys, vertex, other]``."""
    keys = list(keys)
    return edges.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("u").alias("vertex"), F.col("v").alias("other")),
                F.struct(F.col("v").alias("vertex"), F.col("u").alias("other")),
            )
        ),
    )


def degrees(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, vertex, degree]`` of canonical edges.

    A partial aggregate runs before the shuffle, so a hub's rows are summed
    per map task and the exchange carries one row per task and vertex.
    """
    keys = list(keys)
    return (
        endpoints(edges, keys)
        .groupBy(*keys, "vertex")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def adjacency(edges: DataFrame, keys: Sequence[str] = ("graph_id",)) -> DataFrame:
    """``[*keys, vertex, neighbors]``: each vertex's sorted distinct neighbours.

    The canonical edges are already distinct, so ``collect_list`` holds each
    neighbour once. The result is one row per vertex by definition, so a
    vertex's array is as long as its degree.
    """
    keys = list(keys)
    return (
        endpoints(edges, keys)
        .groupBy(*keys, "vertex")
        .agg(F.sort_array(F.collect_list("other")).alias("neighbors"))
    )
