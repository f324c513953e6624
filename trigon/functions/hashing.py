"""Seeded hashes and the colour hash, as Spark Column expressions.

``seeded_hash`` is the source of every random draw. It is a pure function of
its inputs, so the same seed gives the same result whatever the partition
layout, and the three sides of a self-join always agree (``rand()`` does
not). It is the first 32 bits of the MD5 of the inputs joined by ``':'``,
which any SQL engine with ``md5`` can reproduce.

The colour hash is ``((a * x + b) mod 8191) mod colors`` with non-negative
remainders. ``x`` is reduced modulo 8191 first, so the product never
overflows 64 bits, for any 64-bit id, negative ids included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prime modulus of the colour hash, and the ranges of its coefficients.
PRIME = 8191
A_RANGE = (1, PRIME - 1)
B_RANGE = (0, PRIME - 1)
MAX_COLORS = PRIME


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def seeded_hash(*parts) -> Column:
    """A non-negative 32-bit hash of the parts, as a bigint."""
    text = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def color(x, colors, a, b) -> Column:
    """Colour of vertex ``x`` under coefficients ``a``, ``b``: 0..colors-1."""
    residue = F.pmod(_col(x), F.lit(PRIME))
    mixed = F.pmod(_col(a).cast("bigint") * residue + _col(b).cast("bigint"), F.lit(PRIME))
    return F.pmod(mixed, _col(colors).cast("bigint")).cast("int")


def draw_a(seed, run) -> Column:
    """Coefficient ``a`` of run ``run``: uniform in 1..8190."""
    return (F.lit(A_RANGE[0]) + F.pmod(seeded_hash(seed, run, 1), F.lit(PRIME - 1))).cast("bigint")


def draw_b(seed, run) -> Column:
    """Coefficient ``b`` of run ``run``: uniform in 0..8190."""
    return F.pmod(seeded_hash(seed, run, 2), F.lit(PRIME)).cast("bigint")


def edge_bucket(seed, run, graph, u, v, buckets) -> Column:
    """Bucket of canonical edge ``(u, v)`` of a graph in run ``run``: 0..buckets-1.

    ``graph`` lists the graph's key columns; an edge found in two graphs gets
    independent buckets. Never null, so no null checks reach later joins.
    """
    drawn = F.pmod(seeded_hash(seed, run, *graph, u, v), _col(buckets).cast("bigint")).cast("int")
    return F.coalesce(drawn, F.lit(0))


def residue(x) -> Column:
    """Non-negative remainder of ``x`` modulo 8191."""
    return F.pmod(_col(x), F.lit(PRIME))
