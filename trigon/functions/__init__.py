"""Column expressions: the edge-line grammar and the seeded hashes."""

from trigon.functions.hashing import (
    MAX_COLORS,
    PRIME,
    color,
    draw_a,
    draw_b,
    edge_bucket,
    residue,
    seeded_hash,
)
from trigon.functions.parse import parse_reason, parsed_dst, parsed_src

__all__ = [
    "MAX_COLORS",
    "PRIME",
    "color",
    "draw_a",
    "draw_b",
    "edge_bucket",
    "parse_reason",
    "parsed_dst",
    "parsed_src",
    "residue",
    "seeded_hash",
]
