"""Batch loads and exports of edge tables.

Tables are written as snapshots (``trigon.sources.snapshots``): loading the
same input again publishes an identical snapshot, which replaces the old
one for readers, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.edges import bad_lines, canonical_edges, parse_edges
from trigon.plans.common import open_tables, table_edges, text_edges
from trigon.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from trigon.sources.tables import TABLE, TEXT
from trigon.sources.text import edge_text, read_lines, write_lines

EDGE_KEY = ["graph_id", "u", "v"]
EDGES = "u BIGINT, v BIGINT, graph_id BIGINT"
SEEN_EDGES = "u BIGINT, v BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, graph_id BIGINT"


def edge_text_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads every delivered line of the text graphs into one canonical edge table.

    Bad lines go to ``out/quarantine`` with ``file_id, line_no, value,
    reason``; canonical edges go to ``out/edges``, partitioned by graph.
    """
    out = (out or session.fresh_dir(spark, "edge_text_ingest")).rstrip("/")
    lines = open_tables(spark, root).text_lines()
    quarantine = bad_lines(lines.select("graph_id", "line_id", "file_id", "line_no", "value"))
    write_snapshot(quarantine.select("graph_id", "line_id", "file_id", "line_no", "value", "reason"),
                   f"{out}/quarantine")
    edges = canonical_edges(parse_edges(lines.select("graph_id", "value")))
    write_snapshot(edges, f"{out}/edges", partition_by=["graph_id"])
    return read_edge_table(spark, f"{out}/edges", EDGES)


def read_edge_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest snapshot of an edge table, key columns first."""
    df = read_snapshot(spark, table, schema=schema)
    rest = [c for c in df.columns if c not in EDGE_KEY]
    return df.select(F.col("graph_id").cast("bigint"), "u", "v", *rest)


def merge_edge_rows(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upserts typed rows into a ``graph_id, u, v, first_seen, last_seen`` table.

    Known pairs only widen their sightings, new pairs are inserted, and the
    result does not depend on batch order or on merging a batch twice,
    because min and max are order-free and idempotent.
    """
    src, dst = F.col("src"), F.col("dst")
    batch = rows.where(src.isNotNull() & dst.isNotNull() & (src != dst)).select(
        "graph_id", F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"),
        F.col("seen_at").alias("first_seen"), F.col("seen_at").alias("last_seen"),
    )
    both = batch if existing is None else existing.select(*EDGE_KEY, "first_seen", "last_seen").unionByName(batch)
    return both.groupBy(*EDGE_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def merge_into_edge_table(spark: SparkSession, rows: DataFrame, table: str,
                          quarantine: str) -> DataFrame:
    """Quarantines rows with a null endpoint, upserts the rest, publishes a snapshot.

    Each call adds a folder under ``quarantine``; reading that whole folder
    gives the quarantined rows of all calls.
    """
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    write_snapshot(rows.where(null_end), quarantine)
    existing = read_edge_table(spark, table, SEEN_EDGES) if has_snapshot(spark, table) else None
    merged = merge_edge_rows(existing, rows)
    write_snapshot(merged, table, partition_by=["graph_id"])
    return read_edge_table(spark, table, SEEN_EDGES)


def edge_table_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the typed edge rows into a canonical edge table with first and last sightings."""
    out = (out or session.fresh_dir(spark, "edge_table_merge")).rstrip("/")
    rows = open_tables(spark, root).edge_pairs()
    return merge_into_edge_table(spark, rows, f"{out}/edges", f"{out}/quarantine")


def edge_list_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports every graph's canonical edges as headerless ``u,v`` text, one folder per graph.

    Folders are named ``dataset=<graph name>``; any text reader accepts them.
    Returns the folders read back: ``dataset, value``.
    """
    out = (out or session.fresh_dir(spark, "edge_list_write")).rstrip("/")
    t = open_tables(spark, root)
    table_side = table_edges(t).join(t.graph_ids(TABLE), "graph_id", "left_semi")
    text_side = text_edges(t).join(t.graph_ids(TEXT), "graph_id", "left_semi")
    names = t.graphs().select("graph_id", F.col("name").alias("dataset"))
    lines = edge_text(table_side.unionByName(text_side), ["graph_id"]).join(names, "graph_id")
    write_lines(lines, out, partition_by=["dataset"])
    return read_lines(spark, out, "dataset STRING").select("dataset", "value")


def edge_list_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes each text graph's lines as a folder of text files and reads it back."""
    out = (out or session.fresh_dir(spark, "edge_list_scan")).rstrip("/")
    lines = open_tables(spark, root).text_lines().select("graph_id", "value")
    write_lines(lines, out, partition_by=["graph_id"])
    return read_lines(spark, out).select(F.col("graph_id").cast("bigint"), "value")
