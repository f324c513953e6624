"""Edge sets shared by the jobs: table graphs, text graphs, or every graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon import session
from trigon.operators.edges import bad_lines, canonical_edges, parse_edges
from trigon.sources.snapshots import read_snapshot, write_snapshot
from trigon.sources.tables import TABLE, TEXT, GraphTables, tables


def open_tables(spark: SparkSession, root: str) -> GraphTables:
    return tables(spark, root)


def table_edges(t: GraphTables) -> DataFrame:
    """Canonical edges ``graph_id, u, v`` of every ``edge_pairs`` graph."""
    return canonical_edges(t.edge_pairs().select("graph_id", "src", "dst"))


def text_pairs(t: GraphTables) -> DataFrame:
    """Parsed ``graph_id, src, dst`` of every good line of the text graphs."""
    return parse_edges(t.text_lines().select("graph_id", "value"))


def text_edges(t: GraphTables) -> DataFrame:
    """Canonical edges ``graph_id, u, v`` of the text graphs; bad lines skipped."""
    return canonical_edges(text_pairs(t))


def every_graph_edges(t: GraphTables) -> DataFrame:
    """Canonical edges of all graphs, each from its own source."""
    table_side = table_edges(t).join(t.graph_ids(TABLE), "graph_id", "left_semi")
    text_side = text_edges(t).join(t.graph_ids(TEXT), "graph_id", "left_semi")
    return table_side.unionByName(text_side)


def write_quarantine(t: GraphTables, path: str | None = None) -> DataFrame:
    """Writes the text graphs' bad lines and returns them, read back from that snapshot.

    Columns ``graph_id, file_id, line_no, line_id, reason, value``. ``path``
    is the quarantine table's folder; a fresh one under the shared root when
    None. Later counts of bad lines read this small table instead of parsing
    every line again.
    """
    path = path or session.fresh_dir(t.spark, "quarantine")
    bad = bad_lines(t.text_lines().select("graph_id", "file_id", "line_no", "line_id", "value"))
    snap = write_snapshot(bad.select("graph_id", "file_id", "line_no", "line_id", "reason", "value"), path)
    return read_snapshot(t.spark, path, snap)


def quarantine_text_lines(t: GraphTables, path: str | None = None) -> str:
    """Writes the text graphs' bad lines; returns the quarantine table's folder."""
    path = path or session.fresh_dir(t.spark, "quarantine")
    write_quarantine(t, path)
    return path


def line_counts(t: GraphTables, bad: DataFrame) -> DataFrame:
    """``graph_id, edges, bad_lines`` per text graph with lines.

    Every line is either good or bad, so good lines are all lines minus the
    quarantined ones. Counting all lines reads only ``file_id``: no line
    text is scanned or parsed for it.
    """
    lines = t.text_lines().groupBy("graph_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_graph = bad.groupBy("graph_id").agg(F.count(F.lit(1)).alias("bad_lines"))
    bad_count = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint")
    return lines.join(per_graph, "graph_id", "left").select(
        "graph_id", (F.col("_lines") - bad_count).alias("edges"), bad_count.alias("bad_lines")
    )


def zero_fill(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return df
