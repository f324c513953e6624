"""Structured Streaming jobs over landing folders of edge files.

Every job starts its queries with a checkpoint folder under ``out``; stopping
them at any point and starting them again with the same ``out`` resumes
from the last committed micro-batch, losing and repeating nothing:

* append-only outputs (quarantines) use Spark's file sink, which
  records each batch's files in its own log and so is exactly-once;
* running counts and upserts are appended from ``foreachBatch``
  (``trigon.streaming.sinks``); rows of a batch that runs again are folded into one.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
everything that has landed and stops. The ``read_*`` functions give the
current result of a job from its output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigon.functions.hashing import color
from trigon.operators.edges import with_parse
from trigon.operators.incremental import closed_by_batch
from trigon.operators.triangles import count_triangles
from trigon.streaming.sinks import append_batch, create_table, read_table
from trigon.streaming.sources import line_stream, pair_stream, use_disk_state

AVAILABLE_NOW = {"availableNow": True}

QUARANTINE_COLS = ["graph_id", "file_id", "line_no", "line_id", "value", "reason"]
FIRST_FILE_SCHEMA = (
    "graph_id BIGINT, u BIGINT, v BIGINT, first STRUCT<undated: BOOLEAN, landed_at: TIMESTAMP, file_id: BIGINT>"
)
EDGE_SCHEMA = "graph_id BIGINT, u BIGINT, v BIGINT, batch BIGINT"
COUNT_SCHEMA = "graph_id BIGINT, batch BIGINT, edges BIGINT, triangles BIGINT"
ARRIVAL = "arrival STRUCT<undated: BOOLEAN, landed_at: TIMESTAMP, file_id: BIGINT>"
DATED_EDGE_SCHEMA = f"graph_id BIGINT, u BIGINT, v BIGINT, {ARRIVAL}, batch BIGINT"
FILE_COUNT_SCHEMA = "graph_id BIGINT, file_id BIGINT, batch BIGINT, new_edges BIGINT, closed_triangles BIGINT"
LINE_COUNT_SCHEMA = "graph_id BIGINT, lines BIGINT, edges BIGINT"
MERGE_SCHEMA = "graph_id BIGINT, u BIGINT, v BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"


def _file_sink(df: DataFrame, out: str, name: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", f"{out}/{name}")
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def _table_sink(df: DataFrame, out: str, name: str, table: str, schema: str, trigger: dict, mode: str) -> StreamingQuery:
    """Appends the rows of every micro-batch to ``table``."""
    create_table(df.sparkSession, table, schema)
    return _batch_sink(df, out, name, trigger, mode, lambda rows, _: append_batch(rows, table))


def _batch_sink(df: DataFrame, out: str, name: str, trigger: dict, mode: str,
                handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .outputMode(mode)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for queries started with a finite trigger; re-raises a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _parsed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Landing lines with their parse result. Each line names its graph, so no catalogue has to know its file first."""
    return with_parse(line_stream(spark, landing))


def _quarantine(parsed: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLS)
    return _file_sink(bad, out, "quarantine", trigger)


def _parsed_pairs(parsed: DataFrame, *extra: str) -> DataFrame:
    """The unordered pair ``u < v`` of every good line that is no self-loop."""
    good = parsed.where(F.col("reason").isNull() & (F.col("src") != F.col("dst")))
    return good.select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), *extra)


def _first_arrivals(pairs: DataFrame, name: str) -> DataFrame:
    """Each pair with the first file that held it, by landing time and id; files without a landing time come last."""
    arrival = F.struct(F.col("landed_at").isNull().alias("undated"), "landed_at", "file_id")
    return pairs.groupBy("graph_id", "u", "v").agg(F.min(arrival).alias(name))


def start_edge_ingest(spark: SparkSession, landing: str, out: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Loads landing edge lines into ``out/first_files``, one row per pair and change.

    A streaming aggregate keeps each pair's earliest file by ``(landed_at,
    file_id)``, so a file that lands late still takes its place. A file
    without a landing time comes last. Bad lines go to ``out/quarantine`` as
    they arrive.
    """
    use_disk_state(spark)
    parsed = _parsed_lines(spark, landing)
    first = _first_arrivals(_parsed_pairs(parsed, "landed_at", "file_id"), "first")
    return [_quarantine(parsed, out, trigger),
            _table_sink(first, out, "edges", f"{out}/first_files", FIRST_FILE_SCHEMA, trigger, "update")]


def read_edge_ingest(spark: SparkSession, out: str) -> DataFrame:
    """``graph_id, u, v, first_file_id``: every pair once, with the file it first arrived in."""
    rows = read_table(spark, f"{out}/first_files", FIRST_FILE_SCHEMA)
    return rows.groupBy("graph_id", "u", "v").agg(F.min("first").alias("first")).select(
        "graph_id", "u", "v", F.col("first.file_id").alias("first_file_id")
    )


def start_line_counts(spark: SparkSession, landing: str, out: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Keeps running line and parsed-edge counts per text graph in ``out/counts``."""
    use_disk_state(spark)
    parsed = _parsed_lines(spark, landing)
    counts = parsed.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("edges"),
    )
    return [_table_sink(counts, out, "counts", f"{out}/counts", LINE_COUNT_SCHEMA, trigger, "complete")]


def read_line_counts(spark: SparkSession, out: str, graphs: DataFrame) -> DataFrame:
    """``graph_id, lines, edges, bad_lines`` for every graph of ``graphs``."""
    rows = read_table(spark, f"{out}/counts", LINE_COUNT_SCHEMA)
    latest = rows.groupBy("graph_id").agg(F.max("lines").alias("lines"), F.max("edges").alias("edges"))
    joined = graphs.select("graph_id").join(latest, "graph_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    edges = F.coalesce(F.col("edges"), F.lit(0)).cast("bigint")
    return joined.select("graph_id", lines.alias("lines"), edges.alias("edges"), (lines - edges).alias("bad_lines"))


def _count_handler(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: stores the pairs not seen before, then counts the triangles that they close.

    The stored pairs are also the memory of what was seen: one join with them
    replaces a look into a state store for every pair.
    """
    edges_table, counts_table = f"{out}/edge_log", f"{out}/counts"
    create_table(spark, edges_table, EDGE_SCHEMA)
    create_table(spark, counts_table, COUNT_SCHEMA)

    def handle(pairs: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("bigint").alias("batch")
        new_pairs = pairs.select("u", "v", "graph_id").distinct()
        if batch_id:
            earlier = read_table(spark, edges_table, EDGE_SCHEMA).where(F.col("batch") < batch_id)
            new_pairs = new_pairs.join(earlier, ["u", "v", "graph_id"], "left_anti")
        append_batch(new_pairs.select("graph_id", "u", "v", batch), edges_table)
        edges = read_table(spark, edges_table, EDGE_SCHEMA)
        new = edges.where(F.col("batch") == batch_id).distinct()
        # In the first batch every edge is new: that is an ordinary count.
        closed = closed_by_batch(edges, batch_id) if batch_id else count_triangles(new.select("graph_id", "u", "v"))
        sizes = new.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edges"))
        triangles = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
        append_batch(sizes.join(closed, "graph_id", "left").select("graph_id", batch, "edges", triangles), counts_table)

    return handle


def _total_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_table(spark, f"{out}/counts", COUNT_SCHEMA).distinct()
    return rows.groupBy("graph_id").agg(F.sum("edges").alias("edges"), F.sum("triangles").alias("triangles"))


def start_triangle_counts(spark: SparkSession, landing: str, out: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Keeps each text graph's distinct edges and exact triangles current as files land.

    Each micro-batch appends the pairs that are new to ``out/edge_log`` and adds
    the triangles that they close.
    """
    parsed = _parsed_lines(spark, landing)
    return [_quarantine(parsed, out, trigger),
            _batch_sink(_parsed_pairs(parsed), out, "edges", trigger, "append", _count_handler(spark, out))]


def read_triangle_counts(spark: SparkSession, out: str, graphs: DataFrame) -> DataFrame:
    """``graph_id, edges, triangles`` for every graph of ``graphs``, 0 before any edge."""
    joined = graphs.select("graph_id").join(_total_counts(spark, out), "graph_id", "left")
    return joined.select(
        "graph_id",
        F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles"),
    )


def _file_handler(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: stores pairs not seen before with the file that brought them, and counts what each file closes."""
    edges_table, counts_table = f"{out}/dated_edges", f"{out}/file_counts"
    create_table(spark, edges_table, DATED_EDGE_SCHEMA)
    create_table(spark, counts_table, FILE_COUNT_SCHEMA)

    def handle(pairs: DataFrame, batch_id: int) -> None:
        pair = ["graph_id", "u", "v"]
        earlier = read_table(spark, edges_table, DATED_EDGE_SCHEMA).where(F.col("batch") < batch_id)
        first = _first_arrivals(pairs, "arrival").join(earlier, pair, "left_anti")
        append_batch(first.select(*pair, "arrival", F.lit(batch_id).cast("bigint").alias("batch")), edges_table)
        edges = read_table(spark, edges_table, DATED_EDGE_SCHEMA)
        new = edges.where(F.col("batch") == batch_id).distinct()
        sizes = new.groupBy("graph_id", "arrival", "batch").agg(F.count(F.lit(1)).alias("new_edges"))
        closed = closed_by_batch(edges, batch_id, within=["arrival"])
        # Undated files have a null in their arrival, which a join has to take as equal.
        same = [sizes.graph_id == closed.graph_id, sizes.arrival.eqNullSafe(closed.arrival)]
        triangles = F.coalesce(closed.triangles, F.lit(0)).cast("bigint").alias("closed_triangles")
        counts = sizes.join(closed, same, "left").select(sizes.graph_id, sizes.arrival.file_id.alias("file_id"), "batch", "new_edges", triangles)
        append_batch(counts, counts_table)

    return handle


def start_file_triangles(spark: SparkSession, landing: str, out: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Counts, for every landing file, the pairs that are new to its graph and the triangles that they close.

    Triangles closed by earlier files are never counted again. A triangle
    belongs to the file that brings its last pair. How files are grouped into
    micro-batches changes nothing as long as they arrive in landing order; a late
    file counts as coming after all that were there before it.
    """
    parsed = _parsed_lines(spark, landing)
    pairs = _parsed_pairs(parsed, "landed_at", "file_id")
    return [_quarantine(parsed, out, trigger),
            _batch_sink(pairs, out, "files", trigger, "append", _file_handler(spark, out))]


def read_file_triangles(spark: SparkSession, out: str, files: DataFrame) -> DataFrame:
    """``graph_id, file_id, new_edges, closed_triangles, total_triangles`` for every file of ``files``.

    ``files`` has ``graph_id``, ``file_id`` and ``landed_at``. The total is that of
    the graph's files up to this one, by landing time and id.
    """
    counts = read_table(spark, f"{out}/file_counts", FILE_COUNT_SCHEMA).distinct()
    per_file = counts.groupBy("graph_id", "file_id").agg(F.sum("new_edges").alias("new_edges"), F.sum("closed_triangles").alias("closed_triangles"))
    so_far = Window.partitionBy("graph_id").orderBy(F.asc_nulls_last("landed_at"), "file_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = files.join(per_file, ["graph_id", "file_id"], "left").na.fill(0, ["new_edges", "closed_triangles"])
    return filled.select("graph_id", "file_id", "new_edges", "closed_triangles", F.sum("closed_triangles").over(so_far).alias("total_triangles"))


def _canonical_rows(pairs: DataFrame) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    return pairs.where(src.isNotNull() & dst.isNotNull() & (src != dst)).select(
        "graph_id", F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"), "seen_at"
    )


def start_color_estimate(spark: SparkSession, landing: str, colors: int, a: int, b: int,
                         out: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Keeps the node-colour estimate under one colouring current as edge rows land.

    Only monochromatic pairs are kept, each once; a triangle
    of kept pairs has one colour, so the triangles that new kept pairs close
    are the new kept triangles. ``out/graphs`` records every
    graph seen, so graphs with nothing kept report 0.
    """
    use_disk_state(spark)
    pairs = pair_stream(spark, landing)
    seen = pairs.select("graph_id").dropDuplicates(["graph_id"])
    canon = _canonical_rows(pairs)
    kept = canon.where(color(F.col("u"), colors, a, b) == color(F.col("v"), colors, a, b))
    return [_file_sink(seen, out, "graphs", trigger),
            _batch_sink(kept, out, "edges", trigger, "append", _count_handler(spark, out))]


def read_color_estimate(spark: SparkSession, out: str, colors: int) -> DataFrame:
    """``graph_id, triangles_kept, estimate`` for every graph seen so far."""
    seen = spark.read.parquet(f"{out}/graphs").select("graph_id").distinct()
    joined = seen.join(_total_counts(spark, out), "graph_id", "left")
    kept = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint")
    return joined.select("graph_id", kept.alias("triangles_kept"),
                         (F.lit(colors * colors).cast("bigint") * kept).alias("estimate"))


def start_pair_merge(spark: SparkSession, landing: str, out: str,
                     trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Upserts landing edge rows into a canonical table with first and last sightings.

    Rows with a null endpoint go to ``out/quarantine``. A streaming aggregate
    (no watermark, so late rows still count) keeps each pair's earliest and
    latest ``seen_at``; each micro-batch writes its updated pairs, and the
    table is their merge.
    """
    use_disk_state(spark)
    pairs = pair_stream(spark, landing)
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    quarantine = _file_sink(pairs.where(null_end), out, "quarantine", trigger)
    merged = _canonical_rows(pairs).groupBy("graph_id", "u", "v").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )
    upserts = _table_sink(merged, out, "merge", f"{out}/updates", MERGE_SCHEMA, trigger, "update")
    return [quarantine, upserts]


def read_pair_merge(spark: SparkSession, out: str) -> DataFrame:
    """The merged table: every batch's updates folded by min and max."""
    rows = read_table(spark, f"{out}/updates", MERGE_SCHEMA)
    return rows.groupBy("graph_id", "u", "v").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
