"""Streaming sources: Parquet files arriving in a landing folder.

A micro-batch takes many files at once. No job depends on the order in which
files are picked up: what has to be first is found by ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "graph_id BIGINT, file_id BIGINT, landed_at TIMESTAMP, line_id BIGINT, line_no INT, value STRING"
PAIR_SCHEMA = "graph_id BIGINT, src BIGINT, dst BIGINT, seen_at TIMESTAMP"

FILES_PER_BATCH = 10_000
"""Files read in one micro-batch at most; the rest follow in the next."""

MAX_FILE_AGE = "36500d"
"""Files count however old their modification time is; Spark's default skips those a week behind the newest."""

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def landing_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the rows of the Parquet files landing under ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(path)
    )


def line_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Delivered edge lines as they land, each with its graph, its file and the file's landing time."""
    return landing_stream(spark, path, LINE_SCHEMA, files_per_batch)


def pair_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Typed edge rows ``graph_id, src, dst, seen_at`` as they land."""
    return landing_stream(spark, path, PAIR_SCHEMA, files_per_batch)


def use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session chose a provider.

    The dedup and aggregation states hold one row per distinct edge, which
    outgrows executor memory with the default in-memory provider.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
