"""Labelled documents: which may teach a model, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5
SAMPLE_ROWS = 20_000
"""Models are fitted on at most this many labelled documents."""


def held_out(folds: int = FOLDS, remainder: int = 0, doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for testing, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == remainder


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels table of a folder."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def training_sample(docs: DataFrame, marks: DataFrame, column: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents that are not held out.

    The sample is an even one by a hash of the id. Ids labelled both ways and
    rows without an id or label teach nothing.
    """
    known = marks.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~held_out())
    chosen = (
        known.groupBy("doc_id")
        .agg(F.min(column).alias("label"), F.max(column).alias("most"))
        .where("label = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    # At most ``rows`` short rows are broadcast; the second limit only matters for repeated ids.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").limit(rows)
