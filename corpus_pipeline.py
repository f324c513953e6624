"""Prepares a training corpus: from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before it
kept. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigon.llm.decontamination import drop_contaminated
from trigon.llm.frames import documents, stored
from trigon.llm.labels import labels
from trigon.llm.line_dedup import line_dedup_stage
from trigon.llm.ngram_join import keep_one_of_each
from trigon.llm.packing import pack_documents
from trigon.llm.quality_classifier import keep_good_quality


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good_quality(docs, labels(spark, folder))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without lines that many of them share."""
    return line_dedup_stage(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_shared_lines),
    ("n-gram jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
