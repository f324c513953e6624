"""Tables that grow with every micro-batch, written from ``foreachBatch``.

Batches are appended by Spark's ordinary Parquet writer. After a failure the last
micro-batch runs again, with the same ``batch_id`` and the same rows, so a table
may hold a batch's rows twice. Every row says which batch or key it belongs to,
and readers fold repeated rows into one: a minimum, a maximum or ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Writes an empty table unless there is one, so that it can be read before the first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)


def append_batch(df: DataFrame, table: str) -> None:
    """Adds one micro-batch's rows."""
    df.write.mode("append").parquet(table)


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows so far; those of a repeated batch are there more than once."""
    return spark.read.schema(schema).parquet(table)
