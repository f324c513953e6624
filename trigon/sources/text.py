"""Headerless text edge lists: one edge per line, read and written by Spark.

``read_lines`` is the text source (schema ``value STRING``). Spark's line
reader splits at ``\\n``, ``\\r\\n`` and ``\\r``, so a trailing carriage return
is not part of a value; spaces, tabs and Unicode are kept. ``write_lines``
writes one folder per partition value with no header, which any text reader
(including ``SparkContext.textFile``) accepts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """Every line of the text files under ``path``; partition folders become columns.

    ``folders`` gives these columns their types, as in ``"dataset STRING"``. Without
    it, Spark guesses them, and a folder named 007 comes back as 7.
    """
    reader = spark.read.format("text")
    return (reader.schema(f"value STRING, {folders}") if folders else reader).load(path)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes the ``value`` column as plain UTF-8 lines, one folder per partition value.

    ``path`` must not exist yet: the writer never replaces existing data.
    """
    cols = [*partition_by, "value"]
    writer = lines.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def edge_text(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Canonical edges as ``u,v`` lines in plain decimal, ``-`` for negatives."""
    return edges.select(*keys, F.concat_ws(",", F.col("u").cast("string"),
                                           F.col("v").cast("string")).alias("value"))
