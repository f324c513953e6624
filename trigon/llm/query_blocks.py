"""Answering a table of queries against a whole table, block by block."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trigon.session import fresh_dir


def answered_in_blocks(queries: DataFrame, rows: int, answer: Callable[[tuple[Row, ...]], DataFrame], schema: str) -> DataFrame:
    """The answers to all ``queries``, of which at most ``rows`` are sent to the tasks at once.

    ``answer`` turns a block of queries into a DataFrame of ``schema``. Each
    block's answers are written before the next block is read.
    """
    spark = queries.sparkSession
    path = fresh_dir(spark, "answers")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in batched(queries.toLocalIterator(), rows):
        answer(block).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    grouped = query[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < k]


def limits(query: np.ndarray, score: np.ndarray, n_queries: int, k: int, none: float) -> np.ndarray:
    """The ``k``-th best score of each query among rows chosen by ``best``; ``none`` for queries with fewer."""
    out = np.full(n_queries, none, score.dtype)
    last = np.searchsorted(query, np.arange(n_queries), "right") - 1
    full = np.bincount(query, minlength=n_queries) == k
    out[full] = score[last[full]]
    return out


def ranked(found: DataFrame, id_column: str, k: int) -> DataFrame:
    """Adds ``rank`` to what tasks found for each ``query`` and keeps the best ``k``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
