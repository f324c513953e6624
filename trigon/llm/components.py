"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``label`` of every linked key; ``label`` is the smallest key that links lead to.

    ``links`` has the columns ``a`` and ``b``. In each round a key takes the
    smallest label around it, then its label's own label, so that long chains
    shorten quickly. The rounds end when nothing changes.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("near")).select("key", F.least("key", "near").alias("label")))
    while True:
        around = edges.join(labels, F.col("b") == F.col("key")).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, F.col("key") == F.col("a")).select("key", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parents = labels.select(F.col("key").alias("parent"), F.col("label").alias("above"))
        moved = materialize(
            nearer.join(parents, F.col("label") == F.col("parent"), "left").select("key", "old", F.least("label", "above").alias("label"))
        )
        labels = moved.select("key", "label")
        if moved.where("old <> label").isEmpty():
            return labels
