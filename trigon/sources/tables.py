"""The graph tables, read from a folder of Parquet files.

The catalogue ``graphs`` names each graph and says where its edges live:
``text`` graphs arrive as delivered files (``edge_files``), one row per
physical line (``edge_lines``); ``table`` graphs arrive as typed rows
(``edge_pairs``). ``trial_grid`` and ``colorings`` hold estimator settings.

Every reader selects only the columns its callers use, so scans stay pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "text"
TABLE = "table"


@dataclass(frozen=True)
class GraphTables:
    """Readers for the tables under one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def graphs(self, source: str | None = None) -> DataFrame:
        """``graph_id, name, source``, optionally one source only."""
        df = self.table("graphs").select("graph_id", "name", "source")
        if source is not None:
            df = df.where(F.col("source") == source)
        return df

    def graph_ids(self, source: str | None = None) -> DataFrame:
        return self.graphs(source).select("graph_id")

    def files(self) -> DataFrame:
        """``file_id, graph_id, path, landed_at`` of every delivered file."""
        return self.table("edge_files").select("file_id", "graph_id", "path", "landed_at")

    def lines(self) -> DataFrame:
        """``line_id, file_id, line_no, value``: one row per delivered line."""
        return self.table("edge_lines").select("line_id", "file_id", "line_no", "value")

    def text_lines(self) -> DataFrame:
        """Lines of the text graphs with their ``graph_id``.

        The file catalogue is far smaller than the lines; Spark broadcasts
        it when its measured size is under the broadcast threshold and
        shuffles both sides otherwise.
        """
        files = self.files().select("file_id", "graph_id").join(
            self.graph_ids(TEXT), "graph_id", "left_semi"
        )
        return self.lines().join(files, "file_id")

    def edge_pairs(self) -> DataFrame:
        """``graph_id, src, dst, seen_at`` rows of the table graphs."""
        return self.table("edge_pairs").select("graph_id", "src", "dst", "seen_at")

    def trial_grid(self) -> DataFrame:
        return self.table("trial_grid").select("config_id", "method", "colors", "repetitions", "seed")

    def colorings(self) -> DataFrame:
        return self.table("colorings").select("coloring_id", "colors", "a", "b")


def tables(spark: SparkSession, root: str) -> GraphTables:
    return GraphTables(spark, root)
