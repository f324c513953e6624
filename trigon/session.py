"""Session-level settings the jobs read.

Jobs never invent machine-local folders. Working tables and checkpoints go
under the shared folder the cluster names in ``spark.checkpoint.dir``; when a
session leaves it unset, the warehouse folder is used instead and registered
as the checkpoint folder, so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

HOT_DEGREE_CONF = "trigon.hotDegree"
"""Session conf: vertices with at least this degree are salted in joins."""

MAX_HOT_CONF = "trigon.maxHotVertices"
"""Session conf: at most this many vertices are treated as hot (broadcast bound)."""

MAX_BROADCAST_TRIALS_CONF = "trigon.maxBroadcastTrials"
"""Session conf: a trial or colouring table is broadcast only up to this many rows."""

TAIL_PARTITIONS_CONF = "trigon.tailPartitions"
"""Session conf: partitions of the edges grouped by tail before estimator trials expand them."""

DEFAULT_HOT_DEGREE = 100_000
DEFAULT_MAX_HOT = 100_000
DEFAULT_MAX_BROADCAST_TRIALS = 100_000


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def hot_degree(spark: SparkSession) -> int:
    """Degree from which a vertex's join rows are spread over several tasks."""
    return max(1, _conf_int(spark, HOT_DEGREE_CONF, DEFAULT_HOT_DEGREE))


def max_hot_vertices(spark: SparkSession) -> int:
    """Upper bound on the broadcast hot-vertex table."""
    return max(1, _conf_int(spark, MAX_HOT_CONF, DEFAULT_MAX_HOT))


def max_broadcast_trials(spark: SparkSession) -> int:
    """Row bound under which a trial or colouring table is broadcast."""
    return max(1, _conf_int(spark, MAX_BROADCAST_TRIALS_CONF, DEFAULT_MAX_BROADCAST_TRIALS))


def tail_partitions(spark: SparkSession) -> int:
    """Partitions for edges grouped by tail; ``spark.sql.shuffle.partitions`` unless set.

    Each of these tasks does the work of every trial crossed with its edges,
    so a cluster may size this above its ordinary shuffle partition count.
    """
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, _conf_int(spark, TAIL_PARTITIONS_CONF, default))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for working tables: the checkpoint folder if set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_trigon"
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one job run."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it read back.

    Used where one intermediate table feeds several branches of a plan:
    it is computed once, later stages start from durable files (so a lost
    executor costs a re-read, not a recomputation from the raw input), and
    the downstream plans stay small.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared root and reads it back.

    For loops that build each table from the one before. A checkpointed table
    still knows what held for its source; over many rounds that knowledge grows
    until planning takes longer than the work. A table read from files starts anew.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
