"""Nearest neighbours by inner product, found through one-bit codes.

The index keeps each vector's direction from a common centre as one bit for each
axis of a random rotation, with two correction scalars: its distance from the
centre, and how well the bits match the direction. From these a task estimates
all inner products with the queries. The likely error of an estimate is known,
so only vectors that could still be among the best are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import stored
from trigon.llm.query_blocks import answered_in_blocks, best, limits, ranked

NEIGHBOURS = 20
CODE_BITS = 256
"""Bits of a code, or the vectors' dimension if that is more. Codes longer than the vectors estimate better."""

CENTRE_ROWS = 10_000
"""The centre is the mean of at most this many vectors; any centre gives right results."""

QUERIES_AT_ONCE = 4096
"""Query vectors sent to the tasks in one pass over the index."""

CERTAINTY = 3.0
"""Standard deviations that an estimate may be off: about one near vector in 700 lies beyond."""

SCANNED_ROWS = 2048
COMPARED_PAIRS = 1 << 16


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Vectors of equal length as rows; a missing component is NaN."""
    flat = column.flatten().cast(pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(-1, dimension)


class VectorIndex(NamedTuple):
    """``rows`` has ``vec_id``, ``vector``, ``code``, ``distance`` and ``match`` of every vector."""

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray


def usable(vectors: DataFrame, dimension: int) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part: of this dimension, finite and not zero."""
    size = F.col("vector").isNotNull() & (F.size("vector") == dimension)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & size & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, code_bits: int = CODE_BITS, seed: int = 42) -> VectorIndex:
    """Encodes all rows of ``vectors`` (``vec_id``, ``vector``).

    Vectors that are null, zero or of another length than most, or that hold null
    or non-finite components, take no part, nor do rows without an id.
    """
    dimension = vectors.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector")))).first()[0] or 1
    rows = usable(vectors, dimension)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    centre = _matrix(sample, dimension).mean(axis=0) if len(sample) else np.zeros(dimension)
    bits = -(-max(code_bits, dimension) // 8) * 8
    rotation = np.linalg.qr(np.random.RandomState(seed).normal(size=(bits, dimension)))[0]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_centre = _matrix(batch["vector"], dimension) - centre
            distance = np.linalg.norm(from_centre, axis=1)
            turned = from_centre @ rotation.T
            # The mean size of the turned components is the inner product with the nearest corner of the cube.
            match = np.abs(turned).sum(axis=1) / np.sqrt(bits) / np.where(distance > 0, distance, 1)
            code = pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary())
            columns = [batch["vec_id"], batch["vector"], code, pa.array(distance), pa.array(match)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "code", "distance", "match"])

    vector_type = vectors.schema["vector"].dataType.simpleString()
    codes = rows.select("vec_id", "vector").mapInArrow(encoded, f"vec_id long, vector {vector_type}, code binary, distance double, match double")
    return VectorIndex(stored(codes, "vector_index"), centre, rotation)


def _search(index: VectorIndex, queries: tuple[Row, ...], k: int, certainty: float) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` for one block of queries."""
    bits, dimension = index.rotation.shape
    own_ids = np.array([query.vec_id for query in queries], np.int64)
    asked = np.array([query.vector for query in queries], np.float64)
    turned = (asked @ index.rotation.T / np.sqrt(bits)).astype(np.float32)
    from_centre = asked @ index.centre
    spread = certainty * np.linalg.norm(asked, axis=1) / np.sqrt(bits - 1)

    def candidates(batch: pa.RecordBatch, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and queries whose inner product may reach the query's ``least``."""
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, bits // 8)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        distance, match = batch["distance"].to_numpy()[:, None], batch["match"].to_numpy()[:, None]
        match = np.where(match > 0, match, 1)
        likely = from_centre + distance / match * (signs @ turned.T)
        error = distance * np.sqrt(np.maximum(1 - match**2, 0)) / match * spread
        if len(likely) > k:  # the query itself may be one of the rows
            least = np.maximum(least, np.partition(likely - error, -k - 1, axis=0)[-k - 1])
        return np.nonzero(likely + error >= least)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, vec_id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for part in (batch.slice(at, SCANNED_ROWS) for batch in batches for at in range(0, batch.num_rows, SCANNED_ROWS)):
            ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"], dimension)
            rows, near = candidates(part, limits(query, score, len(own_ids), k, -np.inf))
            other = ids[rows] != own_ids[near]
            rows, near = rows[other], near[other]
            # Summed row by row, equal vectors get equal scores wherever they stand.
            exact = [
                (vectors[rows[at : at + COMPARED_PAIRS]] * asked[near[at : at + COMPARED_PAIRS]]).sum(axis=1)
                for at in range(0, len(rows), COMPARED_PAIRS)
            ]
            query, score, vec_id = np.concatenate((query, near)), np.concatenate((score, *exact)), np.concatenate((vec_id, ids[rows]))
            kept = best(query, score, vec_id, k)
            query, score, vec_id = query[kept], score[kept], vec_id[kept]
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "vec_id": vec_id, "score": score})

    answers = ranked(index.rows.mapInArrow(found, "query int, vec_id long, score double"), "vec_id", k)
    names = index.rows.sparkSession.createDataFrame([(i, int(own)) for i, own in enumerate(own_ids)], "query int, query_id long")
    return answers.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")


def nearest(index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product for each row of ``queries`` (``vec_id``, ``vector``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision. Equal scores go by ascending ``vec_id``. Rows with
    the query's own id are no neighbours of it. Queries that could not be indexed
    have no rows; a repeated query row is answered again.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    asked = usable(queries, index.rotation.shape[1]).select("vec_id", "vector")
    return answered_in_blocks(asked, QUERIES_AT_ONCE, lambda block: _search(index, block, k, certainty), schema)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, by id, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"))
