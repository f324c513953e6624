"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from trigon.session import fresh_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared working folder and reads it back.

    Later steps then start from durable files: a lost executor costs one
    re-read, and the steps before run once however often the table is used.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Identifies a row's text, so that rows sharing a doc_id stay apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one struct ``doc``, out of the way of working columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def extended(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` from the struct ``doc``, with another text; ``n_chars`` follows the text."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]


def _compressed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([None if t is None else pack(t.encode()) for t in batch["text"].to_pylist()], pa.binary())
        columns = [texts if name == "text" else batch[name] for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def compressed(df: DataFrame) -> DataFrame:
    """``df`` with its column ``text`` compressed, which makes shuffled texts a third smaller than Spark does."""
    fields = [StructField("text", BinaryType()) if f.name == "text" else f for f in df.schema.fields]
    return df.mapInArrow(_compressed_rows, StructType(fields))


def plain(column: pa.Array) -> pa.Array:
    """The texts of a compressed column."""
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([None if t is None else unpack(t).decode() for t in column.to_pylist()], pa.string())


def hash_bucket(parts: int, *columns: Column) -> Column:
    """An even spread of rows over ``parts`` groups that a rerun repeats."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def parts_for(rows: int, per_part: int) -> int:
    """How many groups of about ``per_part`` rows hold ``rows`` rows."""
    return max(1, -(-rows // per_part))
