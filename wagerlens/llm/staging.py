"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from wagerlens.storage import output_root

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1_000


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Pass at most ``TEXTS_AT_ONCE`` rows to Python tasks at once: whole texts are large rows."""
    before = spark.conf.get(BATCH_ROWS)
    if 0 < int(before) <= TEXTS_AT_ONCE:
        yield
        return
    spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared output root and read it back.

    Later steps start from the stored rows, so nothing is computed twice and a
    lost executor costs only the step that was running.
    """
    path = f"{output_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.staged_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table returned by ``staged`` once nothing reads it any more."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.staged_path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def size_in_bytes(df: DataFrame) -> int:
    """Bytes that the rows of a staged table take in memory, with lists and texts at their real length."""

    def width(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            return F.greatest(F.size(column), F.lit(0)) * 8
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.octet_length(column)
        return F.lit(8)

    row = sum((F.coalesce(width(field), F.lit(0)) for field in df.schema), F.lit(ROW_BYTES).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a staged table for broadcast if its rows take at most ``max_bytes``; a larger one joins by shuffling."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]
