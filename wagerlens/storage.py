"""Where jobs write their tables.

Jobs that must persist a result (the market dimension, exports, merged
histories, streaming sinks) write below one output root.  The root is read
from the session, never invented: ``wagerlens.output.dir`` if set, otherwise a
``wagerlens`` folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "wagerlens.output.dir"
BROADCAST_ROWS = 500_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    getter = getattr(spark.sparkContext, "getCheckpointDir", None)
    if getter is not None:
        value = getter()
        if value:
            return value
    return None


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/wagerlens"
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder "
        "before running jobs that write tables"
    )


def dataset_tag(root: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Path of an output table derived from the input folder ``root``."""
    return "/".join([output_root(spark), dataset_tag(root), *parts])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage, so downstream steps start from stored data
    instead of recomputing the plan (and survive lost executors).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, and marked for broadcast if it has at most ``max_rows`` (narrow) rows, so that the
    other side of a join stays where it is; a larger one joins by shuffling."""
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (never a local one)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(ckpt)
    return df.checkpoint(eager=True)
