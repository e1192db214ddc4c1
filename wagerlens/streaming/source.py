"""File-stream sources over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlens.sources.tables import table_location


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream table ``name`` below ``root``.  A table stored as a folder streams the
    files landing in it; a table stored as one file streams that file."""
    path = table_location(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def epoch_path(base: str, epoch_id: int) -> str:
    return f"{base}/epoch={epoch_id:012d}"
