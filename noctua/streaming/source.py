"""Landing rows as a stream of Parquet or CSV files, with their stream order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.schema import LANDING_SCHEMA

ORDER_COLUMNS = ["_file_time", "_file_path", "_row_index"]


def landing_stream(spark: SparkSession, folder: str, pattern: str | None = "*.parquet",
                   files_per_batch: int | None = None, bytes_per_batch: int = 1 << 30,
                   fmt: str = "parquet") -> DataFrame:
    """Stream the landing files of ``folder``, only those that match ``pattern`` if given.

    ``folder`` may be a glob. A batch takes about ``bytes_per_batch`` of input, or
    ``files_per_batch`` files if that is set.

    Each row keeps its file's modification time and path and its index inside
    the file, which together with the batch id give its position in the
    stream regardless of how Spark splits the work.
    """
    reader = spark.readStream.format(fmt).schema(LANDING_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.load(folder).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"))


def stream_position(batch_id: int) -> list[Column]:
    """Sort key of a row in stream order, for use inside ``foreachBatch``."""
    return [F.lit(batch_id).alias("_batch"), *[F.col(c) for c in ORDER_COLUMNS]]
