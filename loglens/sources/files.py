"""Raw log files read as text, one row per line, blank lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as ``(file_path, line_no, value)`` rows.

    ``line_no`` is the 1-based position of the line in its file, computed
    without sending a file to one task: each input split numbers its own rows
    (``monotonically_increasing_id`` is consecutive within a split), and a
    small table of split sizes gives every split its offset within the file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")
    )
    by_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("rows").over(by_file), F.lit(0)))
    return raw.join(offsets.drop("rows"), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )


def stream_log_lines(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a directory of log files as a stream of ``(file_path, value)`` lines.

    New files are picked up incrementally; a checkpoint on the writing query
    remembers which files were read, so a restart reads only new ones.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(directory).select(F.col("_metadata.file_path").alias("file_path"), "value")
