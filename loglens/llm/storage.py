"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.sources.workspace import run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage with files that outlive any executor, and computes the
    frame once (``DataFrame.checkpoint`` computes it twice).
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
