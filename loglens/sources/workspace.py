"""Where jobs keep their outputs and streaming checkpoints.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used; it
must be reachable from every executor.  Only a local-mode session without that
setting gets a fresh folder of its own, which is then registered as the
session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/loglens/{job}/{uuid.uuid4().hex}"


def _resolved(spark: SparkSession, path: str):
    """A path and its file system, whatever Spark resolves it to."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hpath, fs = _resolved(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    hpath, fs = _resolved(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []
