"""Writers for reports and alert stores, and the topic publisher.

Every writer goes through Spark's data source API, so the target format is a
parameter: Parquet by default, or any installed connector (``mongodb``,
``jdbc``, ...) with its options.  Failures raise; nothing is swallowed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.patterns import LOG_TOPIC
from loglens.sources.workspace import folders_in, path_exists, run_dir

# Formats that keep a table as files in a folder; all others are taken for databases.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")

# Partitions that a task writes side by side, and how much of each Parquet file it keeps in memory.
OPEN_PARTITIONS, ROW_GROUP_BYTES = 8, 32 << 20


def write_snapshot(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace the stored report with ``df``; an empty ``df`` leaves the store empty."""
    df.write.format(fmt).mode("overwrite").options(**(options or {})).save(target)


def kept(df: DataFrame, job: str) -> DataFrame:
    """Store rows that a query needs more than once under the checkpoint folder, and read them from there.

    Spark would otherwise compute them again for each use, from parsing the log on.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, target: str) -> list[str]:
    return [f for f in folders_in(spark, target) if re.fullmatch(r"v\d{9}", f)]


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of a replaceable table's newest finished version; ``target`` itself if it was never replaced."""
    for version in reversed(_versions(spark, target)):
        if path_exists(spark, f"{target}/{version}/_SUCCESS"):
            return f"{target}/{version}"
    return target


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace the table of files at ``target`` by ``df``, which may be computed from it; return it as stored.

    The rows go to a new version beside the old one.  Readers (``current_version``) switch to
    it when Spark marks the write as successful, so one that fails midway leaves the table as
    it was.  Of two writers at once, one fails.  Old versions stay until somebody removes them.
    """
    spark = df.sparkSession
    number = max((int(v[1:]) for v in _versions(spark, target)), default=0) + 1
    path = f"{target}/v{number:09d}"
    writer = df.write.format(fmt).options(**(options or {})).mode("errorifexists")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return read_results(spark, path, df.schema, fmt, options)


def replace_store(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace what a table holds, in files or a database, by ``df``; return it as stored.

    Files get a new version (``replace_table``).  For a database the rows are computed and stored under the
    checkpoint folder first, so a failing computation leaves its table alone; whether a write that fails midway
    does is up to the connector and its options.
    """
    if fmt in FILE_FORMATS:
        return replace_table(df, target, fmt, options)
    spark = df.sparkSession
    staged = replace_table(df, run_dir(spark, "staged"))
    write_snapshot(staged, target, fmt, options)
    return read_results(spark, target, df.schema, fmt, options)


def read_store(
    spark: SparkSession, target: str, schema: T.StructType | str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read a table that ``replace_store`` wrote: its newest finished version, or what the database holds."""
    return read_results(spark, current_version(spark, target) if fmt in FILE_FORMATS else target, schema, fmt, options)


def append_alerts(
    alerts: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    reset: bool = False,
) -> None:
    """Append alerts to the store; with ``reset`` the store is cleared first."""
    mode = "overwrite" if reset else "append"
    alerts.write.format(fmt).mode(mode).options(**(options or {})).save(target)


def read_results(
    spark: SparkSession, target: str, schema: T.StructType | str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read a stored report or alert store back with its declared schema."""
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet", whole: bool = False) -> None:
    """Replace only the partitions present in ``df``, or with ``whole`` all that is at ``target``.

    Spark sorts a task's rows by partition before it writes them, which holds all of them in memory.  A log
    has few days at a time, so each task writes up to ``OPEN_PARTITIONS`` of them side by side instead, and
    sorts only the rows of any further ones.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, str(OPEN_PARTITIONS))
    try:
        (
            df.write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .option("parquet.block.size", str(ROW_GROUP_BYTES))
            .partitionBy(*partition_by)
            .save(target)
        )
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)


def replace_days(df: DataFrame, target: str, day: str, in_range: Column) -> DataFrame:
    """Replace the date partitions ``day`` in ``in_range`` by ``df``, and return the whole table.

    A stored day of the range that ``df`` has no rows for is emptied, too.
    """
    spark = df.sparkSession
    schema = ", ".join(f"{c} {t}" for c, t in df.dtypes)
    read = lambda: spark.read.schema(schema).parquet(target)
    gone = []
    if path_exists(spark, target):
        stored = read().where(in_range).select(day).distinct()
        gone = [r[0] for r in stored.join(df.select(day).distinct(), day, "left_anti").collect()]
    overwrite_partitions(df, target, [day])
    for emptied in gone:
        df.limit(0).drop(day).write.mode("overwrite").parquet(f"{target}/{day}={emptied}")
    return read()


def kafka_payload(lines: DataFrame, line: str = "line", topic: str = LOG_TOPIC) -> DataFrame:
    """Shape lines as keyless Kafka messages: ``key`` NULL, ``value`` UTF-8 bytes."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def kafka_producer_options(bootstrap_servers: str) -> dict[str, str]:
    """Producer settings: acknowledgement from all in-sync replicas and 3 retries."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


def publish_log_lines(messages: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Publish Kafka-shaped messages (``key``, ``value``, ``topic``).

    A batch frame is written once; a streaming frame is started as a query that
    publishes continuously and keeps its progress in ``checkpoint``.  Needs the
    spark-sql-kafka package on the classpath.
    """
    opts = kafka_producer_options(bootstrap_servers)
    if messages.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publisher needs a checkpoint location")
        return messages.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    messages.write.format("kafka").options(**opts).save()
    return None
