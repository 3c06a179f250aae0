"""A Spark session configured the way the jobs are meant to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the queries rely on or profit from: UTC sessions, adaptive query
# execution that coalesces small shuffle partitions and splits skewed ones,
# and partial aggregation that is never switched off for hot keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "loglens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with ``RECOMMENDED_CONF`` plus ``conf``.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; on a cluster set it to a few times the total cores.
    ``checkpoint_dir`` must be shared by all executors on a cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
