"""Readers and writers: project tables, raw log files, the log topic and sinks."""

from loglens.sources.files import read_log_lines, stream_log_lines
from loglens.sources.sinks import (
    append_alerts,
    kafka_payload,
    kafka_producer_options,
    overwrite_partitions,
    publish_log_lines,
    read_results,
    replace_table,
    write_snapshot,
)
from loglens.sources.tables import read_table, stream_table, table_path
from loglens.sources.workspace import checkpoint_root, run_dir

__all__ = [
    "append_alerts",
    "checkpoint_root",
    "kafka_payload",
    "kafka_producer_options",
    "overwrite_partitions",
    "publish_log_lines",
    "read_log_lines",
    "read_results",
    "read_table",
    "replace_table",
    "run_dir",
    "stream_log_lines",
    "stream_table",
    "table_path",
    "write_snapshot",
]
