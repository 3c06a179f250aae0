"""Turn raw lines into typed requests, and requests back into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import fields_from_groups, group_time, groups_of, rewrite_line, strip_cr, utc_log_time

REQUEST_FIELDS = [
    "client_ip",
    "ident",
    "auth_user",
    "ts",
    "method",
    "url",
    "protocol",
    "status",
    "size_bytes",
]


def _staged(lines: DataFrame, value: str) -> tuple[DataFrame, list[str]]:
    """Lines with the pattern groups and the time in their own columns.

    Staging them as columns makes every field read the same regex result, so
    the pattern runs once per row whatever the optimizer does with the
    projections above.
    """
    others = [c for c in lines.columns if c != value]
    cleaned = lines.select(*others, strip_cr(value).alias(value))
    rewritten = cleaned.select("*", rewrite_line(value).alias("_rewritten"))
    staged = rewritten.select(*others, value, groups_of(value, "_rewritten").alias("_groups"))
    return staged.select("*", group_time("_groups").alias("_ts")), others


def parse_access_log(lines: DataFrame, value: str = "value", keep_match: bool = False) -> DataFrame:
    """Parse every line; no line fails.

    Keeps the input's other columns (e.g. ``file_path``, ``line_no``), then adds
    the request fields, the cleaned ``value`` and ``is_valid``.  A line that does
    not match the access-line pattern gets NULL fields; ``is_valid`` is true when
    it matches and its time parses.  With ``keep_match`` the raw pattern match
    flag is kept as ``matched`` (used to tell a bad time from a bad line).
    """
    staged, others = _staged(lines, value)
    fields = fields_from_groups("_groups", "_ts")
    return staged.select(
        *others,
        *[fields[f].alias(f) for f in REQUEST_FIELDS],
        value,
        fields["is_valid"].alias("is_valid"),
        *([fields["matched"].alias("matched")] if keep_match else []),
    )


def valid_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parsed requests of the valid lines only (pattern matches, time parses).

    Invalid lines are dropped by a generator (``inline`` of a zero- or
    one-element array) rather than a filter: a filter on validity would be
    pushed below the projection by the optimizer and make Spark run the line
    pattern twice per row.  Same columns as ``parse_access_log``.
    """
    staged, others = _staged(lines, value)
    fields = fields_from_groups("_groups", "_ts")
    request = F.struct(*[fields[f].alias(f) for f in REQUEST_FIELDS])
    kept = F.when(F.col("_ts").isNotNull(), F.array(request))
    return staged.select(*others, F.inline(kept), value, F.lit(True).alias("is_valid"))


def invalid_reason(value: str = "value") -> F.Column:
    """Why a parsed line is invalid: 'empty', 'bad_time' or 'no_match'; NULL if valid."""
    v = F.col(value)
    return (
        F.when(F.col("is_valid"), F.lit(None).cast("string"))
        .when(v.isNotNull() & (v == ""), F.lit("empty"))
        .when(F.col("matched"), F.lit("bad_time"))
        .otherwise(F.lit("no_match"))
    )


def format_access_log(requests: DataFrame, out: str = "line") -> DataFrame:
    """Render requests as Common Log Format lines, the inverse of the parser.

    Time is written in UTC with offset +0000; a missing field prints as '-';
    any referer and user-agent tail is not written.
    """

    def field(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("-"))

    line = F.concat_ws(
        " ",
        field("client_ip"),
        field("ident"),
        field("auth_user"),
        F.concat(F.lit("["), F.coalesce(utc_log_time("ts"), F.lit("-")), F.lit("]")),
        F.concat(F.lit('"'), F.concat_ws(" ", field("method"), field("url"), field("protocol")), F.lit('"')),
        F.when(F.col("status").isNull(), "-").otherwise(F.format_string("%03d", F.col("status"))),
        field("size_bytes"),
    )
    return requests.withColumn(out, line)
