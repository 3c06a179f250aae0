"""Column expressions: log patterns, line parsing, product URLs and UTC time."""

from loglens.functions.columns import (
    access_fields,
    fields_from_groups,
    group_time,
    groups_of,
    line_groups,
    rewrite_line,
    decode_utf8,
    floor_time,
    http11_status,
    is_utf8,
    product_category,
    product_id,
    product_match,
    product_path,
    seconds_between,
    strip_cr,
    utc_date,
    utc_log_time,
)
from loglens.functions.patterns import (
    ACCESS_LINE_PATTERN,
    HTTP11_STATUS_PATTERN,
    LOG_TIME_FORMAT,
    LOG_TOPIC,
    PRODUCT_URL_PATTERN,
)

__all__ = [
    "ACCESS_LINE_PATTERN",
    "HTTP11_STATUS_PATTERN",
    "LOG_TIME_FORMAT",
    "LOG_TOPIC",
    "PRODUCT_URL_PATTERN",
    "access_fields",
    "fields_from_groups",
    "group_time",
    "groups_of",
    "line_groups",
    "rewrite_line",
    "decode_utf8",
    "floor_time",
    "http11_status",
    "is_utf8",
    "product_category",
    "product_id",
    "product_match",
    "product_path",
    "seconds_between",
    "strip_cr",
    "utc_date",
    "utc_log_time",
]
