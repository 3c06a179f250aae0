"""Shared DuckDB SQL fragments for the reference SQL of the queries.

Each query module states, beside its Spark code, a DuckDB query that computes
the same result over the same tables (registered as views under their table
names); the test suite runs both and compares them.  These fragments spell out
the common steps: a trailing CR dropped, the access-line pattern, the time
format and the product URL pattern.
"""

# Log lines with one trailing carriage return dropped.
LINES = r"""lines AS (
  SELECT file_path, line_no, regexp_replace(value, '\r$', '') AS value FROM log_lines
)"""

# Every line parsed; fields NULL unless the access-line pattern matches.
PARSE_STEPS = r""",
groups AS (
  SELECT *, regexp_matches(value, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^\s"]+)" ([0-9]{3}) ([0-9]+|-)(?: .*)?$') AS matched,
         regexp_extract(value, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^\s"]+)" ([0-9]{3}) ([0-9]+|-)(?: .*)?$',
                        ['client_ip', 'ident', 'auth_user', 'time_text', 'method', 'url', 'protocol', 'status', 'size']) AS g
  FROM lines
),
parsed AS (
  SELECT file_path, line_no, value, matched,
         CASE WHEN matched THEN g.client_ip END AS client_ip,
         CASE WHEN matched AND g.ident <> '-' THEN g.ident END AS ident,
         CASE WHEN matched AND g.auth_user <> '-' THEN g.auth_user END AS auth_user,
         CASE WHEN matched AND regexp_full_match(g.time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
         CASE WHEN matched THEN g.method END AS method,
         CASE WHEN matched THEN g.url END AS url,
         CASE WHEN matched THEN g.protocol END AS protocol,
         CASE WHEN matched THEN TRY_CAST(g.status AS INTEGER) END AS status,
         CASE WHEN matched THEN TRY_CAST(g.size AS BIGINT) END AS size_bytes
  FROM groups
),
valid AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL
)"""

PARSED = LINES + PARSE_STEPS

# Topic records as lines: UTF-8 payloads decoded (undecodable ones become NULL,
# which parse as invalid), one trailing CR dropped; partition and offset stand
# in for the file and line number.
TOPIC_LINES = r"""lines AS (
  SELECT CAST("partition" AS VARCHAR) AS file_path, "offset" AS line_no,
         regexp_replace(try(decode(value)), '\r$', '') AS value
  FROM topic_records
)"""

TOPIC_PARSED = TOPIC_LINES + PARSE_STEPS

# Product requests: first product URL anywhere in the line.
PRODUCTS = (
    LINES
    + r""",
product_lines AS (
  SELECT file_path, line_no, value,
         regexp_extract(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 0) AS m
  FROM lines
),
products AS (
  SELECT file_path, line_no, value,
         regexp_extract(m, '/products/([^/?]+)', 1) AS product_category,
         regexp_extract(m, '[?]id=([0-9]+)$', 1) AS product_id,
         split_part(m, '?', 1) AS product_path
  FROM product_lines WHERE m <> ''
)"""
)


def utc(col: str) -> str:
    """A TIMESTAMPTZ expression as a zone-free UTC timestamp."""
    return f"({col} AT TIME ZONE 'UTC')"


def window_start(col: str, seconds: int) -> str:
    """Epoch-aligned interval start of a TIMESTAMPTZ, as a zone-free UTC timestamp."""
    return f"make_timestamp((epoch_us({col}) - ((epoch_us({col}) % {seconds * 1_000_000}) + {seconds * 1_000_000}) % {seconds * 1_000_000}))"
