"""Text patterns that define what a log line means.

These values fix the results of every query, so they are kept together here
and used unchanged by the parser, the product extractor and the status reader.
"""

# Common Log Format request line: ip, ident, user, [time], "method url protocol",
# three-digit status, size or '-', then an optional tail (referer, user agent).
ACCESS_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^\s"]+)" ([0-9]{3}) ([0-9]+|-)(?: .*)?$'
)

# The referer of a combined-format line: what stands in quotes one space after the size.
REFERER_PATTERN = r'^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+ [^\s"]+" [0-9]{3} (?:[0-9]+|-) "([^"]*)"'

# First product URL anywhere in a line (a referer may hold it): group 1 is the
# first segment after /products/ (the category), group 2 the id digits, which
# must follow '?id=' directly.
PRODUCT_URL_PATTERN = r"/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)"

# Status as the line-count detector reads it: three digits after an HTTP/1.1
# request, so HTTP/1.0 and HTTP/2.0 lines carry no status and '5001' reads 500.
HTTP11_STATUS_PATTERN = r'HTTP/1[.]1"\s+([0-9]{3})'

# Time inside the brackets: day, English month (any case), year, time and a
# +hhmm/-hhmm offset.  Impossible dates such as 31/Feb do not parse.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Time as written by the line formatter, always in UTC.
UTC_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Java regex flag: only '\n' ends a line, so '.' and '$' treat '\r', U+0085,
# U+2028 and U+2029 as ordinary characters, as POSIX-style engines do.
UNIX_LINES = "(?d)"

# Default topic that carries raw log lines.
LOG_TOPIC = "web-logs"
