"""Column expressions for access-log lines.

Every function here takes and returns ``pyspark.sql.Column`` and uses only
built-in Spark expressions, so it runs inside whole-stage code generation and
never leaves the JVM.  Nothing depends on the session time zone: times are
parsed with their written offset and bucketed on epoch microseconds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.patterns import (
    ACCESS_LINE_PATTERN,
    HTTP11_STATUS_PATTERN,
    LOG_TIME_FORMAT,
    PRODUCT_URL_PATTERN,
    REFERER_PATTERN,
    UNIX_LINES,
)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND

# The access-line pattern rewritten so that one regex pass yields every group:
# the space-free groups first, the bracketed time (which may hold spaces) last.
_FIELDS_IN_ONE_PASS = "$1 $2 $3 $5 $6 $7 $8 $9 $4"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(value: Column | str) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    v = col_of(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, each malformed sequence becoming U+FFFD."""
    return F.make_valid_utf8(col_of(payload).cast("string"))


def is_utf8(payload: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for a NULL payload)."""
    return F.is_valid_utf8(col_of(payload).cast("string"))


def rewrite_line(line: Column | str) -> Column:
    """One regex pass: a matching line rewritten as its groups, any other line unchanged.

    The space-free groups come first and the bracketed time (which may hold
    spaces) last.  A rewritten line is always at least four characters
    shorter than the line, which is how a match is told from no match.
    """
    v = col_of(line)
    return F.regexp_replace(v, F.lit(UNIX_LINES + ACCESS_LINE_PATTERN), F.lit(_FIELDS_IN_ONE_PASS))


def groups_of(line: Column | str, rewritten: Column | str) -> Column:
    """The pattern's groups as an array from ``rewrite_line``'s result, NULL when the line did not match."""
    r = col_of(rewritten)
    return F.when(r != col_of(line), F.split(r, " ", 9))


def line_groups(line: Column | str) -> Column:
    """The access-line pattern's groups as an array, or NULL when the line does not match.

    As one expression the regex may run twice (Spark does not share work
    between a CASE condition and its branch); ``parse_access_log`` stages
    ``rewrite_line`` in a column of its own first.
    """
    return groups_of(line, rewrite_line(line))


def group_time(groups: Column | str) -> Column:
    """The instant written in a line's time group, NULL for an impossible date."""
    return F.try_to_timestamp(F.try_element_at(col_of(groups), F.lit(9)), F.lit(LOG_TIME_FORMAT))


def fields_from_groups(groups: Column | str, ts: Column | str) -> dict[str, Column]:
    """Typed request fields by name, from ``line_groups`` and ``group_time`` columns.

    ``ident``, ``auth_user`` and size '-' become NULL; a size too large for
    BIGINT is NULL.  ``is_valid`` is true when the line matched and its time
    parsed.
    """
    g, t = col_of(groups), col_of(ts)

    def part(i: int) -> Column:
        return F.try_element_at(g, F.lit(i))

    def dash_null(c: Column) -> Column:
        return F.when(c != "-", c)

    return {
        "client_ip": part(1),
        "ident": dash_null(part(2)),
        "auth_user": dash_null(part(3)),
        "ts": t,
        "method": part(4),
        "url": part(5),
        "protocol": part(6),
        "status": part(7).cast("int"),
        "size_bytes": part(8).try_cast("bigint"),
        "is_valid": t.isNotNull(),
        "matched": g.isNotNull(),
    }


def access_fields(line: Column | str) -> Column:
    """Parse one access-log line into a struct of typed fields.

    Fields: ``client_ip, ident, auth_user, ts, method, url, protocol, status,
    size_bytes, is_valid, matched``; all NULL when the line does not match the
    access-line pattern, ``ts`` NULL for an impossible date.  For whole
    tables use ``loglens.operators.parsing.parse_access_log``, which stages
    the regex result in its own column so it runs once per row.
    """
    groups = line_groups(line)
    fields = fields_from_groups(groups, group_time(groups))
    return F.struct(*[c.alias(name) for name, c in fields.items()])


def product_match(line: Column | str) -> Column:
    """The first product URL in the line (e.g. ``/products/hair/oil?id=21``), else NULL."""
    m = F.regexp_extract(col_of(line), UNIX_LINES + PRODUCT_URL_PATTERN, 0)
    # nullif evaluates the match once; a CASE on it would run the regex again in its branch.
    return F.nullif(m, F.lit(""))


def product_path(match: Column) -> Column:
    """The matched product URL before '?', e.g. ``/products/hair/oil``."""
    return F.substring_index(match, "?", 1)


def product_id(match: Column) -> Column:
    """The id digits of a matched product URL, kept as text ('007' is not '7')."""
    return F.substring_index(match, "?id=", -1)


def product_category(match: Column) -> Column:
    """The first path segment after /products/ (a makeup URL gives its type)."""
    return F.split_part(product_path(match), F.lit("/"), F.lit(3))


def http11_status(line: Column | str) -> Column:
    """Status read the way the line-count detector reads it, else NULL."""
    # An empty match (no status) casts to NULL.
    return F.regexp_extract(col_of(line), UNIX_LINES + HTTP11_STATUS_PATTERN, 1).try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = F.lit(int(seconds) * _MICROS_PER_SECOND)
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a DOUBLE (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def utc_log_time(ts: Column | str) -> Column:
    """Render an instant as ``dd/MMM/yyyy:HH:mm:ss +0000`` in UTC.

    The instant is first shifted to a UTC wall clock (a zone-free timestamp),
    so the rendering does not depend on the session time zone.
    """
    wall = F.convert_timezone(None, F.lit("UTC"), col_of(ts))
    return F.concat(F.date_format(wall, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0000"))


def referer(line: Column | str) -> Column:
    """The page that a request came from; NULL for a line that has none, an empty one or '-'."""
    text = F.regexp_extract(col_of(line), UNIX_LINES + REFERER_PATTERN, 1)
    return F.nullif(F.nullif(text, F.lit("")), F.lit("-"))


def logged_referer(line: Column | str) -> Column:
    """The referer field as written; NULL for a line that has none."""
    return F.get(F.regexp_extract_all(col_of(line), F.lit(UNIX_LINES + REFERER_PATTERN), F.lit(1)), F.lit(0))


def query_value(url: Column | str, name: str) -> Column:
    """The first value of parameter ``name`` in a URL's query string, as written; NULL without one."""
    u = col_of(url)
    query = F.when(F.contains(u, F.lit("?")), F.substring(u, F.instr(u, "?") + 1, F.length(u)))
    values = F.filter(F.split(query, "&"), lambda part: part.startswith(f"{name}="))
    return F.substring(F.get(values, F.lit(0)), len(name) + 2, F.length(u))


def decode_form(text: Column | str) -> Column:
    """A form value with '+' and %XX decoded as UTF-8; one that can't be decoded stays as written."""
    t = col_of(text)
    decoded = F.try_url_decode(t)
    # The decoder puts U+FFFD in place of bytes that aren't UTF-8, but the value may also hold that character itself.
    marks = F.regexp_count(t, F.lit("(?i)%EF%BF%BD|\uFFFD"))
    broken = t.rlike("%(?![0-9A-Fa-f]{2})") | (F.regexp_count(decoded, F.lit("\uFFFD")) != marks)
    return F.when(decoded.isNull() | broken, t).otherwise(decoded)


def keyed_digest(text: Column | str, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret key, in lower-case hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    padded = lambda byte: F.lit(bytes(k ^ byte for k in key))
    inner = F.sha2(F.concat(padded(0x36), F.encode(col_of(text), "UTF-8")), 256)
    return F.sha2(F.concat(padded(0x5C), F.unhex(inner)), 256)
