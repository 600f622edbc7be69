"""Column expressions that extract fields from an access log line.

    192.0.2.7 - - [2024-01-07 10:15:00] "GET /docs/a.htm HTTP/1.1" 200 5120

Each field is extracted independently from the first regex match, so a malformed line still yields
its intact fields. Missing strings are ``''``; missing or overflowing numbers are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log format patterns. The host and request patterns match each token unambiguously to limit
# backtracking, so a line truncated inside a very long address takes linear, not quadratic, time.
HOST_PATTERN = r"^(\S[^\s.]*\.\S{2,})\s"
TIME_PATTERN = r"\[(\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d)\]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)(?:\s+(\S*))?"'
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(line: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming decodes the whole line, so it is skipped if both ends are visible ASCII characters.
    """
    is_trimmed = line.between("!", "~") & line.cast("binary").substr(-1, 1).between(
        b"!", b"~"
    )
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))


def host(line: Column) -> Column:
    """Extract the first token if it has a dot with at least one character before and two after."""
    return F.regexp_extract(line, HOST_PATTERN, 1)


def log_time(line: Column) -> Column:
    """Extract the first bracketed timestamp as a string, without validating it."""
    return F.regexp_extract(line, TIME_PATTERN, 1)


def http_method(line: Column) -> Column:
    """Extract the HTTP method from the first quoted request with two or three tokens."""
    return F.regexp_extract(line, REQUEST_PATTERN, 1)


def endpoint(line: Column) -> Column:
    """Extract the request target, preserving its case, escapes and query string."""
    return F.regexp_extract(line, REQUEST_PATTERN, 2)


def protocol(line: Column) -> Column:
    """Extract the protocol, the third token of the request."""
    return F.regexp_extract(line, REQUEST_PATTERN, 3)


def status(line: Column) -> Column:
    """Extract the first whitespace-delimited three-digit code, without validating its range."""
    return _cast_extracted(F.regexp_extract(line, STATUS_PATTERN, 1), "int")


def content_size(line: Column) -> Column:
    """Extract the response size from the end of the line."""
    return _cast_extracted(F.regexp_extract(line, SIZE_PATTERN, 1), "bigint")


def extract_timestamp(line: Column) -> Column:
    """Extract the ``timestamp_ntz``. A line is a valid record if and only if this is not null."""
    return cast_log_time(log_time(line))


def cast_log_time(extracted: Column) -> Column:
    """Cast the output of :func:`log_time` to ``timestamp_ntz``, returning null if invalid.

    The regex already enforces the format, so the cast only has to validate the calendar values.
    """
    return _cast_extracted(extracted, "timestamp_ntz")


def rejection_reason(line: Column) -> Column:
    """Return the rejection reason for an invalid line: ``blank``, ``no_time`` or ``bad_time``."""
    return (
        F.when(~line.rlike(r"\S"), "blank")
        .when(line.rlike(TIME_PATTERN), "bad_time")
        .otherwise("no_time")
    )


def _cast_extracted(extracted: Column, data_type: str) -> Column:
    # Convert '' to null first: a failed try_cast throws and catches an exception internally, which
    # is too slow to do for every missing field.
    return F.nullif(extracted, F.lit("")).try_cast(data_type)
