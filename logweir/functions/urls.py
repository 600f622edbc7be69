"""Column expressions that parse request URLs without decoding, normalising or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_SEGMENT = r"(?<![^/])[0-9]+(?![^/])"
_FILE_NAME = r"(?<![^/])[^/]+(\.[^/.]*)\z"

# File extensions for stylesheets, scripts, images and fonts.
PAGE_ASSET_TYPES = (
    "css",
    "js",
    "png",
    "jpg",
    "jpeg",
    "gif",
    "svg",
    "ico",
    "woff",
    "woff2",
)


def path(endpoint: Column) -> Column:
    """Extract the URL path: everything before the first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(endpoint, "#", 1), "?", 1)


def query_string(endpoint: Column) -> Column:
    """Extract the query string between the first ``?`` and any ``#``, or ``''`` if absent."""
    return _substring_after(F.substring_index(endpoint, "#", 1), "?")


def parameters(query: Column) -> Column:
    """Parse non-empty query parameters into ``(param_name, value)``; the value defaults to ''."""
    return F.transform(
        F.array_remove(F.split(query, "&"), ""),
        lambda param: F.struct(
            F.substring_index(param, "=", 1).alias("param_name"),
            _substring_after(param, "=").alias("value"),
        ),
    )


def directory_prefixes(absolute_path: Column) -> Column:
    """Return the directory prefixes, shortest first: ``/a/b.htm`` gives ``/`` and ``/a/``."""
    slash_count = F.regexp_count(absolute_path, F.lit("/"))
    return F.transform(
        F.sequence(F.lit(1), slash_count),
        lambda depth: F.concat(
            F.call_function("substring_index", absolute_path, F.lit("/"), depth),
            F.lit("/"),
        ),
    )


def route(endpoint: Column) -> Column:
    """The path with ids and file names masked: ``/maps/106/a.pdf`` is ``/maps/{id}/*.pdf``."""
    masked_path = F.regexp_replace(path(endpoint), _NUMERIC_SEGMENT, "{id}")
    return F.regexp_replace(masked_path, _FILE_NAME, "*$1")


def is_page_asset(endpoint: Column) -> Column:
    """Check whether the endpoint is a static asset type that browsers load automatically."""
    return F.lower(F.substring_index(path(endpoint), ".", -1)).isin(*PAGE_ASSET_TYPES)


def _substring_after(text: Column, delimiter_char: str) -> Column:
    return F.substr(text, F.length(F.substring_index(text, delimiter_char, 1)) + 2)
