"""Column expressions for timezone-naive log timestamps.

Timestamps are stored as ``timestamp_ntz`` or as whole epoch seconds with no time zone conversion,
so results never depend on the session time zone. ``date_trunc``, ``date_format`` and
``unix_timestamp`` are deliberately avoided: they convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap.
"""

import datetime
from collections.abc import Collection
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels in report order.
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Month abbreviations used in web server logs.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Maximum number of date range predicates worth pushing down to a scan.
_MAX_PUSHDOWN_RANGES = 32


def parse_timestamp(text: Column) -> Column:
    """Parse a :data:`TIME_FORMAT` string, returning null for other formats or invalid timestamps.

    Spark's cast validates digits and calendar values, but also accepts padding, time zones and
    shorter formats. Checking the length, separators and last digit rejects those at a third of
    the per-row cost of a regex.
    """
    raw_bytes = text.cast("binary")
    is_well_formed = F.length(raw_bytes) == len(TIME_FORMAT)
    for position, char in enumerate(TIME_FORMAT, start=1):
        if not char.isalpha():
            is_well_formed &= raw_bytes.substr(position, 1) == char.encode()
    is_well_formed &= raw_bytes.substr(len(TIME_FORMAT), 1).between(b"0", b"9")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def starts_with_any_date(
    text: Column, dates: Collection[datetime.date | str]
) -> Column:
    """Check whether a timestamp string starts with any of the given dates.

    The predicate includes one string range per month for pushdown. Parquet can compare these with
    its min/max statistics and skip most of a table that was written in timestamp order.
    """
    days = sorted(map(str, dates))
    days_by_month = [
        list(g) for _, g in groupby(days, key=lambda day: day[: len("yyyy-MM")])
    ]
    day_groups = days_by_month if len(days_by_month) <= _MAX_PUSHDOWN_RANGES else [days]
    predicates = [
        (text >= g[0]) & ((text <= g[-1]) | text.startswith(g[-1])) for g in day_groups
    ]
    return reduce(or_, predicates, F.lit(False)) & text.substr(
        1, len("yyyy-MM-dd")
    ).isin(days)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the epoch."""
    return (timestamp - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of :func:`to_epoch_seconds`."""
    return _epoch() + seconds.cast("interval second")


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned ``period_seconds`` bucket containing ``seconds``."""
    return F.floor(seconds / period_seconds)


def to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def weekday(date: Column) -> Column:
    """Return the weekday label, ``Sun`` to ``Sat``. Several times faster than ``dayname``."""
    return F.get(F.lit(list(WEEKDAYS)), F.dayofweek(date) - 1)


def weekday_number(label: Column) -> Column:
    """Map a weekday label to 1 (``Sun``) through 7 (``Sat``), or null if unrecognised."""
    return F.nullif(F.array_position(F.lit(list(WEEKDAYS)), label), F.lit(0)).cast(
        "int"
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
