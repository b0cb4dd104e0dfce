"""Strict date parsing and date-based log file names.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    concat_ws,
    datediff,
    expr,
    format_string,
    lit,
    quarter,
    replace,
    when,
    year,
)

LOG_FILE_SUFFIX = ".csv.gz"
ARCHIVE_SUFFIX = ".zip"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def strict_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format, returning null if it is invalid."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def request_time(date_field: Column, time_field: Column) -> Column:
    """Parse a timestamp from strict ``yyyy-mm-dd`` and ``hh:mm:ss`` fields, returning null if it is invalid."""
    text = concat(date_field, lit(" "), time_field)
    return when(text.rlike(rf"^{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def file_day(file_name: Column, suffix: str = LOG_FILE_SUFFIX) -> Column:
    """The date in a name like ``log20160401.csv.gz``; null if the name spells none."""
    date_str = concat_ws(
        "-", file_name.substr(4, 4), file_name.substr(8, 2), file_name.substr(10, 2)
    )
    return when(
        file_name.rlike(rf"^log(?!0000)\d{{8}}\Q{suffix}\E\z"),
        date_str.try_cast("date"),
    )


def compact_date(day: Column) -> Column:
    """Format a date as ``yyyymmdd``."""
    return replace(day.cast("string"), lit("-"))


def day_file_name(day: Column, suffix: str = LOG_FILE_SUFFIX) -> Column:
    """Build the file name for a date; the inverse of :func:`file_day`."""
    return concat(lit("log"), compact_date(day), lit(suffix))


def archive_location(day: Column) -> Column:
    """Where the publisher keeps a day's archive, like ``2016/Qtr2/log20160401.zip``."""
    return format_string(
        "%d/Qtr%d/%s", year(day), quarter(day), day_file_name(day, ARCHIVE_SUFFIX)
    )


def period_label(start: Column, end: Column) -> Column:
    """Format a date range as a report heading, such as ``From 2016-01-01 to 2016-01-31``."""
    return concat(lit("From "), start.cast("string"), lit(" to "), end.cast("string"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def days_late(file_date: Column, requested_at: Column) -> Column:
    """Return the days from the request date to its log file's date; negative if the request is dated later."""
    return datediff(file_date, requested_at.cast("date"))


def is_in_dates(day: Column, days: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``days``. Avoids ``isin``, which would make one JVM call per date."""
    literals = ", ".join(f"DATE '{value}'" for value in days)
    return array_contains(expr(f"CAST(array({literals}) AS ARRAY<DATE>)"), day)
