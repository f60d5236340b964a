"""Date and time arithmetic on reading times.

Reading times are wall-clock values without a time zone. Spark's ``date_trunc``,
``timestamp_diff`` and ``try_to_timestamp`` convert through the session time zone and
shift times that fall into a daylight-saving gap; the functions here avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.columns import CALENDAR_COLUMNS, TIME_COLUMN
from airstrata.functions.base import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)

# The feed formats timestamps as dd-MM-yyyy HH:mm:ss.
FEED_TIME_PATTERN = r"\A(\d\d)-(\d\d)-((?!0000)\d{4}) (\d\d:\d\d:\d\d)\z"


def timestamp_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse a feed timestamp, returning null unless it is zero-padded and valid."""
    iso = F.regexp_replace(text, FEED_TIME_PATTERN, "$3-$2-$1 $4")
    return F.when(
        F.rlike(text, F.lit(FEED_TIME_PATTERN)), iso.try_cast("timestamp_ntz")
    )


def day(time: ColumnOrName = TIME_COLUMN) -> Column:
    return F.to_date(time)


def month_start(time: ColumnOrName = TIME_COLUMN) -> Column:
    return F.trunc(day(time), "month")


def year(time: ColumnOrName = TIME_COLUMN) -> Column:
    return F.year(day(time)).cast("long")


def epoch_hours(time: ColumnOrName = TIME_COLUMN) -> Column:
    """Return wall-clock hours since the epoch, so that consecutive hours differ by one."""
    return F.unix_date(day(time)) * 24 + F.hour(time)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an ``epoch_hours`` value to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, timestamp_literal(EPOCH))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_microseconds(time: ColumnOrName = TIME_COLUMN) -> Column:
    """Return microseconds since the epoch."""
    seconds = (as_column(time) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def calendar_columns(time: ColumnOrName, *, first_hour: int) -> list[Column]:
    """Build the calendar columns of the gold tables, with hours numbered from ``first_hour``."""
    date = day(time)
    parts = (
        F.year(date),
        F.month(date),
        F.quarter(date),
        F.day(date),
        F.hour(time) + first_hour,
    )
    return [
        part.cast("long").alias(name) for part, name in zip(parts, CALENDAR_COLUMNS)
    ]
