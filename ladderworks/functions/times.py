"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Unlike adding an interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp; negative before 1970."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(instant: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing a timestamp."""
    return F.timestamp_micros(period_index(instant, period) * to_micros(period))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, timedelta(days=1)).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))


def to_epoch_seconds(instant: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds, the format used for message send times."""
    return F.unix_micros(instant) / 1e6


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, e.g. ``2025-03-05T07:08:09.120000Z``."""
    micros_of_day = F.pmod(F.unix_micros(instant), F.lit(to_micros(timedelta(days=1))))
    seconds = F.floor(micros_of_day / 1_000_000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        utc_day(instant).cast("string"),
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
        micros_of_day % 1_000_000,
    )
