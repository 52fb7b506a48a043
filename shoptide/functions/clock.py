"""Date and time helpers. Local time is UTC+8, regardless of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.functions.values import as_column

UTC_OFFSET_HOURS = 8
WINDOW_SECONDS = 10
DAY_SECONDS = 86_400

WINDOW_MS = WINDOW_SECONDS * 1000
DAY_MS = DAY_SECONDS * 1000
HOUR_MS = 3_600_000
OFFSET_MS = UTC_OFFSET_HOURS * HOUR_MS
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def day_of_millis(millis: Column | str) -> Column:
    days = F.floor((as_column(millis) + OFFSET_MS) / DAY_MS)
    return F.date_from_unix_date(days.cast("int"))


def local_date_from_seconds(seconds: Column | str) -> Column:
    return day_of_millis(as_column(seconds) * 1000)


def local_hour_from_millis(millis: Column | str) -> Column:
    return F.floor(F.pmod(as_column(millis) + OFFSET_MS, F.lit(DAY_MS)) / HOUR_MS)


def start_of_day_millis(day: Column | str) -> Column:
    """Return the start of a local day in epoch milliseconds."""
    return F.unix_date(day).cast("long") * DAY_MS - OFFSET_MS


def format_local_time(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in local time."""
    local_epoch = F.lit(f"1970-01-01 {UTC_OFFSET_HOURS:02d}:00:00").cast(
        "timestamp_ntz"
    )
    return F.timestamp_add(
        "SECOND", F.floor(as_column(millis) / 1000), local_epoch
    ).cast("string")


def millis_of_text(text: Column | str) -> Column:
    """Parse local ``yyyy-MM-dd HH:mm:ss`` to epoch millis; null for an invalid format or date."""
    text = as_column(text)
    with_offset = F.concat(text, F.lit(f"+{UTC_OFFSET_HOURS:02d}:00"))
    return F.when(
        text.rlike(_DATETIME_PATTERN), F.unix_millis(with_offset.try_cast("timestamp"))
    )


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to milliseconds with no trailing zeros: ``...55.5Z``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_time = F.timestamp_add("MILLISECOND", F.unix_millis(timestamp), epoch)
    return F.concat(utc_time.cast("string"), F.lit("Z"))


def millis_of_utc_text(text: Column | str) -> Column:
    """Parse the output of :func:`format_utc_time` to epoch milliseconds.

    The strings themselves do not sort chronologically: ``55.5Z`` > ``55.51Z``.
    """
    return F.unix_millis(as_column(text).try_cast("timestamp"))


def window_start(millis: Column | str) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``millis``."""
    millis = as_column(millis)
    return millis - F.pmod(millis, F.lit(WINDOW_MS))


def window_bounds(start_millis: Column | str) -> tuple[Column, Column]:
    """Return the window start (``stt``) and end (``edt``) columns that lead every summary table."""
    start = as_column(start_millis)
    return format_local_time(start).alias("stt"), format_local_time(
        start + WINDOW_MS
    ).alias("edt")


def day_window(timestamp: Column | str) -> Column:
    """Return the local day as an event-time window, so that a watermark can close it."""
    return F.window(timestamp, "1 day", startTime=f"{24 - UTC_OFFSET_HOURS} hours")


def date_from_time_string(text: Column | str) -> Column:
    """Extract the date from a time string written by this package, such as a window's ``stt``."""
    return as_column(text).cast("date")
