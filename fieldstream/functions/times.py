"""UTC time bucketing and parsers for the date formats in reports, messages and file names.

All arithmetic uses epoch seconds, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    regexp_replace,
    substring,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from fieldstream.functions.columns import ColumnOrName, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TimestampLike = datetime | date | str

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"


def as_utc(value: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime. Naive values are assumed to be in UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def bucket_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of length `seconds` from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return timestamp_seconds(bucket_number(timestamp, seconds) * seconds)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket(timestamp, HOUR)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(_epoch_seconds(day))


def _epoch_seconds(day: ColumnOrName) -> Column:
    return unix_date(day).cast("bigint") * DAY


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = to_column(text)
    return when(text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyyMMdd` format, returning null if invalid."""
    text = to_column(text)
    pattern = rf"^({_YEAR_PATTERN})(\d\d)(\d\d)\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")
    )


def parse_report_day(text: ColumnOrName) -> Column:
    """Parse the date from a `yyyy-MM-dd HH:mm` or `dd/MM/yy HH:mm` report timestamp, returning null if invalid."""
    text = to_column(text)
    day_first_pattern = rf"^(\d\d)/(\d\d)/(\d\d) {_TIME_PATTERN}\z"
    return (
        when(
            text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}\z"),
            substring(text, 1, 10),
        )
        .when(
            text.rlike(day_first_pattern),
            regexp_replace(text, day_first_pattern, "20$3-$2-$1"),
        )
        .try_cast("date")
    )


def parse_report_time(text: ColumnOrName, time_zone: str) -> Column:
    """Parse a report timestamp as local time in `time_zone` and convert it to UTC."""
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    local_time = timestamp_seconds(
        _epoch_seconds(parse_report_day(text)) + hours * HOUR + minutes * MINUTE
    )
    return to_utc_timestamp(local_time, time_zone)


def parse_yearless_time(text: ColumnOrName, observed_at: ColumnOrName) -> Column:
    """Parse a station's `day-month hour:minute` timestamp as UTC.

    Uses the year of `observed_at`, or the previous year if the result would be later than `observed_at`. The date
    must be valid in each year tried, so 29 February is never shifted to another day.
    """
    text = to_column(text)
    day, month, hour, minute = (
        substring_index(substring_index(text, " ", part_index), separator, field_index)
        for part_index, separator in ((1, "-"), (-1, ":"))
        for field_index in (1, -1)
    )
    seconds_of_day = hour.try_cast("int") * HOUR + minute.try_cast("int") * MINUTE
    year = F.year(utc_day(observed_at))
    this_year, last_year = (
        timestamp_seconds(
            _epoch_seconds(concat_ws("-", candidate, month, day).try_cast("date"))
            + seconds_of_day
        )
        for candidate in (year, year - 1)
    )
    return when(
        text.rlike(r"^\d\d?-\d\d? (?:[01]?\d|2[0-3]):[0-5]?\d\z"),
        when(this_year > to_column(observed_at), last_year).otherwise(this_year),
    )
