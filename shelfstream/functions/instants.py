"""Timestamp parsing, formatting and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 timestamp with seconds, up to nine fractional digits and a UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Supported range (years 1 to 9999) in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999


def from_epoch_micros(micros: Column) -> Column:
    """Convert integer epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS),
        F.timestamp_micros(micros.try_cast("bigint")),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded down to microseconds."""
    return from_epoch_micros(F.floor(seconds.try_cast("decimal(30, 18)") * 1_000_000))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to microseconds. Return null for any other input."""
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        from_epoch_micros(F.unix_micros(text.try_cast("timestamp"))),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, using the shortest lossless fraction of 0, 3 or 6 digits."""
    formatted = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(formatted, r"(\.000)?000$", ""), F.lit("Z"))


def is_iso_date(text: Column) -> Column:
    """Check whether the text is a valid date in strict YYYY-MM-DD format."""
    return text.rlike(ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    return F.unix_millis(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
