"""Time arithmetic in UTC.

Spark's calendar functions follow the session time zone. These helpers work on microseconds since
the epoch instead, so day and hour boundaries are the same in every session.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for ISO 8601 timestamps.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TO_MINUTE = rf"{_DATE}T\d{{2}}:\d{{2}}"
_TO_SECOND = rf"{_TO_MINUTE}:\d{{2}}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """Convert `moment` to a Spark timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(moment) - EPOCH)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(moment: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `moment`."""
    return floor_div(F.unix_micros(moment), to_micros(width))


def time_bucket_start(moment: Column | str, width: timedelta) -> Column:
    """Round `moment` down to a multiple of `width` since the epoch."""
    return F.timestamp_micros(time_bucket_index(moment, width) * to_micros(width))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of `moment`."""
    return F.date_from_unix_date(time_bucket_index(moment, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def iso_text(moment: Column | str) -> Column:
    """Format `moment` as ISO 8601, e.g. `2024-01-05T09:30:00.120000+00:00`, omitting a zero fraction."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = F.timestamp_add(
        "SECOND", time_bucket_index(moment, SECOND), epoch
    ).cast("string")
    micros = F.pmod(F.unix_micros(moment), F.lit(to_micros(SECOND)))
    fraction_suffix = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(whole_seconds, F.lit(" "), F.lit("T")),
        F.when(micros == 0, "").otherwise(fraction_suffix),
        F.lit("+00:00"),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, as UTC if it has no offset. Other input returns null."""

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    with_offset = (
        F.when(matches_format(_TO_SECOND), F.concat(text, F.lit("Z")))
        .when(matches_format(_TO_SECOND + _OFFSET), text)
        .when(matches_format(_DATE), F.concat(text, F.lit("T00:00:00Z")))
        .when(matches_format(_TO_MINUTE), F.concat(text, F.lit(":00Z")))
        .when(
            matches_format(_TO_MINUTE + _OFFSET),
            F.regexp_replace(text, _TO_MINUTE, "$0:00"),
        )
    )
    return with_offset.try_cast("timestamp")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))
