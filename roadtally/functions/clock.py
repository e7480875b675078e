"""Strict timestamp parsing and local time conversion, independent of the session and system time zones."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column

LOCAL_ZONE = "Asia/Shanghai"
MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# Maximum allowed skew of a terminal's clock behind or ahead of the broker's, in seconds.
MAX_CLOCK_LAG, MAX_CLOCK_LEAD = 30 * DAY, HOUR

# Regexes for a date, a time of day, and milliseconds with a UTC offset.
_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"\.\d{3}(?:Z|[+-]\d\d:\d\d)"

# Regexes for the datetime pattern fields that need more than a fixed-width digit match.
_PATTERN_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "XX": r"(?:Z|[+-]\d{4})",
    "XXX": r"(?:Z|[+-]\d\d:\d\d)",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast(data_type)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected, as they would be read in the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return F.expr(f"TIMESTAMP '{timestamp.isoformat()}'")


def default_to_now(timestamp: datetime | None) -> datetime:
    return timestamp or datetime.now(UTC)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    return _cast_if_matches(text, _DAY_PATTERN, "date")


def parse_local_time(text: ColumnOrName, tz: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` in `tz`, returning null if invalid. Dates like 30 February do not roll over."""
    local_time = _cast_if_matches(
        text, f"{_DAY_PATTERN} {_TIME_PATTERN}", "timestamp_ntz"
    )
    return F.to_utc_timestamp(
        F.timestamp_seconds((local_time - F.expr(_EPOCH)).cast("bigint")), tz
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like `2024-01-20T09:15:02.481Z` (or with an offset like `+08:00`); null if invalid."""
    return _cast_if_matches(
        text, f"{_DAY_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}", "timestamp"
    )


def parse_time(text: ColumnOrName, pattern: str, tz: str) -> Column:
    """Strictly parse a timestamp with a Spark datetime pattern, returning null if it does not match.

    Patterns without a zone or offset are interpreted in `tz`. Spark's parser also accepts short fractional seconds
    and ignores letter case, so the text is first validated against a regex built from the pattern.
    """
    text, regex, has_zone = as_column(text), "", False
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", pattern):
        if not token[2]:
            regex += {"[": "(?:", "]": ")?", "''": "'"}.get(token[0]) or re.escape(
                token[1] or token[0]
            )
        elif re.fullmatch("S+|yy|MM|dd|HH|hh|mm|ss", token[0]):
            regex += rf"\d{{{len(token[0])}}}"
        else:
            regex += _PATTERN_FIELDS.get(token[0], ".+?")
            has_zone |= token[2] in "XxZzOV"
    validated = F.when(text.rlike(rf"\A{regex}\z"), text)
    if has_zone:
        return F.try_to_timestamp(validated, F.lit(pattern))
    return F.to_utc_timestamp(
        F.try_to_timestamp(F.concat(validated, F.lit(" Z")), F.lit(f"{pattern} XXX")),
        tz,
    )


def to_local_timestamp(time: ColumnOrName, tz: str) -> Column:
    """Convert a timestamp to wall-clock time in `tz`, truncated to seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(F.from_utc_timestamp(time, tz)), F.expr(_EPOCH)
    )


def local_time_text(time: ColumnOrName, tz: str, pattern: str | None = None) -> Column:
    """Format a timestamp in `tz` with a Spark datetime pattern, defaulting to `yyyy-MM-dd HH:mm:ss`."""
    if pattern is None:
        return to_local_timestamp(time, tz).cast("string")
    local_micros = F.unix_micros(F.from_utc_timestamp(time, tz))
    return F.date_format(
        F.timestamp_add("MICROSECOND", local_micros, F.expr(_EPOCH)), pattern
    )


def local_date(time: ColumnOrName, tz: str) -> Column:
    return to_local_timestamp(time, tz).cast("date")


def local_day(time: ColumnOrName, tz: str) -> Column:
    """Format a timestamp's date in `tz` as `yyyy-MM-dd`."""
    return local_date(time, tz).cast("string")


def iso_second_text(time: ColumnOrName) -> Column:
    """Format a second-precision timestamp as ISO 8601 in UTC, e.g. `2024-01-20T01:15:02.000Z`."""
    return F.concat(
        F.replace(local_time_text(time, "UTC"), F.lit(" "), F.lit("T")), F.lit(".000Z")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return F.unix_millis(F.timestamp_micros(micros_between(start, end)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two second-precision timestamps."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(time: ColumnOrName, seconds: int) -> Column:
    """Add `seconds` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def period_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(time, seconds) * seconds)


def period_ceiling(time: ColumnOrName, seconds: int) -> Column:
    """Return the first period boundary at or after the timestamp."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, seconds * MICROS_PER_SECOND))


def clock_is_plausible(
    time: ColumnOrName, received_at: ColumnOrName = "received_at"
) -> Column:
    """Check whether a terminal's timestamp is within the allowed clock skew of the broker's."""
    return micros_between(received_at, time).between(
        -MAX_CLOCK_LAG * MICROS_PER_SECOND, MAX_CLOCK_LEAD * MICROS_PER_SECOND
    )
