"""Repair and convert time columns. The current time is always passed in, so reruns are deterministic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    add_seconds,
    timestamp_literal,
    local_day,
    local_time_text,
    parse_local_time,
    parse_time,
    to_local_timestamp,
)


def format_times(
    df: DataFrame, time_col: str, tz: str = LOCAL_ZONE, pattern: str | None = None
) -> DataFrame:
    """Format a timestamp as `local_time`, `utc_time` and `local_day` strings. Nulls become empty strings."""
    formatted_cols = {
        "local_time": local_time_text(time_col, tz, pattern),
        "utc_time": local_time_text(time_col, "UTC", pattern),
        "local_day": local_day(time_col, tz),
    }
    return df.withColumns(
        {name: F.coalesce(col, F.lit("")) for name, col in formatted_cols.items()}
    )


def parse_times(
    df: DataFrame,
    text_col: str,
    as_of: datetime,
    tz: str = LOCAL_ZONE,
    pattern: str | None = None,
) -> DataFrame:
    """Parse local time strings into `parsed_at`. Unparseable values default to `as_of` and are flagged as `filled`."""
    parsed = df.withColumn(
        "parsed_at",
        (
            parse_time(text_col, pattern, tz)
            if pattern
            else parse_local_time(text_col, tz)
        ),
    )
    return parsed.withColumns(
        {
            "parsed_at": F.coalesce("parsed_at", timestamp_literal(as_of)),
            "filled": F.isnull("parsed_at"),
        }
    )


def shift_times(
    df: DataFrame,
    text_col: str,
    hours: int,
    days: int,
    as_of: datetime,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Shift local time strings by elapsed hours (`hours_shifted`) and by calendar days (`days_shifted`).

    For unparseable values, the hour shift reports a `bad_time` error and the day shift falls back to `as_of`.
    """
    local_ts = to_local_timestamp(F.coalesce("_at", timestamp_literal(as_of)), tz)
    shifted_cols = {
        "hours_shifted": local_time_text(add_seconds("_at", hours * HOUR), tz),
        "days_shifted": F.timestamp_add("DAY", F.lit(days), local_ts).cast("string"),
        "error": F.expr("IF(_at IS NULL, 'bad_time', NULL)"),
    }
    return (
        df.withColumn("_at", parse_local_time(text_col, tz))
        .withColumns(shifted_cols)
        .drop("_at")
    )


def filter_lookback_window(
    df: DataFrame, time_col: str, hours: int, as_of: datetime
) -> DataFrame:
    """Keep rows timestamped no earlier than `hours` before `as_of`."""
    return df.filter(
        F.col(time_col) >= add_seconds(timestamp_literal(as_of), -hours * HOUR)
    )


def times_to_epoch(df: DataFrame, text_col: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Convert local time strings to epoch milliseconds in `epoch_text`. Unparseable values pass through unchanged."""
    return df.withColumn(
        "epoch_text",
        F.coalesce(
            F.unix_millis(parse_local_time(text_col, tz)).cast("string"), text_col
        ),
    )
