"""Jobs that repair or convert the feeds' time columns. `as_of` is the run timestamp and defaults to now."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import times
from roadtally.functions.clock import LOCAL_ZONE, default_to_now
from roadtally.ingest.packets import parse_packets
from roadtally.ingest.telemetry import extract_gps_times
from roadtally.plans import inputs
from roadtally.sinks.runs import OnError, new_run
from roadtally.sources.tables import Tables, read_feed


def format_times(
    spark: SparkSession,
    tables: Tables,
    *,
    pattern: str | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Format each packet's send time as local and UTC strings for export."""
    formatted_df = times.format_times(
        parse_packets(read_feed(spark, tables, "packets")), "sent_at", tz, pattern
    )
    return formatted_df.select("seq", "local_time", "utc_time", "local_day")


def parse_times(
    spark: SparkSession,
    tables: Tables,
    *,
    pattern: str | None = None,
    as_of: datetime | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Parse GPS time strings into timestamps, filling missing or invalid values with the run timestamp."""
    return times.parse_times(
        extract_gps_times(inputs.read_raw_messages(spark, tables)),
        "gpstime",
        default_to_now(as_of),
        tz,
        pattern,
    )


def shift_times(
    spark: SparkSession,
    tables: Tables,
    *,
    hours: int = 8,
    days: int = -1,
    as_of: datetime | None = None,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write the GPS time strings shifted by hours and by days, e.g. to correct device clocks."""
    gps_times_df = extract_gps_times(inputs.read_raw_messages(spark, tables))
    shifted_df = times.shift_times(
        gps_times_df, "gpstime", hours, days, default_to_now(as_of), tz
    )
    with new_run(spark, output, on_error) as run:
        return run.triage("times", shifted_df).select(
            "seq", "point_no", "hours_shifted", "days_shifted"
        )


def lookback(
    spark: SparkSession,
    tables: Tables,
    *,
    hours: int = 24,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the heartbeat and fault packets sent within the last `hours` hours."""
    recent_df = times.filter_lookback_window(
        inputs.read_packets(spark, tables), "sent_at", hours, default_to_now(as_of)
    )
    return recent_df.select("seq", "vclid", "status", "sent_at")


def times_to_epoch(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Convert GPS time strings to epoch-millisecond strings, leaving unparseable values unchanged."""
    return times.times_to_epoch(
        extract_gps_times(inputs.read_raw_messages(spark, tables)), "gpstime", tz
    ).drop("gpstime")
